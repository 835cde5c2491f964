"""Loading the traffic tables (topics, subscriptions, published, pulls, deliveries, acks)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRAFFIC_TABLES = ("topics", "subscriptions", "source_options", "published", "pulls", "deliveries", "acks")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a folder laid out as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy accessors for the traffic tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in TRAFFIC_TABLES:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
