"""Checking stored stream-source configurations the way the source checks them at load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgstream.sources.options import validate_options_column
from msgstream.tables import Tables


def validate_source_options_of(source_options: DataFrame) -> DataFrame:
    v = validate_options_column(F.col("options"), F.col("source_format"), F.col("user_schema")).alias("v")
    return source_options.select("config_id", v).select(
        "config_id", "v.valid", "v.error", "v.projectId", "v.subscriptionId", "v.maxMessages", "v.numPartitions"
    )


def validate_source_options(spark: SparkSession, folder: str) -> DataFrame:
    return validate_source_options_of(Tables(spark, folder).source_options)
