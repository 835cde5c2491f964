"""What a subscription has and has not acknowledged, as DataFrames over the message table.

Acknowledgements are contiguous from the start of the table, so a message is
acknowledged exactly when its position is below the subscription's last
acknowledged position, or when the subscription was set back to a later publish
time. Positions come from Parquet row indexes
(``_metadata.row_index``) plus each file's first position, a table with one
row per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgstream.functions.envelope import envelope
from msgstream.sources.table import MessageTable
from msgstream.streaming.run import Subscription


def _within_store(path_col):
    """A file's path without scheme and host, which Spark and the table's own listing may write differently."""
    return F.regexp_replace(path_col, r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?/+", "/")


def positioned(spark: SparkSession, path: str) -> DataFrame:
    """Rows of a message table with their position ``pos`` in message order."""
    files = MessageTable(path).layout()
    if not files:
        raise FileNotFoundError(f"no visible files in {path}")
    offsets = spark.createDataFrame([(f.path, f.start) for f in files], "file STRING, start BIGINT").select(
        _within_store(F.col("file")).alias("file"), "start"
    )
    rows = spark.read.parquet(*[f.path for f in files])
    decoded = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    rows = rows.select("*", _within_store(decoded).alias("file"), F.col("_metadata.row_index").alias("row"))
    unknown = F.raise_error(F.concat(F.lit("file without a position: "), F.col("file"))).cast("bigint")
    start = F.when(F.col("start").isNull(), unknown).otherwise(F.col("start"))
    return rows.join(offsets, "file", "left").withColumn("pos", start + F.col("row")).drop("file", "start", "row")


def _unacknowledged(sub: Subscription):
    rewind = sub.rewound()
    read_again = (F.col("pos") >= rewind.before) | (F.unix_micros(F.col("publish_ts").cast("timestamp")) >= rewind.since)
    return (F.col("pos") >= sub.last_ack()) & F.coalesce(read_again, F.lit(False))


def acknowledged_messages(spark: SparkSession, sub: Subscription) -> DataFrame:
    """Envelope rows of every message the subscription has acknowledged."""
    return positioned(spark, sub.path).where(~_unacknowledged(sub)).select(*envelope())


def unacknowledged_messages(spark: SparkSession, sub: Subscription) -> DataFrame:
    """The subscription's backlog: envelope rows of every message not yet acknowledged (read again by the next run)."""
    return positioned(spark, sub.path).where(_unacknowledged(sub)).select(*envelope())
