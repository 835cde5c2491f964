"""Landing messages in a table by publish day, and replacing damaged days with what the subscription still holds."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgstream.functions.envelope import utc_date_of_seconds
from msgstream.sources.table import filesystem
from msgstream.streaming.run import Subscription

LANDED = "messageId STRING, data STRING, publishTime BIGINT, repaired BOOLEAN"


def landing_table(spark: SparkSession, table: str, folder: str) -> None:
    """Make a folder with a sub-folder for every ``publish_date`` readable as a table of the catalog."""
    spark.sql(f"CREATE TABLE {table} ({LANDED}, publish_date DATE) USING parquet PARTITIONED BY (publish_date) LOCATION '{folder}'")
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")


def messages_of_days(spark: SparkSession, sub: Subscription, days: list[dt.date]) -> DataFrame:
    """All messages that were published on the given UTC days, acknowledged or not; acknowledges nothing.

    The source opens only row groups with publish times between the first and last day.
    """
    first, last = ((day - dt.date(1970, 1, 1)).days * 86_400 for day in (min(days), max(days)))
    rows = sub.read(spark, 0, sub.available()).where((F.col("publishTime") >= first) & (F.col("publishTime") < last + 86_400))
    return rows.withColumn("publish_date", utc_date_of_seconds("publishTime")).where(F.col("publish_date").isin(days))


def repair_days(spark: SparkSession, sub: Subscription, table: str, days: list[dt.date], folder: str) -> None:
    """Replace the given days of a landing table, and nothing else, by the messages published on them.

    The days are written to a new folder under ``folder``, and then each day of
    the table is pointed there by one change of the catalog: readers see it
    damaged or repaired, never a mixture. A repair that stops early can be
    repeated. Damaged files stay where they are until their owner removes them.
    ``sub`` must not have been set back, because it then passes over old messages.
    """
    target = f"{folder.rstrip('/')}/repaired-{uuid.uuid4().hex[:12]}"
    rows = messages_of_days(spark, sub, days).withColumn("repaired", F.lit(True))
    rows.repartition("publish_date", F.pmod(F.xxhash64("messageId"), F.lit(sub.num_partitions))).write.partitionBy("publish_date").parquet(target)
    fs, root = filesystem(target)
    for day in days:
        fs.create_dir(f"{root}/publish_date={day}", recursive=True)  # a day may have no messages
        partition = f"PARTITION (publish_date = DATE'{day}')"
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partition}")
        spark.sql(f"ALTER TABLE {table} {partition} SET LOCATION '{target}/publish_date={day}'")
