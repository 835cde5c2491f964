"""Merging the many small files of a streaming sink into few large ones, while it can be read."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgstream.session import work_dir
from msgstream.streaming.jobs import batch_cap, subscription_of
from msgstream.streaming.run import Subscription, drain
from msgstream.tables import table_path

FILE_BYTES = 128 * 1024 * 1024
COLUMNS = "message_id STRING, payload BINARY, publish_ts TIMESTAMP"
PARTITION = ["topic_id", "publish_date"]


def small_files_job(spark: SparkSession, sub: Subscription, sink: str, checkpoint: str) -> None:
    """Stream a subscription into a folder partitioned by topic and UTC publish date: at least one file per batch and partition."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("publish_ts") / 86_400_000_000).cast("int"))
    rows = sub.read_stream(spark).select(F.col("messageId").alias("message_id"), "payload", "publish_ts", "topic_id", day.alias("publish_date"))
    writer = rows.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    drain(writer.partitionBy(*PARTITION).start(), sub)


def _spec(partition) -> str:
    return f"PARTITION (topic_id = {partition['topic_id']}, publish_date = DATE'{partition['publish_date']}')"


def register_sink(spark: SparkSession, table: str, sink: str, home: str) -> None:
    """Make a sink readable as a table of the catalog, which knows a folder for every partition.

    ``home`` is the table's own folder, which stays empty. Partitions that the
    table has already keep their folders.
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({COLUMNS}, topic_id BIGINT, publish_date DATE) USING parquet PARTITIONED BY (topic_id, publish_date) LOCATION '{home}'")
    for p in spark.read.parquet(sink).select(*PARTITION).distinct().toLocalIterator():
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {_spec(p)} LOCATION '{sink}/topic_id={p['topic_id']}/publish_date={p['publish_date']}'")


def partition_files(spark: SparkSession, table: str) -> DataFrame:
    """Per partition, the files that a reader of the table reads now, and their size in all."""
    files = spark.table(table).select(*PARTITION, "_metadata.file_path", "_metadata.file_size").distinct()
    return files.groupBy(*PARTITION).agg(F.count("*").alias("files"), F.sum("file_size").alias("file_bytes"))


def rewrite(spark: SparkSession, table: str, folder: str, file_bytes: int = FILE_BYTES) -> list:
    """Write the partitions that have too many files to ``folder``, and return them. Readers of the table notice nothing.

    A partition of ``b`` bytes gets at most ``1 + b div file_bytes`` files.
    """
    allowed = F.floor(F.col("file_bytes") / file_bytes) + 1
    crowded = partition_files(spark, table).where(F.col("files") > allowed).select(*PARTITION, allowed.alias("allowed"))
    partitions = crowded.collect()
    if partitions:
        share = F.pmod(F.xxhash64("message_id"), F.col("allowed")).alias("share")
        rows = spark.table(table).join(F.broadcast(spark.createDataFrame(partitions, crowded.schema)), PARTITION)
        rows.withColumn("share", share).repartition(*PARTITION, "share").drop("share", "allowed").write.partitionBy(*PARTITION).parquet(folder)
    return partitions


def switch(spark: SparkSession, table: str, folder: str, partitions: list) -> None:
    """Point each partition of the table to its new folder: one change of the catalog, so a reader sees all old files or all new ones."""
    for p in partitions:
        spark.sql(f"ALTER TABLE {table} {_spec(p)} SET LOCATION '{folder}/topic_id={p['topic_id']}/publish_date={p['publish_date']}'")


def compact(spark: SparkSession, table: str, folder: str, file_bytes: int = FILE_BYTES) -> int:
    """Compact the crowded partitions of a table into a new folder under ``folder``; returns their number.

    A run that ends early leaves partitions as they were or compacted; the next
    one takes up those that still have too many files. Old files stay where
    they are, for readers that have begun, until their owner removes them.
    """
    target = f"{folder}/compacted-{uuid.uuid4().hex[:12]}"
    partitions = rewrite(spark, table, target, file_bytes)
    switch(spark, table, target, partitions)
    return len(partitions)


def compact_stream_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Land the message table in many micro-batches, compact the result and report what each partition holds."""
    run = work_dir(spark, "compact_stream_sink")
    path = table_path(folder, "published")
    sub = subscription_of(path, run, "small-files", batch_cap(path, 0.1), extra_columns=["payload", "topic_id", "publish_ts"])
    small_files_job(spark, sub, f"{run}/sink", f"{run}/checkpoint")
    table = f"landed_{uuid.uuid4().hex}"
    try:
        register_sink(spark, table, f"{run}/sink", f"{run}/table")
        compact(spark, table, run)
        held = spark.table(table).groupBy(*PARTITION).agg(
            F.count("*").alias("messages"), F.sum(F.octet_length("payload")).cast("bigint").alias("bytes"), F.countDistinct("_metadata.file_path").alias("files")
        )
        held.write.parquet(f"{run}/report")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    return spark.read.parquet(f"{run}/report")


COMPACT_STREAM_SINK_SQL = """
SELECT topic_id, publish_ts::DATE AS publish_date, count(*) AS messages, sum(octet_length(payload))::BIGINT AS bytes, 1 AS files
FROM published GROUP BY 1, 2
"""
