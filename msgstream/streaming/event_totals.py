"""Hourly totals of JSON event messages, each event counted once however often it was published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgstream.functions.json_payload import json_event_fields
from msgstream.session import work_dir
from msgstream.streaming.attribution import lateness_bound
from msgstream.streaming.jobs import batch_cap, subscription_of
from msgstream.streaming.run import Subscription, drain, run_once
from msgstream.tables import read_table, table_path

GROUP = ["topic_id", "kind", "unit", "hour"]
TOTALS = "topic_id BIGINT, kind STRING, unit STRING, hour TIMESTAMP, events BIGINT, amount DOUBLE"
QUARANTINE = "message_id STRING, payload BINARY"


def distinct_messages(stream: DataFrame, delay: str) -> DataFrame:
    """Typed events, each once per topic and payload, and all other messages by their id, with ``is_event`` to tell them apart.

    ``delay`` is how long after the first another copy may be published, or
    arrive. State is a digest per event and is dropped when the watermark on
    publish time has passed.
    """
    typed = stream.withColumn("e", json_event_fields("payload"))
    hour = F.timestamp_seconds(F.floor(F.col("e.ts_ms") / 3_600_000) * 3600)
    complete = F.col("e.kind").isNotNull() & F.col("e.unit").isNotNull() & F.col("e.amount").isNotNull() & F.col("e.ts_ms").isNotNull()
    rows = typed.select(
        "topic_id", "e.kind", "e.unit", hour.alias("hour"), "e.amount", complete.alias("is_event"),
        F.col("messageId").alias("message_id"), F.when(~complete, F.col("payload")).alias("payload"),
        F.when(complete, F.sha2("payload", 256)).otherwise(F.col("messageId")).alias("identity"),
        F.timestamp_seconds("publishTime").alias("published"),
    )
    return rows.withWatermark("published", delay).dropDuplicatesWithinWatermark(["topic_id", "is_event", "identity"])


class TotalsWriter:
    """``foreachBatch`` sink: the batch's part of every total, and its messages that are no events.

    Both go to a folder of the batch's own, which a replay overwrites. As the
    state that finds copies is replayed from the same point, nothing is counted
    twice.
    """

    def __init__(self, out: str):
        self.out = out

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        try:
            totals = batch.where("is_event").groupBy(*GROUP).agg(F.count("*").alias("events"), F.sum("amount").alias("amount"))
            totals.write.mode("overwrite").parquet(f"{self.out}/totals/epoch={epoch_id}")
            others = batch.where("NOT is_event").select("message_id", "payload")
            others.write.mode("overwrite").parquet(f"{self.out}/quarantine/epoch={epoch_id}")
        finally:
            batch.unpersist()


def event_totals_job(spark: SparkSession, sub: Subscription, out: str, checkpoint: str, delay: str, once: bool = False) -> None:
    """Count the events of a subscription with the columns ``payload`` and ``topic_id``, until it is drained or for one batch."""
    stream = distinct_messages(sub.read_stream(spark), delay)
    writer = stream.writeStream.foreachBatch(TotalsWriter(out)).option("checkpointLocation", checkpoint)
    if once:
        run_once(writer.trigger(once=True).start(), sub)
    else:
        drain(writer.start(), sub)


def read_totals(spark: SparkSession, out: str) -> DataFrame:
    """The totals so far: the parts of all micro-batches added up."""
    parts = spark.read.schema(TOTALS).parquet(f"{out}/totals")
    return parts.groupBy(*GROUP).agg(F.sum("events").alias("events"), F.sum("amount").alias("amount"))


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(QUARANTINE).parquet(f"{out}/quarantine").select("message_id", "payload")


def stream_event_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the message table into hourly totals, stopping after the first batch and going on from the checkpoint."""
    run = work_dir(spark, "stream_event_totals")
    path = table_path(folder, "published")
    sub = subscription_of(path, run, "totals", batch_cap(path), extra_columns=["payload", "topic_id"])
    delay = lateness_bound(read_table(spark, folder, "published"), F.unix_micros("publish_ts"))
    for once in (True, False):
        event_totals_job(spark, sub, f"{run}/out", f"{run}/checkpoint", delay, once)
    return read_totals(spark, f"{run}/out")
