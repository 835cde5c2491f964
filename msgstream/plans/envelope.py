"""Envelope jobs over the delivery log: the source's three-column projection and redelivery dropping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgstream.functions.envelope import decode_utf8, publish_time_seconds
from msgstream.operators.dedup import drop_redeliveries
from msgstream.tables import Tables


def decode_envelope_of(deliveries: DataFrame) -> DataFrame:
    """One row per delivery: ack id, message id, decoded text and publish time in whole seconds."""
    d = deliveries.select("ack_id", "message_id", "payload", "publish_time").dropDuplicates(["ack_id"])
    return d.select(
        F.col("ack_id").alias("ackId"),
        F.col("message_id").alias("messageId"),
        decode_utf8("payload").alias("data"),
        publish_time_seconds("publish_time").alias("publishTime"),
    )


def decode_envelope(spark: SparkSession, folder: str) -> DataFrame:
    return decode_envelope_of(Tables(spark, folder).deliveries)


def dedup_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return drop_redeliveries(t.deliveries, t.pulls)
