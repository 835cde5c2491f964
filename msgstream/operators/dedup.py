"""Dropping redeliveries: one row per subscription and message, however often it was delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgstream.functions.envelope import decode_utf8, publish_time_seconds
from msgstream.operators.deliveries import distinct_within


def drop_redeliveries(deliveries: DataFrame, pulls: DataFrame) -> DataFrame:
    """Collapse a delivery log to one row per ``(subscription_id, messageId)``.

    The kept payload is that of the first delivery: earliest ``pull_ts``, then
    ``pull_id``, then ``pull_pos``; deliveries whose pull is not logged come
    last. Only the chosen payload is decoded. Groups hold one message's
    deliveries, so they stay small whatever the key skew.
    """
    keys = ["subscription_id", "message_id"]
    d = deliveries.select(
        "ack_id", "pull_id", "pull_pos", *keys, "payload", publish_time_seconds("publish_time").alias("seconds"),
    ).join(pulls.select("pull_id", "pull_ts"), "pull_id", "left")
    order = F.struct(F.col("pull_ts").isNull().alias("unlogged"), "pull_ts", "pull_id", "pull_pos")
    g = distinct_within(d, keys).groupBy("subscription_id", F.col("message_id").alias("messageId")).agg(
        F.min_by("payload", order).alias("payload"),
        F.max("seconds").alias("publishTime"),
        F.count("*").alias("deliveries"),
        F.min("pull_ts").alias("first_pull_ts"),
    )
    return g.select("subscription_id", "messageId", decode_utf8("payload").alias("data"), "publishTime", "deliveries", "first_pull_ts")


def drop_redeliveries_stream(deliveries: DataFrame, delay: str) -> DataFrame:
    """Streaming redelivery dropping with dedup state bounded by a watermark on publish time.

    ``delay`` is required: a watermark drops late *first* deliveries too, so the
    caller must choose it to exceed the delivery lag of the data.
    Rows without a publish time carry no event time and are dropped.
    """
    if not delay:
        raise ValueError("a watermark delay is required")
    pt = F.col("publish_time")
    micros = pt.getField("seconds") * F.lit(1_000_000) + F.floor(pt.getField("nanos") / F.lit(1000)).cast("bigint")
    timed = deliveries.where(pt.isNotNull()).select(
        "subscription_id", "message_id", "payload", publish_time_seconds("publish_time").alias("publishTime"),
        F.timestamp_micros(micros).alias("event_time"),
    )
    kept = timed.withWatermark("event_time", delay).dropDuplicatesWithinWatermark(["subscription_id", "message_id"])
    return kept.select(
        "subscription_id", F.col("message_id").alias("messageId"), decode_utf8("payload").alias("data"), "publishTime"
    )
