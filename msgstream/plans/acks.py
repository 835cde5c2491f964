"""Acknowledgement audits: what was pulled, acknowledged, late, unknown or repeated.

Every job works on distinct deliveries (one per ``ack_id``) and joins the
acknowledgement log on the token alone, as the service does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgstream.operators.deliveries import (
    acked_ids,
    deadlines,
    distinct_deliveries,
    distinct_within,
    eligible_messages,
    first_acks,
    in_time_acked,
    pull_times,
    seconds_between,
)
from msgstream.tables import Tables


def delivery_counts_of(subscriptions: DataFrame, published: DataFrame, deliveries: DataFrame, acks: DataFrame) -> DataFrame:
    """Per subscription: messages published to it, distinct deliveries pulled, and those acknowledged."""
    published_n = eligible_messages(subscriptions, published).groupBy("subscription_id").agg(F.count("*").alias("published"))
    d = distinct_deliveries(deliveries, "subscription_id")
    a = acked_ids(acks).withColumn("is_acked", F.lit(1))
    pulled = (
        d.join(a, "ack_id", "left")
        .groupBy("subscription_id")
        .agg(F.count("*").alias("pulled"), F.count("is_acked").alias("acked"))
    )
    return (
        subscriptions.select("subscription_id")
        .join(published_n, "subscription_id", "left")
        .join(pulled, "subscription_id", "left")
        .select(
            "subscription_id",
            F.coalesce("published", F.lit(0)).cast("bigint").alias("published"),
            F.coalesce("pulled", F.lit(0)).cast("bigint").alias("pulled"),
            F.coalesce("acked", F.lit(0)).cast("bigint").alias("acked"),
        )
    )


def delivery_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return delivery_counts_of(t.subscriptions, t.published, t.deliveries, t.acks)


DELIVERY_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT ack_id, subscription_id FROM deliveries),
     a AS (SELECT DISTINCT ack_id FROM acks)
SELECT s.subscription_id,
       (SELECT count(*) FROM published p WHERE p.topic_id = s.topic_id AND p.publish_ts >= s.created_ts) AS published,
       (SELECT count(*) FROM d WHERE d.subscription_id = s.subscription_id) AS pulled,
       (SELECT count(*) FROM d JOIN a ON d.ack_id = a.ack_id WHERE d.subscription_id = s.subscription_id) AS acked
FROM subscriptions s
"""


def unacked_deliveries_of(deliveries: DataFrame, acks: DataFrame, pulls: DataFrame) -> DataFrame:
    """Deliveries whose token was never acknowledged, with their pull time when the pull is logged."""
    d = distinct_deliveries(deliveries, "subscription_id", "message_id", "pull_id")
    never = d.join(acked_ids(acks), "ack_id", "left_anti")
    return never.join(pull_times(pulls), "pull_id", "left").select(
        "ack_id", "subscription_id", "message_id", "pull_id", "pull_ts"
    )


def unacked_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return unacked_deliveries_of(t.deliveries, t.acks, t.pulls)


UNACKED_DELIVERIES_SQL = """
WITH d AS (SELECT DISTINCT ack_id, subscription_id, message_id, pull_id FROM deliveries)
SELECT d.ack_id, d.subscription_id, d.message_id, d.pull_id, p.pull_ts
FROM d LEFT JOIN pulls p ON p.pull_id = d.pull_id
WHERE NOT EXISTS (SELECT 1 FROM acks a WHERE a.ack_id = d.ack_id)
"""


def expired_acks_of(deliveries: DataFrame, acks: DataFrame, pulls: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Deliveries whose first acknowledgement came after the ack deadline (so the service redelivers)."""
    d = distinct_deliveries(deliveries, "subscription_id", "message_id", "pull_id")
    d = (
        d.join(first_acks(acks), "ack_id")
        .join(pull_times(pulls), "pull_id")
        .join(deadlines(subscriptions), "subscription_id")
    )
    late = seconds_between("first_ack_ts", "pull_ts") - F.col("ack_deadline_s").cast("double")
    return d.where(F.col("first_ack_ts") > F.col("pull_ts") + F.make_dt_interval(secs=F.col("ack_deadline_s"))).select(
        "ack_id", "subscription_id", "message_id", "pull_ts", "first_ack_ts", late.alias("late_s")
    )


def expired_acks(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return expired_acks_of(t.deliveries, t.acks, t.pulls, t.subscriptions)


EXPIRED_ACKS_SQL = """
WITH d AS (SELECT DISTINCT ack_id, subscription_id, message_id, pull_id FROM deliveries),
     f AS (SELECT ack_id, min(ack_ts) AS first_ack_ts FROM acks GROUP BY ack_id)
SELECT d.ack_id, d.subscription_id, d.message_id, p.pull_ts, f.first_ack_ts,
       (epoch_us(f.first_ack_ts) - epoch_us(p.pull_ts)) / 1e6 - s.ack_deadline_s AS late_s
FROM d JOIN f ON f.ack_id = d.ack_id
       JOIN pulls p ON p.pull_id = d.pull_id
       JOIN subscriptions s ON s.subscription_id = d.subscription_id
WHERE epoch_us(f.first_ack_ts) > epoch_us(p.pull_ts) + s.ack_deadline_s * 1000000::BIGINT
"""


def unknown_acks_of(acks: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Acknowledgements whose token matches no logged delivery, per token and subscription."""
    known = deliveries.select("ack_id").distinct()
    return (
        acks.join(known, "ack_id", "left_anti")
        .groupBy("ack_id", "subscription_id")
        .agg(F.count("*").alias("rows"), F.min("ack_ts").alias("first_ack_ts"))
    )


def unknown_acks(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return unknown_acks_of(t.acks, t.deliveries)


UNKNOWN_ACKS_SQL = """
SELECT ack_id, subscription_id, count(*) AS rows, min(ack_ts) AS first_ack_ts
FROM acks a
WHERE NOT EXISTS (SELECT 1 FROM deliveries d WHERE d.ack_id = a.ack_id)
GROUP BY ack_id, subscription_id
"""


def repeated_acks_of(acks: DataFrame) -> DataFrame:
    """Tokens acknowledged in two or more distinct acknowledge requests.

    The log is hash-partitioned on ``ack_id`` once; both aggregation levels
    (per token and request, then per token) reuse that partitioning.
    """
    per_request = acks.select("ack_id", "request_id", "ack_ts").repartition("ack_id").groupBy("ack_id", "request_id").agg(
        F.count("*").alias("n"), F.min("ack_ts").alias("lo"), F.max("ack_ts").alias("hi")
    )
    return (
        per_request.groupBy("ack_id")
        .agg(
            F.count("*").alias("requests"),
            F.sum("n").alias("rows"),
            F.min("lo").alias("first_ack_ts"),
            F.max("hi").alias("last_ack_ts"),
        )
        .where(F.col("requests") >= 2)
    )


def repeated_acks(spark: SparkSession, folder: str) -> DataFrame:
    return repeated_acks_of(Tables(spark, folder).acks)


REPEATED_ACKS_SQL = """
SELECT ack_id, count(DISTINCT request_id) AS requests, count(*) AS rows,
       min(ack_ts) AS first_ack_ts, max(ack_ts) AS last_ack_ts
FROM acks GROUP BY ack_id HAVING count(DISTINCT request_id) >= 2
"""


def orphan_deliveries_of(deliveries: DataFrame, published: DataFrame) -> DataFrame:
    """Deliveries of message ids that are not in the published table.

    Few deliveries are left after the join, so copies are dropped after it.
    """
    d = deliveries.select(
        "ack_id", "subscription_id", "message_id",
        F.octet_length("payload").cast("bigint").alias("nBytes"),
        F.col("publish_time").getField("seconds").alias("publishTime"),
    )
    orphans = d.join(published.select("message_id"), "message_id", "left_anti").dropDuplicates(["ack_id"])
    return orphans.select("ack_id", "subscription_id", "message_id", "nBytes", "publishTime")


def orphan_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return orphan_deliveries_of(t.deliveries, t.published)


ORPHAN_DELIVERIES_SQL = """
SELECT DISTINCT ON (ack_id) ack_id, subscription_id, message_id,
       octet_length(payload)::BIGINT AS nBytes, publish_time.seconds AS publishTime
FROM deliveries d
WHERE NOT EXISTS (SELECT 1 FROM published p WHERE p.message_id = d.message_id)
"""


def undelivered_messages_of(subscriptions: DataFrame, published: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Messages a subscription should have received (its topic, after its creation) but never did."""
    eligible = eligible_messages(subscriptions, published.select("message_id", "topic_id", "publish_ts"))
    received = deliveries.select("subscription_id", "message_id").distinct()
    return eligible.join(received, ["subscription_id", "message_id"], "left_anti").select(
        "subscription_id", "message_id", "publish_ts"
    )


def undelivered_messages(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return undelivered_messages_of(t.subscriptions, t.published, t.deliveries)


UNDELIVERED_MESSAGES_SQL = """
SELECT s.subscription_id, p.message_id, p.publish_ts
FROM subscriptions s JOIN published p ON p.topic_id = s.topic_id AND p.publish_ts >= s.created_ts
WHERE NOT EXISTS (SELECT 1 FROM deliveries d
                  WHERE d.subscription_id = s.subscription_id AND d.message_id = p.message_id)
"""


def redelivered_after_ack_of(deliveries: DataFrame, acks: DataFrame, pulls: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Deliveries made after an earlier delivery of the same message was acknowledged in time."""
    keys = ["subscription_id", "message_id"]
    t0 = in_time_acked(deliveries, acks, pulls, subscriptions).groupBy(*keys).agg(F.min("pull_ts").alias("acked_pull_ts"))
    d = distinct_deliveries(deliveries, "subscription_id", "message_id", "pull_id")
    d = d.join(pull_times(pulls), "pull_id").join(deadlines(subscriptions).select("subscription_id"), "subscription_id")
    return d.join(t0, keys).where(F.col("pull_ts") > F.col("acked_pull_ts")).select(
        "ack_id", "subscription_id", "message_id", "pull_ts", "acked_pull_ts"
    )


def redelivered_after_ack(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return redelivered_after_ack_of(t.deliveries, t.acks, t.pulls, t.subscriptions)


REDELIVERED_AFTER_ACK_SQL = """
WITH d AS (SELECT DISTINCT dd.ack_id, dd.subscription_id, dd.message_id, p.pull_ts, s.ack_deadline_s
           FROM deliveries dd JOIN pulls p ON p.pull_id = dd.pull_id
                              JOIN subscriptions s ON s.subscription_id = dd.subscription_id),
     ok AS (SELECT d.subscription_id, d.message_id, min(d.pull_ts) AS t0
            FROM d WHERE EXISTS (SELECT 1 FROM acks a WHERE a.ack_id = d.ack_id
                                 AND epoch_us(a.ack_ts) <= epoch_us(d.pull_ts) + d.ack_deadline_s * 1000000::BIGINT)
            GROUP BY 1, 2)
SELECT d.ack_id, d.subscription_id, d.message_id, d.pull_ts, ok.t0 AS acked_pull_ts
FROM d JOIN ok USING (subscription_id, message_id)
WHERE d.pull_ts > ok.t0
"""


def subscription_backlog_of(
    subscriptions: DataFrame, published: DataFrame, deliveries: DataFrame, acks: DataFrame, pulls: DataFrame
) -> DataFrame:
    """Outstanding messages per subscription at the end of the log, and the oldest one's publish time."""
    keys = ["subscription_id", "message_id"]
    eligible = eligible_messages(subscriptions, published.select("message_id", "topic_id", "publish_ts"))
    done = in_time_acked(deliveries, acks, pulls, subscriptions).select(*keys).distinct()
    outstanding = (
        eligible.join(done, keys, "left_anti")
        .groupBy("subscription_id")
        .agg(F.count("*").alias("backlog"), F.min("publish_ts").alias("oldest_publish_ts"))
    )
    return subscriptions.select("subscription_id").join(outstanding, "subscription_id", "left").select(
        "subscription_id",
        F.coalesce("backlog", F.lit(0)).cast("bigint").alias("backlog"),
        "oldest_publish_ts",
    )


def subscription_backlog(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return subscription_backlog_of(t.subscriptions, t.published, t.deliveries, t.acks, t.pulls)


SUBSCRIPTION_BACKLOG_SQL = """
WITH done AS (
  SELECT DISTINCT d.subscription_id, d.message_id
  FROM deliveries d JOIN pulls p ON p.pull_id = d.pull_id
                    JOIN subscriptions s ON s.subscription_id = d.subscription_id
  WHERE EXISTS (SELECT 1 FROM acks a WHERE a.ack_id = d.ack_id
                AND epoch_us(a.ack_ts) <= epoch_us(p.pull_ts) + s.ack_deadline_s * 1000000::BIGINT)),
out AS (
  SELECT s.subscription_id, p.message_id, p.publish_ts
  FROM subscriptions s JOIN published p ON p.topic_id = s.topic_id AND p.publish_ts >= s.created_ts
  WHERE NOT EXISTS (SELECT 1 FROM done WHERE done.subscription_id = s.subscription_id AND done.message_id = p.message_id))
SELECT s.subscription_id, count(o.message_id) AS backlog, min(o.publish_ts) AS oldest_publish_ts
FROM subscriptions s LEFT JOIN out o ON o.subscription_id = s.subscription_id
GROUP BY s.subscription_id
"""


def redelivery_counts_of(deliveries: DataFrame, pulls: DataFrame) -> DataFrame:
    """Messages delivered two or more times to a subscription, with the delivery span and highest attempt."""
    keys = ["subscription_id", "message_id"]
    d = deliveries.select("ack_id", *keys, "pull_id", "delivery_attempt").join(pull_times(pulls), "pull_id", "left")
    return (
        distinct_within(d, keys)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("deliveries"),
            F.min("pull_ts").alias("first_pull_ts"),
            F.max("pull_ts").alias("last_pull_ts"),
            F.max("delivery_attempt").alias("max_attempt"),
        )
        .where(F.col("deliveries") >= 2)
    )


def redelivery_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return redelivery_counts_of(t.deliveries, t.pulls)


REDELIVERY_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT ack_id, subscription_id, message_id, pull_id, delivery_attempt FROM deliveries)
SELECT d.subscription_id, d.message_id, count(*) AS deliveries,
       min(p.pull_ts) AS first_pull_ts, max(p.pull_ts) AS last_pull_ts, max(d.delivery_attempt) AS max_attempt
FROM d LEFT JOIN pulls p ON p.pull_id = d.pull_id
GROUP BY 1, 2 HAVING count(*) >= 2
"""


def dead_letter_candidates_of(deliveries: DataFrame, acks: DataFrame, pulls: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Messages that used up their subscription's delivery attempts without an in-time acknowledgement.

    Only subscriptions with a dead-letter policy (``max_delivery_attempts``)
    take part. A message qualifies when some delivery reached the attempt
    limit and no delivery of it to that subscription was acknowledged in time,
    so the service would forward it to the dead-letter topic.
    """
    keys = ["subscription_id", "message_id"]
    policy = subscriptions.where(F.col("max_delivery_attempts").isNotNull()).select("subscription_id", "max_delivery_attempts")
    tried = (
        deliveries.select(*keys, "delivery_attempt")
        .join(policy, "subscription_id")
        .groupBy(*keys, "max_delivery_attempts")
        .agg(F.max("delivery_attempt").alias("max_attempt"), F.count("*").alias("delivery_rows"))
        .where(F.col("max_attempt") >= F.col("max_delivery_attempts"))
    )
    ok = in_time_acked(deliveries, acks, pulls, subscriptions).select(*keys).distinct()
    return tried.join(ok, keys, "left_anti").select(*keys, "max_attempt", "max_delivery_attempts")


def dead_letter_candidates(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return dead_letter_candidates_of(t.deliveries, t.acks, t.pulls, t.subscriptions)


DEAD_LETTER_CANDIDATES_SQL = """
WITH ok AS (
  SELECT DISTINCT d.subscription_id, d.message_id
  FROM deliveries d JOIN pulls p ON p.pull_id = d.pull_id
                    JOIN subscriptions s ON s.subscription_id = d.subscription_id
  WHERE EXISTS (SELECT 1 FROM acks a WHERE a.ack_id = d.ack_id
                AND epoch_us(a.ack_ts) <= epoch_us(p.pull_ts) + s.ack_deadline_s * 1000000::BIGINT)),
t AS (
  SELECT d.subscription_id, d.message_id, max(d.delivery_attempt) AS max_attempt, s.max_delivery_attempts
  FROM deliveries d JOIN subscriptions s ON s.subscription_id = d.subscription_id
  WHERE s.max_delivery_attempts IS NOT NULL
  GROUP BY 1, 2, 4)
SELECT t.subscription_id, t.message_id, t.max_attempt, t.max_delivery_attempts
FROM t WHERE t.max_attempt >= t.max_delivery_attempts
  AND NOT EXISTS (SELECT 1 FROM ok WHERE ok.subscription_id = t.subscription_id AND ok.message_id = t.message_id)
"""


def ack_request_sizes_of(acks: DataFrame) -> DataFrame:
    """How well consumers batch acknowledgements: ack ids per acknowledge request, per subscription.

    Small requests mean many round trips to the service per message. The log
    is partitioned on the request once; distinct ids per request are counted
    inside that partitioning, and only one row per request moves on.
    """
    keyed = acks.select("subscription_id", "request_id", "ack_id").repartition("subscription_id", "request_id")
    per_id = keyed.groupBy("subscription_id", "request_id", "ack_id").agg(F.count("*").alias("n"))
    per_request = per_id.groupBy("subscription_id", "request_id").agg(
        F.count("*").alias("ids"), F.sum("n").alias("rows")
    )
    return per_request.groupBy("subscription_id").agg(
        F.count("*").alias("requests"),
        F.sum("ids").cast("bigint").alias("ack_ids"),
        F.sum(F.col("rows") - F.col("ids")).cast("bigint").alias("repeated_in_request"),
        F.min("ids").cast("bigint").alias("min_ids"),
        F.avg("ids").alias("avg_ids"),
        F.max("ids").cast("bigint").alias("max_ids"),
    )


def ack_request_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return ack_request_sizes_of(Tables(spark, folder).acks)


ACK_REQUEST_SIZES_SQL = """
WITH r AS (SELECT subscription_id, request_id, count(DISTINCT ack_id) AS ids, count(*) AS rows
           FROM acks GROUP BY 1, 2)
SELECT subscription_id, count(*) AS requests, sum(ids)::BIGINT AS ack_ids, sum(rows - ids)::BIGINT AS repeated_in_request,
       min(ids) AS min_ids, avg(ids) AS avg_ids, max(ids) AS max_ids
FROM r GROUP BY 1
"""
