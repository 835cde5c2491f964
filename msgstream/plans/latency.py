"""Latency and throughput of the delivery pipeline: publish to pull to acknowledgement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgstream.functions.envelope import publish_time_value, utc_date, utc_hour
from msgstream.operators.deliveries import (
    distinct_deliveries,
    distinct_within,
    eligible_messages,
    first_acks,
    pull_times,
    seconds_between,
)
from msgstream.tables import Tables

# Relative rank error of ``percentile_approx``: 1 / accuracy of the rows.
QUANTILE_ACCURACY = 10_000
# Target relative standard deviation of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01


def ack_latencies(deliveries: DataFrame, acks: DataFrame, pulls: DataFrame) -> DataFrame:
    """``subscription_id, latency`` (seconds from pull to first ack) per acknowledged, logged delivery."""
    d = distinct_deliveries(deliveries, "subscription_id", "pull_id")
    d = d.join(first_acks(acks), "ack_id").join(pull_times(pulls), "pull_id")
    return d.select("subscription_id", seconds_between("first_ack_ts", "pull_ts").alias("latency"))


def ack_latency_stats_of(deliveries: DataFrame, acks: DataFrame, pulls: DataFrame) -> DataFrame:
    return ack_latencies(deliveries, acks, pulls).groupBy("subscription_id").agg(
        F.count("*").alias("acked"),
        F.min("latency").alias("min_s"),
        F.avg("latency").alias("avg_s"),
        F.max("latency").alias("max_s"),
    )


def ack_latency_stats(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ack_latency_stats_of(t.deliveries, t.acks, t.pulls)


ACK_LATENCY_SQL = """
WITH d AS (SELECT DISTINCT ack_id, subscription_id, pull_id FROM deliveries),
     f AS (SELECT ack_id, min(ack_ts) AS first_ack_ts FROM acks GROUP BY ack_id),
     l AS (SELECT d.subscription_id, (epoch_us(f.first_ack_ts) - epoch_us(p.pull_ts)) / 1e6 AS latency
           FROM d JOIN f ON f.ack_id = d.ack_id JOIN pulls p ON p.pull_id = d.pull_id)
"""

ACK_LATENCY_STATS_SQL = ACK_LATENCY_SQL + """
SELECT subscription_id, count(*) AS acked, min(latency) AS min_s, avg(latency) AS avg_s, max(latency) AS max_s
FROM l GROUP BY subscription_id
"""


def approx_ack_latency_quantiles_of(deliveries: DataFrame, acks: DataFrame, pulls: DataFrame) -> DataFrame:
    """Median, 95th and 99th percentile of pull-to-ack latency from mergeable quantile sketches."""
    q = F.percentile_approx("latency", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return (
        ack_latencies(deliveries, acks, pulls)
        .groupBy("subscription_id")
        .agg(F.count("*").alias("n"), q.alias("q"))
        .select("subscription_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))
    )


def approx_ack_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return approx_ack_latency_quantiles_of(t.deliveries, t.acks, t.pulls)


def first_deliveries(deliveries: DataFrame, pulls: DataFrame) -> DataFrame:
    """Per ``(subscription_id, message_id)`` the delivery with the earliest logged pull.

    Ties on ``pull_ts`` go to the lower ``pull_id`` and then ``pull_pos``. Groups
    are one message's deliveries, so they stay small whatever the key skew.
    """
    keys = ["subscription_id", "message_id"]
    d = deliveries.select("ack_id", *keys, "pull_id", "pull_pos", "publish_time").join(pull_times(pulls), "pull_id")
    order = F.struct("pull_ts", "pull_id", "pull_pos")
    return distinct_within(d, keys).groupBy(*keys).agg(
        F.min("pull_ts").alias("first_pull_ts"),
        F.min_by(publish_time_value("publish_time"), order).alias("published_at"),
    )


def delivery_lags(deliveries: DataFrame, pulls: DataFrame) -> DataFrame:
    """``subscription_id, first_pull_ts, lag`` for pairs whose first delivery carries a publish time."""
    f = first_deliveries(deliveries, pulls).where(F.col("published_at").isNotNull())
    lag = F.unix_micros("first_pull_ts").cast("double") / F.lit(1e6) - F.col("published_at")
    return f.select("subscription_id", "first_pull_ts", lag.alias("lag"))


def publish_to_delivery_latency_of(deliveries: DataFrame, pulls: DataFrame) -> DataFrame:
    return (
        delivery_lags(deliveries, pulls)
        .groupBy("subscription_id", utc_date("first_pull_ts").alias("day"))
        .agg(F.count("*").alias("messages"), F.avg("lag").alias("avg_lag_s"), F.max("lag").alias("max_lag_s"))
    )


def publish_to_delivery_latency(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return publish_to_delivery_latency_of(t.deliveries, t.pulls)


DELIVERY_LAG_SQL = """
WITH d AS (SELECT DISTINCT ON (ack_id) ack_id, subscription_id, message_id, pull_id, pull_pos, publish_time FROM deliveries),
     j AS (SELECT d.*, p.pull_ts, row_number() OVER (PARTITION BY d.subscription_id, d.message_id
                                                 ORDER BY p.pull_ts, d.pull_id, d.pull_pos) AS rn
           FROM d JOIN pulls p ON p.pull_id = d.pull_id),
     l AS (SELECT subscription_id, message_id, pull_ts AS first_pull_ts,
                  epoch_us(pull_ts) / 1e6 - (publish_time.seconds + publish_time.nanos / 1e9) AS lag
           FROM j WHERE rn = 1 AND publish_time IS NOT NULL)
"""

PUBLISH_TO_DELIVERY_LATENCY_SQL = DELIVERY_LAG_SQL + """
SELECT subscription_id, CAST(first_pull_ts AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS messages, avg(lag) AS avg_lag_s, max(lag) AS max_lag_s
FROM l GROUP BY 1, 2
"""


def approx_delivery_lag_quantiles_of(deliveries: DataFrame, pulls: DataFrame) -> DataFrame:
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        delivery_lags(deliveries, pulls)
        .groupBy("subscription_id")
        .agg(F.count("*").alias("n"), q.alias("q"))
        .select("subscription_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def approx_delivery_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return approx_delivery_lag_quantiles_of(t.deliveries, t.pulls)


def daily_delivery_slo_of(subscriptions: DataFrame, published: DataFrame, deliveries: DataFrame, pulls: DataFrame, within_s: int = 60) -> DataFrame:
    """Share of each day's eligible messages first delivered within ``within_s`` seconds of publishing."""
    keys = ["subscription_id", "message_id"]
    eligible = eligible_messages(subscriptions, published.select("message_id", "topic_id", "publish_ts"))
    d = deliveries.select(*keys, "pull_id").join(pull_times(pulls), "pull_id")
    first = d.groupBy(*keys).agg(F.min("pull_ts").alias("first_pull_ts"))
    on_time = (F.unix_micros("first_pull_ts") - F.unix_micros("publish_ts")) <= F.lit(within_s * 1_000_000)
    return (
        eligible.join(first, keys, "left")
        .groupBy("subscription_id", utc_date("publish_ts").alias("day"))
        .agg(F.count("*").alias("messages"), F.count(F.when(on_time, 1)).alias("on_time"))
        .withColumn("share", F.col("on_time") / F.col("messages"))
    )


def daily_delivery_slo(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return daily_delivery_slo_of(t.subscriptions, t.published, t.deliveries, t.pulls)


DAILY_DELIVERY_SLO_SQL = """
WITH f AS (SELECT d.subscription_id, d.message_id, min(p.pull_ts) AS first_pull_ts
           FROM deliveries d JOIN pulls p ON p.pull_id = d.pull_id GROUP BY 1, 2),
     e AS (SELECT s.subscription_id, m.message_id, m.publish_ts
           FROM subscriptions s JOIN published m ON m.topic_id = s.topic_id AND m.publish_ts >= s.created_ts)
SELECT e.subscription_id, CAST(e.publish_ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS messages,
       count(*) FILTER (WHERE epoch_us(f.first_pull_ts) - epoch_us(e.publish_ts) <= 60000000) AS on_time,
       count(*) FILTER (WHERE epoch_us(f.first_pull_ts) - epoch_us(e.publish_ts) <= 60000000) / count(*) AS share
FROM e LEFT JOIN f USING (subscription_id, message_id)
GROUP BY 1, 2
"""


def hourly_delivery_throughput_of(deliveries: DataFrame, pulls: DataFrame) -> DataFrame:
    """Deliveries, distinct messages and payload bytes per subscription and clock hour of pulling."""
    d = deliveries.select("ack_id", "pull_id", "subscription_id", "message_id", F.octet_length("payload").alias("nbytes"))
    d = d.join(pull_times(pulls), "pull_id").withColumn("hour", utc_hour("pull_ts"))
    keys = ["subscription_id", "hour", "message_id"]
    per_message = distinct_within(d, keys).groupBy(*keys).agg(
        F.count("*").alias("deliveries"), F.sum("nbytes").alias("bytes")
    )
    return per_message.groupBy("subscription_id", "hour").agg(
        F.sum("deliveries").alias("deliveries"),
        F.count("*").alias("messages"),
        F.sum("bytes").cast("bigint").alias("bytes"),
    )


def hourly_delivery_throughput(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return hourly_delivery_throughput_of(t.deliveries, t.pulls)


HOURLY_DELIVERY_THROUGHPUT_SQL = """
WITH d AS (SELECT DISTINCT ON (ack_id) ack_id, pull_id, subscription_id, message_id, octet_length(payload) AS nbytes FROM deliveries)
SELECT d.subscription_id, date_trunc('hour', p.pull_ts AT TIME ZONE 'UTC') AS hour,
       count(*) AS deliveries, count(DISTINCT d.message_id) AS messages, sum(d.nbytes)::BIGINT AS bytes
FROM d JOIN pulls p ON p.pull_id = d.pull_id
GROUP BY 1, 2
"""


def approx_distinct_messages_daily_of(deliveries: DataFrame, pulls: DataFrame) -> DataFrame:
    """HyperLogLog++ estimate of distinct messages per subscription and day of pulling.

    Repeats and redeliveries cannot change a distinct count, so no dedup
    shuffle is needed; sketches merge map-side.
    """
    d = deliveries.select("pull_id", "subscription_id", "message_id").join(
        pulls.select("pull_id", utc_date("pull_ts").alias("day")), "pull_id"
    )
    return d.groupBy("subscription_id", "day").agg(
        F.approx_count_distinct("message_id", DISTINCT_RSD).cast("double").alias("est_messages")
    )


def approx_distinct_messages_daily(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return approx_distinct_messages_daily_of(t.deliveries, t.pulls)
