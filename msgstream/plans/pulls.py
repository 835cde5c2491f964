"""Pull-log jobs: pull sizes, consumer runs, idle gaps, activity sessions and log validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from msgstream.operators.deliveries import acked_ids, distinct_deliveries, distinct_within, seconds_between
from msgstream.operators.ordered import sessionize, with_previous
from msgstream.operators.split import slice_index
from msgstream.session import work_dir
from msgstream.tables import Tables


def deliveries_per_pull(deliveries: DataFrame) -> DataFrame:
    """``pull_id, n``: distinct deliveries (ack ids) per pull; one shuffle on ``pull_id``."""
    d = distinct_within(deliveries.select("pull_id", "ack_id"), ["pull_id"])
    return d.groupBy("pull_id").agg(F.count("*").alias("n"))


def pull_batch_sizes_of(pulls: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Every logged pull with the distinct deliveries it returned and whether it filled its cap."""
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return (
        pulls.select("pull_id", "subscription_id", "max_messages")
        .join(deliveries_per_pull(deliveries), "pull_id", "left")
        .select("pull_id", "subscription_id", "max_messages", n.alias("n"), (n == F.col("max_messages")).alias("full"))
    )


def pull_batch_sizes(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return pull_batch_sizes_of(t.pulls, t.deliveries)


PULL_BATCH_SIZES_SQL = """
WITH n AS (SELECT pull_id, count(DISTINCT ack_id) AS n FROM deliveries GROUP BY pull_id)
SELECT p.pull_id, p.subscription_id, p.max_messages, coalesce(n.n, 0) AS n, coalesce(n.n, 0) = p.max_messages AS "full"
FROM pulls p LEFT JOIN n ON n.pull_id = p.pull_id
"""


def pull_size_profile_of(pulls: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per subscription: pulls, failed, empty, full, delivered and the mean size of non-empty pulls."""
    sized = pulls.select("pull_id", "subscription_id", "max_messages", "status").join(
        deliveries_per_pull(deliveries), "pull_id", "left"
    ).withColumn("n", F.coalesce("n", F.lit(0)))
    ok = F.col("status") == "OK"
    return sized.groupBy("subscription_id").agg(
        F.count("*").alias("pulls"),
        F.count(F.when(~ok, 1)).alias("failed"),
        F.count(F.when(ok & (F.col("n") == 0), 1)).alias("empty"),
        F.count(F.when(F.col("n") == F.col("max_messages"), 1)).alias("full"),
        F.sum("n").cast("bigint").alias("delivered"),
        F.try_divide(F.sum("n"), F.count(F.when(F.col("n") > 0, 1))).cast("double").alias("avg_size"),
    )


def pull_size_profile(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return pull_size_profile_of(t.pulls, t.deliveries)


PULL_SIZE_PROFILE_SQL = """
WITH n AS (SELECT pull_id, count(DISTINCT ack_id) AS n FROM deliveries GROUP BY pull_id),
     s AS (SELECT p.*, coalesce(n.n, 0) AS n FROM pulls p LEFT JOIN n ON n.pull_id = p.pull_id)
SELECT subscription_id, count(*) AS pulls,
       count(*) FILTER (WHERE status <> 'OK') AS failed,
       count(*) FILTER (WHERE status = 'OK' AND n = 0) AS empty,
       count(*) FILTER (WHERE n = max_messages) AS "full",
       sum(n)::BIGINT AS delivered,
       CASE WHEN count(*) FILTER (WHERE n > 0) > 0 THEN sum(n) / count(*) FILTER (WHERE n > 0) END AS avg_size
FROM s GROUP BY subscription_id
"""


def consumer_run_summary_of(pulls: DataFrame, deliveries: DataFrame, acks: DataFrame) -> DataFrame:
    """Per consumer run and subscription: pulls, batch and time span, deliveries and unacknowledged ones."""
    keys = ["consumer", "subscription_id"]
    runs = pulls.groupBy(*keys).agg(
        F.count("*").alias("pulls"),
        F.min("batch_id").alias("first_batch"),
        F.max("batch_id").alias("last_batch"),
        F.min("pull_ts").alias("first_pull_ts"),
        F.max("pull_ts").alias("last_pull_ts"),
    )
    flagged = distinct_deliveries(deliveries, "pull_id").join(
        acked_ids(acks).withColumn("is_acked", F.lit(1)), "ack_id", "left"
    )
    owned = flagged.join(pulls.select("pull_id", *keys), "pull_id")
    delivered = owned.groupBy(*keys).agg(
        F.count("*").alias("delivered"), F.count(F.when(F.col("is_acked").isNull(), 1)).alias("unacked")
    )
    return runs.join(delivered, keys, "left").select(
        *keys, "pulls", "first_batch", "last_batch", "first_pull_ts", "last_pull_ts",
        F.coalesce("delivered", F.lit(0)).cast("bigint").alias("delivered"),
        F.coalesce("unacked", F.lit(0)).cast("bigint").alias("unacked"),
    )


def consumer_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return consumer_run_summary_of(t.pulls, t.deliveries, t.acks)


CONSUMER_RUN_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT ack_id, pull_id FROM deliveries),
     o AS (SELECT p.consumer, p.subscription_id, count(*) AS delivered,
                  count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM acks a WHERE a.ack_id = d.ack_id)) AS unacked
           FROM d JOIN pulls p ON p.pull_id = d.pull_id GROUP BY 1, 2),
     r AS (SELECT consumer, subscription_id, count(*) AS pulls, min(batch_id) AS first_batch, max(batch_id) AS last_batch,
                  min(pull_ts) AS first_pull_ts, max(pull_ts) AS last_pull_ts
           FROM pulls GROUP BY 1, 2)
SELECT r.*, coalesce(o.delivered, 0) AS delivered, coalesce(o.unacked, 0) AS unacked
FROM r LEFT JOIN o USING (consumer, subscription_id)
"""


def pull_gaps_of(pulls: DataFrame, min_gap_s: int = 3600) -> DataFrame:
    """Consecutive pulls of a subscription more than ``min_gap_s`` apart, and whether a fresh run resumed."""
    x = with_previous(pulls.select("subscription_id", "pull_id", "pull_ts", "consumer"), ["subscription_id"], "pull_ts", "pull_id", ["consumer"])
    gap = seconds_between("pull_ts", "prev_pull_ts")
    return x.where(F.col("prev_pull_ts").isNotNull() & (gap > F.lit(float(min_gap_s)))).select(
        "subscription_id",
        F.col("prev_pull_ts").alias("stop_ts"),
        F.col("pull_ts").alias("resume_ts"),
        gap.alias("gap_s"),
        (F.col("consumer") != F.col("prev_consumer")).alias("fresh"),
    )


def pull_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return pull_gaps_of(Tables(spark, folder).pulls)


PULL_GAPS_SQL = """
WITH o AS (SELECT subscription_id, pull_ts, consumer,
                  lead(pull_ts) OVER w AS next_ts, lead(consumer) OVER w AS next_consumer
           FROM pulls WINDOW w AS (PARTITION BY subscription_id ORDER BY pull_ts, pull_id))
SELECT subscription_id, pull_ts AS stop_ts, next_ts AS resume_ts,
       (epoch_us(next_ts) - epoch_us(pull_ts)) / 1e6 AS gap_s, next_consumer <> consumer AS fresh
FROM o WHERE next_ts IS NOT NULL AND epoch_us(next_ts) - epoch_us(pull_ts) > 3600000000
"""


def pull_partition_slices_of(pulls: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Apply the source's split rule to logged pulls: deliveries per non-empty slice."""
    p = pulls.where(F.col("num_partitions").isNotNull()).select("pull_id", "max_messages", "num_partitions")
    d = distinct_within(deliveries.select("pull_id", "ack_id", "pull_pos"), ["pull_id"]).join(p, "pull_id")
    part = slice_index("pull_pos", "max_messages", "num_partitions")
    return d.groupBy("pull_id", part.alias("part")).agg(F.count("*").alias("n"))


def pull_partition_slices(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return pull_partition_slices_of(t.pulls, t.deliveries)


PULL_PARTITION_SLICES_SQL = """
WITH d AS (SELECT DISTINCT ON (ack_id) ack_id, pull_id, pull_pos FROM deliveries)
SELECT d.pull_id,
       least(d.pull_pos // greatest(1, p.max_messages // p.num_partitions), p.num_partitions - 1)::BIGINT AS part,
       count(*) AS n
FROM d JOIN pulls p ON p.pull_id = d.pull_id
WHERE p.num_partitions IS NOT NULL
GROUP BY 1, 2
"""


def validate_pull_log_of(pulls: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Pulls whose delivery rows break the log's rules: repeats, position gaps, over-cap, unknown or failed pulls.

    Deliveries are hash-partitioned on ``pull_id`` once; the three aggregation
    levels below all reuse that partitioning, so there is a single shuffle.
    """
    d = deliveries.select("pull_id", "pull_pos", "ack_id").repartition("pull_id")
    pairs = d.groupBy("pull_id", "pull_pos", "ack_id").agg(F.count("*").alias("c"))
    per_pos = pairs.groupBy("pull_id", "pull_pos").agg(F.count("*").alias("ids"), F.sum("c").alias("c"))
    per_pull = per_pos.groupBy("pull_id").agg(
        F.sum("c").alias("rows"),
        F.sum("ids").alias("distinct"),
        F.count("*").alias("positions"),
        F.min("pull_pos").alias("lo"),
        F.max("pull_pos").alias("hi"),
    )
    p = pulls.select("pull_id", "max_messages", "status", F.lit(True).alias("known"))
    j = per_pull.join(p, "pull_id", "full")
    rows = F.coalesce("rows", F.lit(0)).cast("bigint")
    distinct = F.coalesce("distinct", F.lit(0)).cast("bigint")
    positions = F.coalesce("positions", F.lit(0))
    contiguous = (positions == 0) | ((F.col("lo") == 0) & (F.col("hi") == distinct - 1) & (positions == distinct))
    known = F.col("known").isNotNull()
    out = j.select(
        "pull_id",
        rows.alias("rows"),
        distinct.alias("distinct"),
        (rows - distinct).alias("repeated"),
        (~contiguous).alias("gaps"),
        (known & (distinct > F.col("max_messages"))).alias("over_cap"),
        (~known).alias("unknown_pull"),
        (known & (F.col("status") != "OK") & (rows > 0)).alias("failed_with_rows"),
    )
    return out.where(
        (F.col("repeated") > 0) | F.col("gaps") | F.col("over_cap") | F.col("unknown_pull") | F.col("failed_with_rows")
    )


def validate_pull_log(spark: SparkSession, folder: str) -> DataFrame:
    """The pulls that break the rules; their repeated delivery rows are left in ``repeated_deliveries`` of the run's folder."""
    t = Tables(spark, folder)
    repeated_delivery_rows(t.deliveries).write.parquet(f"{work_dir(spark, 'validate_pull_log')}/repeated_deliveries")
    return validate_pull_log_of(t.pulls, t.deliveries)


def repeated_delivery_rows(deliveries: DataFrame) -> DataFrame:
    """The quarantine side of pull-log validation: every row of a pull beyond the first of its ack id.

    Repeated ids are found on narrow columns, so only their rows are ranked.
    """
    keys = ["pull_id", "ack_id"]
    repeated = deliveries.groupBy(*keys).agg(F.count("*").alias("n")).where("n > 1").select(*keys)
    copies = Window.partitionBy(*keys).orderBy("pull_pos")
    rows = deliveries.join(repeated, keys, "left_semi").withColumn("_copy", F.row_number().over(copies))
    return rows.where(F.col("_copy") > 1).drop("_copy")


VALIDATE_PULL_LOG_SQL = """
WITH g AS (SELECT pull_id, count(*) AS rows, count(DISTINCT ack_id) AS "distinct",
                  count(DISTINCT pull_pos) AS positions, min(pull_pos) AS lo, max(pull_pos) AS hi,
                  count(DISTINCT (pull_pos, ack_id)) AS pairs
           FROM deliveries GROUP BY pull_id),
     j AS (SELECT coalesce(g.pull_id, p.pull_id) AS pull_id, coalesce(g.rows, 0) AS rows,
                  coalesce(g."distinct", 0) AS "distinct", g.positions, g.lo, g.hi, g.pairs,
                  p.pull_id IS NOT NULL AS known, p.max_messages, p.status
           FROM g FULL JOIN pulls p ON p.pull_id = g.pull_id),
     f AS (SELECT pull_id, rows, "distinct", rows - "distinct" AS repeated,
                  coalesce(NOT (lo = 0 AND hi = "distinct" - 1 AND positions = "distinct" AND pairs = positions), false) AS gaps,
                  known AND "distinct" > max_messages AS over_cap,
                  NOT known AS unknown_pull,
                  known AND status <> 'OK' AND rows > 0 AS failed_with_rows
           FROM j)
SELECT * FROM f WHERE repeated > 0 OR gaps OR over_cap OR unknown_pull OR failed_with_rows
"""


def consumer_activity_sessions_of(pulls: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Activity sessions per consumer: pulls separated by more than ``gap_minutes`` start a new session."""
    s = sessionize(pulls.select("consumer", "pull_id", "pull_ts", "status"), ["consumer"], "pull_ts", "pull_id", gap_minutes * 60)
    return s.groupBy("consumer", "session_start").agg(
        (F.max("pull_ts") + F.make_dt_interval(mins=F.lit(gap_minutes))).alias("session_end"),
        F.count("*").alias("pulls"),
        F.count(F.when(F.col("status") != "OK", 1)).alias("failed"),
    )


def consumer_activity_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return consumer_activity_sessions_of(Tables(spark, folder).pulls)


CONSUMER_ACTIVITY_SESSIONS_SQL = """
WITH o AS (SELECT consumer, pull_ts, status,
                  CASE WHEN lag(pull_ts) OVER w IS NULL
                         OR epoch_us(pull_ts) - epoch_us(lag(pull_ts) OVER w) > 1800000000 THEN 1 ELSE 0 END AS s
           FROM pulls WINDOW w AS (PARTITION BY consumer ORDER BY pull_ts, pull_id)),
     n AS (SELECT *, sum(s) OVER (PARTITION BY consumer ORDER BY pull_ts ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT consumer, min(pull_ts) AS session_start, max(pull_ts) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS pulls, count(*) FILTER (WHERE status <> 'OK') AS failed
FROM n GROUP BY consumer, sid
"""
