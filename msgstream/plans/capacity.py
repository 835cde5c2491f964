"""Choosing stream settings from past traffic: message caps and watermark delays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from msgstream.operators.deliveries import distinct_deliveries, with_pull_ts
from msgstream.operators.ordered import with_max_before
from msgstream.tables import Tables

TRIGGER_SECONDS = 7
CAPS = (1, 7, 1000)


def consumer_capacity_plan_of(published: DataFrame, caps: Sequence[int] = CAPS, trigger_seconds: int = TRIGGER_SECONDS) -> DataFrame:
    """Per topic and message cap: the largest backlog, the longest wait and the time the last message is taken.

    Triggers run at every multiple of ``trigger_seconds`` and take the oldest
    waiting messages, at most ``cap`` each. The backlog that trigger k finds
    from before is f(k) minus the smallest f so far, where f(k) is the number of
    messages due before k less what all triggers before k could take.

    Messages are first counted per publish time, then per trigger. So a topic is
    ordered as one row per trigger that has new messages, whatever its volume.
    """
    step = trigger_seconds * 1_000_000
    us = F.col("us")
    times = published.groupBy("topic_id", F.unix_micros("publish_ts").alias("us")).agg(F.count("*").alias("n"))
    times = times.withColumn("due", F.expr(f"(us + pmod(-us, {step}L)) div {step}L"))
    in_trigger = Window.partitionBy("topic_id", "due").orderBy("us")
    times = times.withColumn("place", F.sum("n").over(in_trigger))

    earlier = Window.partitionBy("topic_id").orderBy("due").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("topic_id", "cap").orderBy("due")
    triggers = times.groupBy("topic_id", "due").agg(F.sum("n").alias("arrived"))
    triggers = triggers.withColumn("before", F.coalesce(F.sum("arrived").over(earlier), F.lit(0)))
    triggers = triggers.withColumn("cap", F.explode(F.array(*[F.lit(c).cast("bigint") for c in caps])))
    triggers = triggers.withColumn("f", F.col("before") - F.col("cap") * F.col("due"))
    triggers = triggers.withColumn("found", F.col("f") - F.min("f").over(so_far))

    taken = F.expr("due + (found + place - 1) div cap") * F.lit(step)
    left = F.greatest(F.col("found") + F.col("place") - F.col("cap"), F.lit(0))
    return times.join(triggers.select("topic_id", "due", "cap", "found"), ["topic_id", "due"]).groupBy("topic_id", "cap").agg(
        F.sum("n").alias("messages"),
        F.max(left).alias("peak_backlog"),
        (F.max(taken - us) / F.lit(1e6)).alias("longest_wait_s"),
        F.timestamp_micros(F.max(taken)).alias("drained_ts"),
    )


def consumer_capacity_plan(spark: SparkSession, folder: str) -> DataFrame:
    return consumer_capacity_plan_of(Tables(spark, folder).published)


def watermark_delay_plan_of(deliveries: DataFrame, pulls: DataFrame) -> DataFrame:
    """Per subscription, the watermark delays that keep all deliveries and 99% of them.

    A delivery is as late as its publish time lies behind the latest one in
    earlier pulls. The percentile is exact: a first ranking by whole seconds
    finds the second that holds it, a second one ranks the values within.
    """
    d = with_pull_ts(distinct_deliveries(deliveries, "subscription_id", "pull_id", "publish_time"), pulls).select(
        "subscription_id", "pull_id", "pull_ts",
        F.expr("publish_time.seconds * 1000000 + publish_time.nanos div 1000").alias("us"),
    ).where("us is not null")
    pull = ["subscription_id", "pull_ts", "pull_id"]
    latest = d.groupBy(*pull).agg(F.max("us").alias("latest"))
    known = with_max_before(latest, ["subscription_id"], "pull_ts", "pull_id", "latest").select(*pull, "max_before")
    late_us = F.greatest(F.coalesce(F.col("max_before") - F.col("us"), F.lit(0)), F.lit(0))
    values = d.join(known, pull).groupBy("subscription_id", late_us.alias("late_us")).agg(F.count("*").alias("n"))
    values = values.withColumn("second", F.expr("late_us div 1000000"))

    seconds = values.groupBy("subscription_id", "second").agg(F.sum("n").alias("in_second"))
    ascending = Window.partitionBy("subscription_id").orderBy("second")
    all_seconds = Window.partitionBy("subscription_id")
    seconds = seconds.withColumn("up_to", F.sum("in_second").over(ascending)).withColumn("total", F.sum("in_second").over(all_seconds))
    seconds = seconds.withColumn("rank", F.expr("(99 * total + 99) div 100"))
    holding = seconds.where("rank <= up_to and rank > up_to - in_second").select(
        "subscription_id", "second", (F.col("rank") - F.col("up_to") + F.col("in_second")).alias("rank")
    )
    within = Window.partitionBy("subscription_id", "second").orderBy("late_us")
    ranked = values.join(holding, ["subscription_id", "second"]).withColumn("up_to", F.sum("n").over(within))
    at_99 = ranked.where("up_to >= rank").groupBy("subscription_id").agg((F.min("late_us") / F.lit(1e6)).alias("delay_99_s"))

    totals = values.groupBy("subscription_id").agg(
        F.sum("n").alias("deliveries"),
        F.sum(F.when(F.col("late_us") > 0, F.col("n")).otherwise(0)).alias("late"),
        (F.max("late_us") / F.lit(1e6)).alias("delay_all_s"),
    )
    return totals.join(at_99, "subscription_id").select("subscription_id", "deliveries", "late", "delay_all_s", "delay_99_s")


def watermark_delay_plan(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return watermark_delay_plan_of(t.deliveries, t.pulls)


WATERMARK_DELAY_PLAN_SQL = """
WITH d AS (SELECT DISTINCT ack_id, subscription_id, pull_id, publish_time FROM deliveries),
     t AS (SELECT d.subscription_id, p.pull_ts, p.pull_id, d.publish_time.seconds * 1000000 + d.publish_time.nanos // 1000 AS us
           FROM d JOIN pulls p ON p.pull_id = d.pull_id
           WHERE d.publish_time.seconds IS NOT NULL AND d.publish_time.nanos IS NOT NULL),
     l AS (SELECT subscription_id, us, max(us) OVER (PARTITION BY subscription_id ORDER BY pull_ts, pull_id
                                                     GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest FROM t),
     s AS (SELECT subscription_id, greatest(coalesce(latest - us, 0), 0) AS late FROM l),
     r AS (SELECT *, row_number() OVER (PARTITION BY subscription_id ORDER BY late) AS i,
                  count(*) OVER (PARTITION BY subscription_id) AS n FROM s)
SELECT subscription_id, count(*) AS deliveries, count(*) FILTER (WHERE late > 0) AS late,
       max(late) / 1e6 AS delay_all_s, max(late) FILTER (WHERE i = (99 * n + 99) // 100) / 1e6 AS delay_99_s
FROM r GROUP BY subscription_id
"""
