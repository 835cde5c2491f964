"""Building blocks for delivery-log analytics.

The delivery log is dirty by design: a pull response row can be logged twice
(same ``ack_id``), messages are redelivered under new ack ids, acks repeat and
some refer to nothing. These helpers give every job the same definitions:

* a *delivery* is one distinct ``ack_id`` (copies collapse),
* a delivery's *first ack* is the earliest ``ack_ts`` of its ack id,
* it is *acknowledged in time* when some ack of its id lands no later than its
  pull's ``pull_ts`` plus the subscription's ``ack_deadline_s``.

All of them are plain aggregates and joins, so Catalyst prunes columns into
the Parquet scans and AQE chooses broadcast or sort-merge joins from the real
sizes at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELIVERY_COLUMNS = ("ack_id", "pull_id", "pull_pos", "subscription_id", "message_id", "payload", "publish_time", "delivery_attempt")


def distinct_deliveries(deliveries: DataFrame, *columns: str) -> DataFrame:
    """One row per ``ack_id``; rows equal in ack_id are copies, so any one represents it.

    Only the requested columns travel through the shuffle.
    """
    cols = ["ack_id"] + [c for c in columns if c != "ack_id"]
    return deliveries.select(*cols).dropDuplicates(["ack_id"])


def distinct_within(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Drop delivery copies inside the partitioning of a later grouping key.

    Copies are equal rows, so they agree on any key derived from a delivery
    (its pull, subscription, message, pull hour, ...). Hash-partitioning once on
    ``keys`` and dropping duplicates of ``keys + [ack_id]`` there lets the
    following aggregation on ``keys`` reuse the same partitioning: one shuffle
    of the log instead of two.
    """
    return rows.repartition(*keys).dropDuplicates(list(keys) + ["ack_id"])


def first_acks(acks: DataFrame) -> DataFrame:
    """``ack_id -> first_ack_ts`` (earliest acknowledgement of each token); partial aggregation map-side."""
    return acks.groupBy("ack_id").agg(F.min("ack_ts").alias("first_ack_ts"))


def acked_ids(acks: DataFrame) -> DataFrame:
    """Distinct ack ids that were acknowledged at least once."""
    return acks.select("ack_id").distinct()


def pull_times(pulls: DataFrame) -> DataFrame:
    return pulls.select("pull_id", "pull_ts")


def with_pull_ts(deliveries: DataFrame, pulls: DataFrame, how: str = "inner") -> DataFrame:
    """Attach ``pull_ts`` from the pull log (inner: drop deliveries whose pull is unknown)."""
    return deliveries.join(pull_times(pulls), "pull_id", how)


def deadlines(subscriptions: DataFrame) -> DataFrame:
    return subscriptions.select("subscription_id", "ack_deadline_s")


def in_time_acked(deliveries: DataFrame, acks: DataFrame, pulls: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Distinct deliveries acknowledged in time, with their ``pull_ts``.

    Acknowledged in time: some ack of the token has ``ack_ts <= pull_ts +
    ack_deadline_s``, which is the same as the earliest ack meeting it.
    Deliveries whose pull or subscription is unknown are dropped. Dropping
    copies and finding acks share one shuffle of the log on ``ack_id``.
    """
    d = distinct_deliveries(deliveries, "pull_id", "subscription_id", "message_id").join(first_acks(acks), "ack_id")
    d = with_pull_ts(d, pulls).join(deadlines(subscriptions), "subscription_id")
    return d.where(F.col("first_ack_ts") <= F.col("pull_ts") + F.make_dt_interval(secs=F.col("ack_deadline_s")))


def seconds_between(later, earlier) -> F.Column:
    """Difference of two timestamps in seconds as DOUBLE, exact to the microsecond."""
    later = F.col(later) if isinstance(later, str) else later
    earlier = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(1e6)


def eligible_messages(subscriptions: DataFrame, published: DataFrame) -> DataFrame:
    """Messages each subscription should receive: its topic's messages published at or after it was created.

    Each message fans out to the few subscriptions of its topic. The subscription
    side is small (one row per subscription), so AQE broadcasts it when its
    measured size allows and falls back to a sort-merge join otherwise.
    """
    subs = subscriptions.where(F.col("topic_id").isNotNull()).select(
        "subscription_id", "topic_id", F.col("created_ts").alias("sub_created_ts")
    )
    return published.join(subs, "topic_id").where(F.col("publish_ts") >= F.col("sub_created_ts"))
