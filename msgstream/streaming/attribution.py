"""Crediting purchases to clicks: two message streams joined on the latest earlier row."""

from __future__ import annotations

import pickle
from bisect import bisect_right, insort
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from msgstream.session import work_dir
from msgstream.streaming.jobs import batch_cap, subscription_of
from msgstream.streaming.publish import publish
from msgstream.streaming.run import EpochWriter, Subscription, drain_all
from msgstream.tables import read_table

DAY_US = 86_400_000_000
PERIOD_US = 7 * DAY_US
EVENT = "event_id BIGINT, ts_us BIGINT, user_id BIGINT, event_type STRING, value DOUBLE, props STRING"
CREDITED = "purchase STRING, click_us BIGINT, click_id BIGINT"


def utc_micros(ts: Column) -> Column:
    """Microseconds since the epoch of a timestamp without time zone, read as UTC whatever the session's zone."""
    return F.unix_micros(F.from_utc_timestamp(ts.cast("timestamp"), F.current_timezone()))


def event_message(events: DataFrame) -> DataFrame:
    """Every event as one message: a JSON object in ``payload``, equal for equal rows and different for others."""
    fields = ["event_id", utc_micros(F.col("ts")).alias("ts_us"), "user_id", "event_type", "value", "props"]
    return events.select(F.encode(F.to_json(F.struct(*fields)), "UTF-8").alias("payload"))


def timed_events(stream: DataFrame, delay: str) -> DataFrame:
    """The events of a message stream that have a user and a time, with a watermark on that time."""
    event = stream.select("data", F.from_json("data", EVENT).alias("e")).where("e.user_id IS NOT NULL AND e.ts_us IS NOT NULL")
    return event.select("data", "e.event_id", "e.user_id", "e.ts_us", F.timestamp_micros("e.ts_us").alias("ts")).withWatermark("ts", delay)


def credit(window_us: int):
    """State of one user and week: its purchases, and the clicks that they can be credited to.

    A purchase is passed on when it arrives and again whenever a later click
    that it can be credited to turns up.
    """

    def update(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        clicks, purchases = pickle.loads(state.get[0]) if state.exists else ([], {})
        for frame in frames:
            for is_click, ts, event_id, data in zip(frame["is_click"], frame["ts_us"].tolist(), frame["event_id"].tolist(), frame["data"]):
                if not is_click:
                    purchases.setdefault(data, (ts, "new"))
                elif (at := bisect_right(clicks, (ts, event_id))) == 0 or clicks[at - 1] != (ts, event_id):
                    insort(clicks, (ts, event_id))
        changed = []
        for data, (ts, before) in purchases.items():
            at = bisect_right(clicks, (ts, float("inf")))
            click = clicks[at - 1] if at and clicks[at - 1][0] >= ts - window_us else None
            if click != before:
                purchases[data] = (ts, click)
                changed.append((data, *(click or (None, None))))
        state.update((pickle.dumps((clicks, purchases)),))
        state.setTimeoutTimestamp(max((int(key[1]) + 1) * PERIOD_US // 1000, state.getCurrentWatermarkMs() + 1))
        if changed:
            purchase, click_us, click_id = zip(*changed)
            yield pd.DataFrame({"purchase": purchase, "click_us": pd.array(click_us, "Int64"), "click_id": pd.array(click_id, "Int64")})

    return update


def credited_purchases(purchases: DataFrame, clicks: DataFrame, delay: str) -> DataFrame:
    """Join two message streams: every purchase with the same user's latest click of the 24 hours up to it.

    ``delay`` is how long the streams may bring events late; later ones are
    dropped. State is kept per user and week, so that a busy user is many keys,
    until the watermark passes the week's end. A click of a week's last day
    counts for the next one, too. The result is in update mode: a purchase comes again when
    an arriving click replaces the one it had, so that the row with the latest
    click is right, in whatever order events and micro-batches come.
    """
    period = lambda ts_us: F.floor(ts_us / PERIOD_US).cast("bigint")
    ts_us = F.col("ts_us")
    columns = ["user_id", "ts", "ts_us", "event_id"]
    both = timed_events(purchases, delay).select(*columns, "data", F.lit(False).alias("is_click"), period(ts_us).alias("period")).unionByName(
        timed_events(clicks, delay).select(
            *columns, F.lit("").alias("data"), F.lit(True).alias("is_click"), F.explode(F.array_distinct(F.array(period(ts_us), period(ts_us + DAY_US)))).alias("period")
        )
    )
    return both.groupBy("user_id", "period").applyInPandasWithState(
        credit(DAY_US), CREDITED, "state BINARY", "update", GroupStateTimeout.EventTimeTimeout
    )


def attribution_job(spark: SparkSession, purchases: Subscription, clicks: Subscription, run: str, delay: str) -> DataFrame:
    """Run the join until both subscriptions are drained and return one row per distinct purchase."""
    stream = credited_purchases(purchases.read_stream(spark), clicks.read_stream(spark), delay)
    query = stream.writeStream.outputMode("update").foreachBatch(EpochWriter(f"{run}/credited")).option("checkpointLocation", f"{run}/checkpoint").start()
    drain_all(query, [purchases, clicks])
    return latest_credits(spark.read.schema(CREDITED).parquet(f"{run}/credited"))


def latest_credits(credited: DataFrame) -> DataFrame:
    """Of all rows that the stream has passed on, the one with the latest click for each purchase."""
    latest = credited.groupBy("purchase").agg(F.max(F.struct("click_us", "click_id")).alias("click")).withColumn("e", F.from_json("purchase", EVENT))
    return latest.select(
        "e.event_id", "e.user_id", F.timestamp_micros("e.ts_us").alias("ts"), "e.value", "click.click_id", F.timestamp_micros("click.click_us").alias("click_ts")
    )


def lateness_bound(rows: DataFrame, ts: Column) -> str:
    """A watermark delay that no order of these rows exceeds: the whole time they span."""
    first, last = rows.agg(F.min(ts), F.max(ts)).first()
    return f"{((last or 0) - (first or 0)) // 1_000_000 + 1} seconds"


def stream_purchase_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Publish purchases and clicks to a topic each and credit every purchase to a click."""
    run = work_dir(spark, "stream_purchase_attribution")
    events = read_table(spark, folder, "events")
    subs = []
    for kind in ("purchase", "click"):
        publish(event_message(events.where(F.col("event_type") == kind)), f"{run}/{kind}")
        subs.append(subscription_of(f"{run}/{kind}", f"{run}/{kind}-state", kind, batch_cap(f"{run}/{kind}", 0.5)))
    delay = lateness_bound(events.where("user_id IS NOT NULL"), utc_micros(F.col("ts")))
    return attribution_job(spark, *subs, run, delay)


STREAM_PURCHASE_ATTRIBUTION_SQL = """
WITH e AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
     c AS (SELECT DISTINCT user_id, ts, event_id FROM e WHERE event_type = 'click')
SELECT p.event_id, p.user_id, p.ts, p.value, max(struct_pack(t := c.ts, i := c.event_id)).i AS click_id, max(c.ts) AS click_ts
FROM (SELECT *, row_number() OVER () AS n FROM e WHERE event_type = 'purchase') p
LEFT JOIN c ON c.user_id = p.user_id AND c.ts <= p.ts AND c.ts >= p.ts - INTERVAL 24 HOUR
GROUP BY p.n, p.event_id, p.user_id, p.ts, p.value
"""
