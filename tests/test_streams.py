"""Streaming jobs over the stored logs: final results equal batch computations of the same rows."""

import pytest

from msgstream.operators.dedup import drop_redeliveries
from msgstream.plans.envelope import decode_envelope_of
from msgstream.streaming import jobs
from msgstream.streaming.merge import UpsertWriter, compact_upserts, read_upserts
from msgstream.tables import read_table
from tests.compare import assert_same, assert_same_rows, duck, rows_of_spark
from tests.conftest import data_folder


@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.windowed_publish_counts, jobs.WINDOWED_PUBLISH_COUNTS_SQL),
        (jobs.stream_filter_join_window, jobs.STREAM_FILTER_JOIN_WINDOW_SQL),
        (jobs.sliding_delivery_rate, jobs.SLIDING_DELIVERY_RATE_SQL),
    ],
    ids=["windowed_publish_counts", "stream_filter_join_window", "sliding_delivery_rate"],
)
def test_windowed_streams_match_sql(spark, job, sql):
    folder = data_folder("odd")
    assert_same(job(spark, folder), duck(folder), sql)


def test_stream_dedup_keeps_one_row_per_message(spark):
    folder = data_folder("odd")
    got = jobs.stream_dedup_watermark(spark, folder)
    d = read_table(spark, folder, "deliveries").where("publish_time IS NOT NULL")
    want = d.select("subscription_id", "message_id").distinct()
    assert got.count() == want.count() == got.select("subscription_id", "messageId").distinct().count()
    env = {(r.messageId, r.data, r.publishTime) for r in decode_envelope_of(d).collect()}
    assert all((r.messageId, r.data, r.publishTime) in env for r in got.collect())
    with pytest.raises(ValueError):
        jobs.stream_dedup_watermark(spark, folder, delay="")


def test_merge_upsert_equals_batch_and_is_idempotent(spark, scratch):
    folder = data_folder("odd")
    deliveries = read_table(spark, folder, "deliveries")
    pulls = read_table(spark, folder, "pulls")
    batch = drop_redeliveries(deliveries, pulls).select(
        "subscription_id", "messageId", "deliveries", "first_pull_ts", "data"
    )
    writer = UpsertWriter(spark, f"{scratch}/target", pulls, compact_every=3)
    halves = deliveries.randomSplit([0.5, 0.5], seed=11)
    writer(halves[0], 0)
    writer(halves[1], 1)
    writer(halves[1], 1)
    writer(deliveries, 2)
    got = read_upserts(spark, f"{scratch}/target").select("subscription_id", "message_id", "deliveries", "first_pull_ts", "data")
    assert_same_rows(rows_of_spark(got), rows_of_spark(batch))
    streamed = jobs.stream_merge_upsert(spark, folder).select("subscription_id", "message_id", "deliveries", "first_pull_ts", "data")
    assert_same_rows(rows_of_spark(streamed), rows_of_spark(batch))


def _upserted(spark, target):
    got = read_upserts(spark, target).select("subscription_id", "message_id", "deliveries", "first_pull_ts", "last_pull_ts")
    return sorted(str(tuple(map(_plain, r))) for r in got.collect())


def _batch_upserts(folder, condition="true"):
    rows = duck(folder).execute(f"""
        SELECT d.subscription_id, d.message_id, count(DISTINCT d.ack_id), min(p.pull_ts), max(p.pull_ts)
        FROM deliveries d LEFT JOIN pulls p USING (pull_id) WHERE d.pull_id IS NOT NULL AND {condition} GROUP BY 1, 2""").fetchall()
    return sorted(str(tuple(map(_plain, r))) for r in rows)


@pytest.mark.parametrize("step", ["before", "after"])
def test_a_compaction_interrupted_before_or_after_it_writes_changes_no_result(spark, scratch, monkeypatch, step):
    folder, target = data_folder("odd"), f"{scratch}/target"
    deliveries, pulls = read_table(spark, folder, "deliveries"), read_table(spark, folder, "pulls")
    early, late = deliveries.where("pull_id % 2 = 0"), deliveries.where("pull_id % 2 = 1")
    writer = UpsertWriter(spark, target, pulls, compact_every=2)
    compact = writer._compact

    def stopped():
        if step == "after":
            compact()
        raise OSError("stopped")

    writer(early, 0)
    assert _upserted(spark, target) == _batch_upserts(folder, "pull_id % 2 = 0")
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(writer, "_compact", stopped)
        writer(late, 1)
    assert _upserted(spark, target) == _batch_upserts(folder)
    writer = UpsertWriter(spark, target, pulls, compact_every=2)
    for epoch, batch in enumerate((late, late, early, early, late), 1):
        writer(batch, epoch)
        assert _upserted(spark, target) == _batch_upserts(folder)
    compact_upserts(spark, target, f"{scratch}/compacted")
    assert _upserted(spark, f"{scratch}/compacted") == _batch_upserts(folder)


def _plain(value):
    return value.replace(tzinfo=None) if hasattr(value, "tzinfo") else value


def test_streamed_sessions_are_the_closed_batch_sessions(spark, scratch):
    from pyspark.sql import functions as F

    from msgstream.plans.pulls import consumer_activity_sessions

    folder = data_folder("odd")
    jobs.consumer_sessions_stream_job(jobs.log_stream(spark, folder, "pulls"), f"{scratch}/s", f"{scratch}/ck", delay="1 hour")
    streamed = spark.read.parquet(f"{scratch}/s")
    watermark = read_table(spark, folder, "pulls").agg(F.max("pull_ts")).first()[0] - __import__("datetime").timedelta(hours=1)
    closed = consumer_activity_sessions(spark, folder).where(F.col("session_end") <= F.lit(watermark))
    assert streamed.count() > 0
    assert_same_rows(rows_of_spark(streamed), rows_of_spark(closed))
