"""The msgstream source over small message tables built here: caps, slices, acknowledgement, restarts."""

import datetime as dt
import os

import pytest
from msgstream.streaming.jobs import batch_sizes_job
from msgstream.streaming.run import EpochWriter, Subscription, drain


def stream_to(spark, sub, sink, checkpoint, fail_at=None):
    writer = EpochWriter(sink)

    def write(df, epoch_id):
        if epoch_id == fail_at:
            raise RuntimeError("sink failure made up for the test")
        writer(df, epoch_id)

    q = sub.read_stream(spark).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).start()
    if fail_at is None:
        return drain(q, sub)
    with pytest.raises(Exception):
        q.processAllAvailable()
    q.stop()


def test_empty_table_yields_nothing(spark, scratch):
    sub = Subscription(f"{scratch}/missing", f"{scratch}/acks", name="empty", max_messages=5)
    stream_to(spark, sub, f"{scratch}/out", f"{scratch}/ck")
    assert sub.last_ack() == 0
    assert not os.path.exists(f"{scratch}/out") or spark.read.parquet(f"{scratch}/out").count() == 0
    assert batch_sizes_job(spark, sub, f"{scratch}/run").count() == 0
