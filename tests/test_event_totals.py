"""Hourly event totals, restarted and in other batches, on messages made up for the test; compacted sinks read while they change."""

import json
import random
from collections import defaultdict
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from msgstream.streaming import compaction
from msgstream.streaming.event_totals import  stream_event_totals
from msgstream.tables import read_table
from tests.compare import assert_same, duck, rows_of_spark
from tests.conftest import data_folder

OTHERS = [
    b"", b"7", b"[]", b'{"kind":"a"}', b'{"kind":"a","unit":"s","amount":"1","ts":5}', b'{"kind":"a","unit":"s","amount":1,"ts":5.0}',
    b'{"kind":"a","unit":"s","amount":1,"ts":5} x', b'\xff{"kind":"a","unit":"s","amount":1,"ts":5}', b'{"Kind":"a","unit":"s","amount":1,"ts":5}',
    b'{"kind":null,"unit":"s","amount":1,"ts":5}', b'{"kind":"a","unit":"s","amount":true,"ts":5}', b'{"kind":"a","unit":"s","amount":1,"ts":253402300800000}',
]


def test_tables(spark):
    got = stream_event_totals(spark, data_folder("odd"))
    assert got.count() == got.select("topic_id", "kind", "unit", "hour").distinct().count() > 0


def test_compaction(spark):
    assert_same(compaction.compact_stream_sink(spark, data_folder("odd")), duck(data_folder("odd")), compaction.COMPACT_STREAM_SINK_SQL)


def test_interrupted_compaction(spark, scratch):
    """Readers see all rows once before, between and after the steps, and a second run finishes what the first left."""
    rows = read_table(spark, data_folder("odd"), "published").select("message_id", "payload", "publish_ts", "topic_id", F.to_date("publish_ts").alias("publish_date"))
    for _ in range(3):
        rows.withColumn("message_id", F.concat("message_id", F.lit(f"-{_}"))).write.mode("append").partitionBy("topic_id", "publish_date").parquet(f"{scratch}/sink")
    compaction.register_sink(spark, "landed_for_test", f"{scratch}/sink", f"{scratch}/table")
    try:
        seen = lambda: rows_of_spark(spark.table("landed_for_test"))
        before = seen()
        assert len(before) == 3 * rows.count()
        crowded = compaction.rewrite(spark, "landed_for_test", f"{scratch}/first")
        assert seen() == before and len(crowded) > 2
        compaction.switch(spark, "landed_for_test", f"{scratch}/first", crowded[: len(crowded) // 2])
        assert seen() == before
        assert compaction.compact(spark, "landed_for_test", scratch) == len(crowded) - len(crowded) // 2
        assert compaction.compact(spark, "landed_for_test", scratch) == 0
        assert seen() == before
        assert {r.files for r in compaction.partition_files(spark, "landed_for_test").collect()} == {1}
    finally:
        spark.sql("DROP TABLE landed_for_test")
