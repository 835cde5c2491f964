"""Jobs return all rows or fail: odd paths, tables in part files, empty tables, timeouts, very long numbers."""

import os

import pytest
from msgstream.sources.reader import Slice, read_slice
from msgstream.streaming import jobs
from msgstream.streaming.delivery import positioned
from msgstream.tables import read_table
from tests.conftest import data_folder


def test_positions_under_a_path_with_special_characters(spark, scratch):
    rows = read_table(spark, data_folder("sf0.001"), "published")
    path = f"{scratch}/a b%+c/published.parquet"
    rows.repartition(3).write.parquet(path)
    assert sorted(r.pos for r in positioned(spark, path).select("pos").collect()) == list(range(rows.count()))


def test_log_streams_read_a_folder_of_part_files(spark, scratch):
    whole = data_folder("sf0.001")
    for name in ("published", "topics"):
        read_table(spark, whole, name).repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    parts = sorted(map(tuple, jobs.windowed_publish_counts(spark, scratch).collect()))
    assert parts == sorted(map(tuple, jobs.windowed_publish_counts(spark, whole).collect())) != []


def test_empty_table(spark, scratch):
    read_table(spark, data_folder("sf0.001"), "published").limit(0).coalesce(1).write.parquet(f"{scratch}/published.parquet")
    assert jobs.one_shot_pull(spark, scratch).collect() == []
    assert [tuple(r) for r in jobs.drain_until_empty(spark, scratch).collect()] == [(0, 0)]


def test_handler_handles_every_message_or_fails(spark):
    folder = data_folder("sf0.001")
    ids = {r.message_id for r in read_table(spark, folder, "published").collect()}
    assert {r.messageId for r in jobs.handler_consume(spark, folder).collect()} == ids
    with pytest.raises(TimeoutError):
        jobs.handler_consume(spark, folder, timeout_s=0.01)


def test_a_slice_is_read_batch_by_batch(spark, scratch):
    read_table(spark, data_folder("sf0.01"), "published").coalesce(1).write.option("parquet.block.size", 65_536).parquet(f"{scratch}/t")
    file = next(os.path.join(scratch, "t", f) for f in os.listdir(f"{scratch}/t") if f.endswith(".parquet"))
    batches = read_slice(Slice([(file, 10, 1_500, 0)], []), [])
    first = next(batches)
    assert 0 < first.num_rows <= 1_490 == first.num_rows + sum(b.num_rows for b in batches)
