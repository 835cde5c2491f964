"""Upserting micro-batches of the delivery stream into a keyed table.

Each micro-batch is aggregated to one state row per ``(subscription_id,
message_id)`` and written to a new folder of the target; readers merge the
states of a key. Merging is idempotent, because a state keeps the set of its ack
ids: a replayed batch, a repeated row or a redelivery seen twice never adds a
delivery, and batch boundaries do not matter. So folders are never overwritten,
and merged folders can stand beside those they were merged from.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgstream.functions.envelope import decode_utf8
from msgstream.sources.table import filesystem

KEY = ["subscription_id", "message_id"]
STATE = (
    "subscription_id BIGINT, message_id STRING, ack_ids ARRAY<STRING>, payload BINARY, "
    "first_key STRUCT<unlogged: BOOLEAN, pull_ts: TIMESTAMP, pull_id: BIGINT, pull_pos: INT>, "
    "first_pull_ts TIMESTAMP, last_pull_ts TIMESTAMP"
)


def _order():
    return F.struct(F.col("pull_ts").isNull().alias("unlogged"), "pull_ts", "pull_id", "pull_pos")


def batch_state(deliveries: DataFrame, pulls: DataFrame) -> DataFrame:
    """Per-key state of one batch of delivery rows."""
    d = deliveries.select("ack_id", "pull_id", "pull_pos", *KEY, "payload").join(
        pulls.select("pull_id", "pull_ts"), "pull_id", "left"
    )
    return d.groupBy(*KEY).agg(
        F.collect_set("ack_id").alias("ack_ids"),
        F.min_by("payload", _order()).alias("payload"),
        F.min(_order()).alias("first_key"),
        F.min("pull_ts").alias("first_pull_ts"),
        F.max("pull_ts").alias("last_pull_ts"),
    )


def merge_states(states: DataFrame) -> DataFrame:
    return states.groupBy(*KEY).agg(
        F.array_distinct(F.flatten(F.collect_list("ack_ids"))).alias("ack_ids"),
        F.min_by("payload", "first_key").alias("payload"),
        F.min("first_key").alias("first_key"),
        F.min("first_pull_ts").alias("first_pull_ts"),
        F.max("last_pull_ts").alias("last_pull_ts"),
    )


class UpsertWriter:
    """``foreachBatch`` function adding the states of each delivery micro-batch to ``target``.

    After every ``compact_every`` batches, the folders they wrote are merged into
    one. A run that stops at any point leaves a right table. The merged folders
    are removed one compaction later, so that readers which have begun can
    finish; those of an earlier run stay until ``compact_upserts`` writes a new table.
    """

    def __init__(self, spark: SparkSession, target: str, pulls: DataFrame, compact_every: int = 100):
        self.spark = spark
        self.target = target.rstrip("/")
        self.fs, self.root = filesystem(self.target)
        self.fs.create_dir(self.root, recursive=True)
        self.pulls = pulls
        self.compact_every = compact_every
        self.fresh: list[str] = []
        self.merged: list[str] = []

    def __call__(self, batch: DataFrame, epoch_id: int):
        self.fresh.append(self._write(batch_state(batch, self.pulls)))
        if len(self.fresh) >= self.compact_every:
            self._compact()

    def _write(self, states: DataFrame) -> str:
        name = f"written={uuid.uuid4().hex}"
        states.write.parquet(f"{self.target}/{name}")
        return name

    def _compact(self) -> None:
        self._write(merge_states(self.spark.read.schema(STATE).parquet(*[f"{self.target}/{name}" for name in self.fresh])))
        for name in self.merged:
            self.fs.delete_dir(f"{self.root}/{name}")
        self.merged, self.fresh = self.fresh, []


def compact_upserts(spark: SparkSession, target: str, new_target: str) -> None:
    """Write the states of ``target``, one row per key, as a new table that later batches can go on with."""
    merged = merge_states(spark.read.schema(STATE).parquet(target))
    merged.write.parquet(f"{new_target.rstrip('/')}/written={uuid.uuid4().hex}")


def read_upserts(spark: SparkSession, target: str) -> DataFrame:
    """The merged table: one row per key with its delivery count, pull span and first payload text."""
    return merge_states(spark.read.schema(STATE).parquet(target)).select(
        *KEY,
        F.size("ack_ids").cast("bigint").alias("deliveries"),
        "first_pull_ts",
        "last_pull_ts",
        decode_utf8("payload").alias("data"),
    )
