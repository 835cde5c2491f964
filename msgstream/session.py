"""Session helpers: a tuned local session for command-line use and scratch folders."""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app: str = "msgstream", shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job here relies on.

    The session time zone is pinned to UTC because publish times, pull times and
    day/hour buckets are all defined in UTC (the jobs compute UTC buckets from
    epoch time anyway). AQE stays on so that shuffle partition counts, join
    strategies and skewed joins adapt to the real data size. Streaming state
    (dedup keys, windows) lives in RocksDB with changelog checkpointing, so a
    month of watermarked state does not have to fit in executor heaps.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    It is read from the session (``spark.checkpoint.dir``). A local session
    without the setting gets a private folder. On a cluster a folder of one
    machine would be missing on all others, so there the setting is required.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not re.fullmatch(r"local(\[.*\])?", master):
            raise ValueError(f"spark.checkpoint.dir is not set; {master} needs a folder that all executors share")
        root = tempfile.mkdtemp(prefix="msgstream-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared root for one job run."""
    root = shared_root(spark)
    path = f"{root}/msgstream-runs/{name}-{uuid.uuid4().hex[:12]}"
    local = _local_path(path)
    if local is not None:
        os.makedirs(local, exist_ok=True)
    return path


def _local_path(path: str) -> str | None:
    if path.startswith("file:"):
        return "/" + path[len("file:"):].lstrip("/")
    if "://" not in path:
        return path
    return None


@contextmanager
def plain_renames(spark: SparkSession, *paths: str) -> Iterator[None]:
    """Let streams that start here rename the files of their logs without help from other processes, if ``paths`` are local.

    By default Spark renames each log file of a micro-batch through an interface
    that runs a command several times per file on a local disk. A setting made
    by the user is kept.
    """
    name = "spark.sql.streaming.checkpointFileManagerClass"
    if spark.version < "4.1" or spark.conf.get(name, None) or None in map(_local_path, paths):
        yield
        return
    spark.conf.set(name, "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager")
    try:
        yield
    finally:
        spark.conf.unset(name)
