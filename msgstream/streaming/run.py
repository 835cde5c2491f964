"""Running subscriptions: stream, drain, one-shot pulls and per-message handlers.

These helpers wrap the ``msgstream`` source so that jobs read like the
service's client programs: pull once and acknowledge, consume with a handler
until a timeout, or drain a stream and stop cleanly.
"""

from __future__ import annotations

import ast
import datetime as dt
import json
import logging
import time
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from msgstream.sources.options import CURRENT_FORMAT, OptionError, SourceOptions
from msgstream.sources.reader import ENVELOPE, Slice, read_slice
from msgstream.sources.source import register, subscription_name
from msgstream.sources.table import AckTable, MessageTable, Rewind, filesystem, micros

log = logging.getLogger(__name__)


@dataclass
class Subscription:
    """A named subscription of a message table, with its own acknowledgement state."""

    path: str
    ack_path: str
    project: str = "local"
    name: str = "default"
    max_messages: int = 1000
    num_partitions: int = 1
    source_format: str = CURRENT_FORMAT
    extra_columns: list[str] = field(default_factory=list)
    json_key: str = "unused-for-table-backend"

    def __post_init__(self):
        self._table = MessageTable(self.path)

    def options(self) -> dict[str, str]:
        o = {
            "projectId": self.project,
            "subscriptionId": self.name,
            "jsonKey": self.json_key,
            "maxMessages": str(self.max_messages),
            "path": self.path,
            "ackPath": self.ack_path,
        }
        if self.source_format == CURRENT_FORMAT:
            o["numPartitions"] = str(self.num_partitions)
        if self.extra_columns:
            o["extraColumns"] = ",".join(self.extra_columns)
        return o

    @property
    def key(self) -> str:
        return subscription_name(SourceOptions(self.project, self.name, None, self.max_messages, None))

    def last_ack(self) -> int:
        return AckTable(self.ack_path).last_ack(self.key)

    def available(self) -> int:
        return self._table.available()

    def advance(self, start: int, rewind: Rewind) -> int:
        """The position after the next ``max_messages`` messages."""
        return self._table.advance(start, self.max_messages, rewind)

    def acknowledge_to(self, pos: int) -> int:
        return AckTable(self.ack_path).acknowledge(self.key, self._table, pos)

    def rewound(self) -> Rewind:
        return AckTable(self.ack_path).rewound(self.key)

    def set_back(self, since: dt.datetime) -> None:
        """Read everything published at ``since`` or later once more; earlier messages stay acknowledged.

        Stop the subscription's streams first, and start new ones with a new checkpoint.
        """
        if since.tzinfo is None:
            raise ValueError("the time to set a subscription back to needs a time zone")
        AckTable(self.ack_path).set_back(self.key, micros(since))

    def read_stream(self, spark: SparkSession, schema=None) -> DataFrame:
        """The subscription as a streaming DataFrame. A user schema is refused here, at load."""
        if schema is not None:
            raise OptionError("user_schema", f"{self.source_format} has a fixed schema; a user-supplied schema is not allowed")
        register(spark)
        return spark.readStream.format(self.source_format).options(**self.options()).load()

    def read(self, spark: SparkSession, start: int | None = None, end: int | None = None) -> DataFrame:
        """A bounded batch read (the next ``max_messages`` unacknowledged, or an explicit range); acknowledges nothing.

        The envelope schema is given up front, which spares a round trip to the
        Python planner per read; the source checks it against its own.
        """
        register(spark)
        r = spark.read.format(self.source_format)
        if not self.extra_columns:
            r = r.schema(ENVELOPE)
        r = r.options(**self.options())
        if start is not None and end is not None:
            r = r.option("startPos", str(start)).option("endPos", str(end))
        return r.load()


def _position(offset) -> int | None:
    """The position in an end offset of the source, as progress reports give it."""
    if isinstance(offset, str):
        try:
            offset = json.loads(offset)
        except ValueError:
            offset = ast.literal_eval(offset)
    return int(offset["pos"]) if isinstance(offset, dict) and "pos" in offset else None


def last_end_offset(query: StreamingQuery) -> int | None:
    """End position of the last batch the query completed, from its progress reports."""
    for progress in reversed(query.recentProgress or []):
        for src in progress["sources"]:
            if (end := _position(src["endOffset"])) is not None:
                return end
    return None


def drain(query: StreamingQuery, subscription: Subscription | None = None) -> int | None:
    """Process everything available, stop, and acknowledge the final batch.

    Spark acknowledges a batch when it plans the next one, so the last batch
    of a run would stay unacknowledged; after a clean finish it is
    acknowledged here, up to the end offset of the last progress report.
    """
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    end = last_end_offset(query)
    if subscription is not None and end is not None:
        subscription.acknowledge_to(end)
    return end


def drain_all(query: StreamingQuery, subscriptions: list[Subscription]) -> None:
    """``drain`` for a query over several subscriptions, given in the order in which the query reads them."""
    drain(query)
    ends: list[int | None] = [None] * len(subscriptions)
    for progress in query.recentProgress or []:
        ends = [e if (pos := _position(s["endOffset"])) is None else pos for e, s in zip(ends, progress["sources"], strict=True)]
    for subscription, end in zip(subscriptions, ends):
        if end is not None:
            subscription.acknowledge_to(end)


def run_once(query: StreamingQuery, subscription: Subscription) -> int:
    """Wait for a ``trigger(once=True)`` query, then acknowledge its batch; returns rows read."""
    query.awaitTermination()
    end = last_end_offset(query)
    if end is not None:
        subscription.acknowledge_to(end)
    rows = 0
    for progress in query.recentProgress or []:
        rows += int(progress["numInputRows"])
    return rows


def pull_once(spark: SparkSession, subscription: Subscription, sink: str, extra: dict | None = None) -> int:
    """One bounded pull: write the next ``max_messages`` unacknowledged messages to ``sink``, then acknowledge them.

    The range is fixed first, so exactly the written rows are acknowledged; a
    pull that finds nothing writes nothing and sends no acknowledgement.
    Returns the number of messages pulled.
    """
    start, rewind = subscription.last_ack(), subscription.rewound()
    end = subscription.advance(start, rewind)
    if end <= start:
        return 0
    df = subscription.read(spark, start, end)
    for name, value in (extra or {}).items():
        df = df.withColumn(name, F.lit(value))
    df.write.mode("overwrite").parquet(sink)
    pulled = end - start if start >= rewind.before else spark.read.parquet(sink).count()
    subscription.acknowledge_to(end)
    log.info("pulled %d messages from %s", pulled, subscription.key)
    return pulled


def _pull_client(subscription: Subscription, sink: str, first: int, start: int, rounds: int):
    """A client that runs in a task: it pulls, writes and acknowledges round after round, from position ``start`` on."""
    path, ack_path, key, cap, extra = subscription.path, subscription.ack_path, subscription.key, subscription.max_messages, subscription.extra_columns

    def pull(_) -> Iterator[pa.RecordBatch]:
        table, acks = MessageTable(path), AckTable(ack_path, cache=True)
        fs, root = filesystem(sink)
        files = list(table.layout())
        end = min(files[-1].start + files[-1].rows, start + rounds * cap)
        at = acks.last_ack(key)  # beyond start if the task runs again
        counts = [min(cap, at - lo) for lo in range(start, at, cap)]
        rows = read_slice(Slice(table.segments(at, end, files), extra), ENVELOPE.fields)
        held: list[pa.RecordBatch] = []
        while at < end:
            n = min(cap, end - at)
            while sum(b.num_rows for b in held) < n:
                held.append(next(rows))
            pulled = pa.Table.from_batches(held)
            folder = f"{root}/round={first + len(counts)}"
            fs.create_dir(folder, recursive=True)
            with fs.open_output_stream(f"{folder}/part-00000.parquet") as out:
                pq.write_table(pulled.slice(0, n), out)
            held = pulled.slice(n).to_batches()
            acks.acknowledge(key, table, at + n, files)
            at += n
            counts.append(n)
        yield pa.RecordBatch.from_pydict({"n": pa.array(counts, pa.int64())})

    return pull


def pull_until_empty(spark: SparkSession, subscription: Subscription, sink: str, rounds_a_task: int = 1_000) -> list[int]:
    """Repeat ``pull_once`` into ``<sink>/round=<r>`` until a pull finds nothing; returns the messages of each round.

    Rounds follow each other, as each is acknowledged before the next one. They
    run on an executor, ``rounds_a_task`` to a task, so that a round costs no
    Spark job and messages do not pass through the driver.
    """
    counts: list[int] = []
    while not counts or counts[-1]:
        start = subscription.last_ack()
        if start < subscription.rewound().before or subscription.available() <= start:
            counts.append(pull_once(spark, subscription, f"{sink}/round={len(counts)}"))
            continue
        client = _pull_client(subscription, sink, len(counts), start, rounds_a_task)
        counts += [r.n for r in spark.range(0, 1, 1, 1).mapInArrow(client, "n BIGINT").collect()]
        log.info("pulled %d messages in %d rounds from %s", sum(counts), len(counts), subscription.key)
    return counts


def wait_drained(query: StreamingQuery, subscription: Subscription, timeout_s: float | None) -> bool:
    """Poll until the query has committed everything available, or the timeout, if any, passes."""
    deadline = time.monotonic() + (float("inf") if timeout_s is None else timeout_s)
    while time.monotonic() < deadline:
        if query.exception() is not None:
            raise query.exception()
        end = last_end_offset(query)
        status = query.status
        if end is not None and end >= subscription.available() and not status["isTriggerActive"]:
            return True
        if end is None and subscription.available() == subscription.last_ack() and not status["isTriggerActive"]:
            return True
        time.sleep(0.25)
    return False


def consume(spark: SparkSession, subscription: Subscription, handler, checkpoint: str,
            timeout_s: float | None = 30.0, trigger: str = "1 second") -> bool:
    """Call ``handler`` on every message on executors; stop after draining or after ``timeout_s``.

    With ``timeout_s=None`` only draining ends it.

    ``handler`` is anything ``writeStream.foreach`` accepts (a function of a
    row, or an object with ``open``/``process``/``close``). A batch is
    acknowledged only after every task of it handled its messages; a handler
    error fails the query, and the batch is handled again on restart.
    Returns whether everything was handled before the timeout.
    """
    q = (
        subscription.read_stream(spark).writeStream.foreach(handler)
        .option("checkpointLocation", checkpoint).trigger(processingTime=trigger).start()
    )
    try:
        done = wait_drained(q, subscription, timeout_s)
    finally:
        q.stop()
    if q.exception() is not None:
        raise q.exception()
    end = last_end_offset(q)
    if end is not None:
        subscription.acknowledge_to(end)
    return done


class LineWriter:
    """A message handler that writes one line per message, ``'Data : ' + data``.

    Lines of one task and batch are written as one Parquet file named after the
    partition and batch id, so a replayed batch overwrites its own files.
    """

    def __init__(self, folder: str, prefix: str = "Data : "):
        self.folder = folder.rstrip("/")
        self.prefix = prefix

    def open(self, partition_id, epoch_id):
        self.name = f"part-{epoch_id:010d}-{partition_id:05d}.parquet"
        self.ids, self.lines = [], []
        return True

    def process(self, row):
        self.ids.append(row["messageId"])
        self.lines.append(self.prefix + (row["data"] if row["data"] is not None else ""))

    def close(self, error):
        if error is not None:
            return
        fs, root = filesystem(self.folder)
        fs.create_dir(root, recursive=True)
        staging = f"{root}/.{self.name}-{uuid.uuid4().hex}.tmp"
        with fs.open_output_stream(staging) as out:
            pq.write_table(pa.table({"messageId": pa.array(self.ids, pa.string()), "line": pa.array(self.lines, pa.string())}), out)
        fs.move(staging, f"{root}/{self.name}")


class EpochWriter:
    """``foreachBatch`` sink that writes each micro-batch to ``<path>/epoch=<id>``, overwriting on replay.

    Extra literal columns (a run number, say) and a per-batch transformation can be added.
    """

    def __init__(self, path: str, columns: dict | None = None, transform=None):
        self.path = path.rstrip("/")
        self.columns = columns or {}
        self.transform = transform

    def __call__(self, df: DataFrame, epoch_id: int):
        for name, value in self.columns.items():
            df = df.withColumn(name, F.lit(value))
        if self.transform is not None:
            df = self.transform(df, epoch_id)
        df.write.mode("overwrite").parquet(f"{self.path}/epoch={epoch_id}")


def read_epochs(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read what an :class:`EpochWriter` wrote, with the ``epoch`` column."""
    fs, root = filesystem(path)
    if fs.get_file_info(root).type != pafs.FileType.Directory:
        if schema is None:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)
