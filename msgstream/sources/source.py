"""The ``msgstream`` and ``msgstreamV1`` data sources (table backend).

``spark.readStream.format("msgstream")`` reads a subscription of a message
table as an unbounded ``messageId STRING, data STRING, publishTime BIGINT``
table:

* each micro-batch takes at most ``maxMessages`` messages (``latestOffset``
  caps the range),
* a batch is cut into at most ``numPartitions`` contiguous slices, one task
  each (``partitions``),
* a batch is acknowledged only after Spark has committed it (``commit``), by
  appending its row ranges to the acknowledgement table; a fresh checkpoint
  starts after the subscription's last acknowledgement,
* a range always yields the same rows, so a failed batch replays exactly.

``msgstreamV1`` is the legacy name: same rows and options, but
``numPartitions`` is not read and batches are spread over the default
parallelism. Both refuse a user-supplied schema.

``spark.read.format("msgstream")`` reads the next ``maxMessages`` unacknowledged
messages once and acknowledges nothing (see :func:`msgstream.streaming.run.pull_once`).

Options: ``projectId``, ``subscriptionId``, ``jsonKey`` (required; the table
backend does not use the key), ``maxMessages`` (1000), ``numPartitions`` (1),
``path`` (the message table), ``ackPath`` (default ``<path>/_acks``),
``extraColumns`` (comma-separated stored columns appended after the envelope,
e.g. ``payload,topic_id``), ``backend`` (``table`` or ``service``).
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    EqualTo,
    GreaterThan,
    GreaterThanOrEqual,
    LessThan,
    LessThanOrEqual,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from msgstream.operators.split import slice_bounds
from msgstream.sources import service
from msgstream.sources.options import CURRENT_FORMAT, LEGACY_FORMAT, OptionError, SourceOptions
from msgstream.sources.reader import ENVELOPE, Slice, Span, read_slice
from msgstream.sources.table import AckTable, MessageTable, Rewind, filesystem
from msgstream.sources.topic_sink import TopicSink


class _CaseInsensitive(dict):
    def get(self, key, default=None):
        return super().get(key.lower(), default)


def subscription_name(opts: SourceOptions) -> str:
    return f"projects/{opts.project_id}/subscriptions/{opts.subscription_id}".replace("/", "~")


class _Settings:
    """Validated options plus the table backend's locations."""

    def __init__(self, options: dict, source_format: str, default_partitions: int | None):
        given = {k.lower(): v for k, v in options.items()}
        options = _CaseInsensitive(given)
        backend = (options.get("backend") or "table").lower()
        self.backend = backend
        self.opts = SourceOptions.parse(options, source_format)
        if source_format == LEGACY_FORMAT:
            self.num_partitions = default_partitions or 1
        else:
            self.num_partitions = self.opts.num_partitions
        self.max_messages = self.opts.max_messages
        self.path = options.get("path")
        if not self.path:
            raise OptionError("path", "option 'path' (the message table, or the landing table of the service backend) is required")
        ack = options.get("ackPath")
        self.ack_path = ack or self.path.rstrip("/") + "/_acks"
        self.subscription = subscription_name(self.opts)
        extra = options.get("extraColumns") or ""
        self.extra = [c.strip() for c in extra.split(",") if c.strip()]
        self.start = options.get("startPos")
        self.end = options.get("endPos")
        self.client_factory = options.get("clientFactory")
        self.raw = dict(given)

    def schema(self, stored: pa.Schema | None = None) -> StructType:
        fields = list(ENVELOPE.fields)
        if self.extra:
            if stored is None:
                raise OptionError("extraColumns", "extra columns need a readable message table")
            for c in self.extra:
                if c not in stored.names:
                    raise OptionError("extraColumns", f"column '{c}' is not in the message table")
                fields.append(StructField(c, from_arrow_type(stored.field(c).type)))
        return StructType(fields)


def _stored_schema(path: str) -> pa.Schema | None:
    files = MessageTable(path).layout()
    if not files:
        return None
    fs, p = filesystem(files[0].path)
    with fs.open_input_file(p) as f:
        return pq.ParquetFile(f).schema_arrow


class _Base(DataSource):
    source_format = CURRENT_FORMAT
    default_partitions: int | None = None

    def __init__(self, options):
        super().__init__(options)
        self.settings = _Settings(dict(options), self.source_format, self.default_partitions)
        if self.settings.backend not in ("table", "service"):
            raise OptionError("backend", f"unknown backend {self.settings.backend!r}")

    @classmethod
    def name(cls) -> str:
        return cls.source_format

    def schema(self):
        return self.settings.schema(_stored_schema(self.settings.path) if self.settings.extra else None)

    def _check_schema(self, schema: StructType):
        if [(f.name, f.dataType) for f in schema.fields] != [(f.name, f.dataType) for f in self.schema().fields]:
            raise OptionError("user_schema", f"{self.source_format} has a fixed schema; a user-supplied schema is not allowed")

    def streamReader(self, schema):
        self._check_schema(schema)
        if self.settings.backend == "service":
            return service.ServiceStreamReader(self.settings, schema)
        return TableStreamReader(self.settings, schema)

    def reader(self, schema):
        self._check_schema(schema)
        if self.settings.backend == "service":
            raise OptionError("backend", "one-shot reads of the service backend go through the landed table (backend=table)")
        return TableBatchReader(self.settings, schema)


class MessageStreamSource(_Base):
    source_format = CURRENT_FORMAT


class LegacyMessageStreamSource(_Base):
    source_format = LEGACY_FORMAT


def plan_slices(settings: _Settings, table: MessageTable, start: int, end: int, rewind: Rewind, wanted: Span = Span()) -> list[Slice]:
    files = table.layout()
    if not files or files[-1].start + files[-1].rows < end:
        raise RuntimeError(f"message table {settings.path} holds fewer than {end} messages; it must only grow")
    out = []
    for lo, hi in slice_bounds(min(table.advance(start, 0, rewind), end), end, settings.max_messages, settings.num_partitions):
        again = table.segments(lo, min(hi, rewind.before), files)
        new = table.segments(max(lo, rewind.before), hi, files)
        spans = [Span(max(rewind.since, wanted.since), wanted.until)] * len(again) + [wanted] * len(new)
        out.append(Slice(again + new, settings.extra, spans))
    return out


class TableStreamReader(DataSourceStreamReader):
    def __init__(self, settings: _Settings, schema: StructType):
        self.settings = settings
        self.fields = list(schema.fields)
        self.table = MessageTable(settings.path)
        self.acks = AckTable(settings.ack_path, cache=True)
        self.rewind = self.acks.rewound(settings.subscription)
        self.cursor: int | None = None

    def _offset(self, pos: int) -> dict[str, int]:
        return {"pos": pos, "rewind": self.rewind.number} if self.rewind.number else {"pos": pos}

    def initialOffset(self):
        return self._offset(self.acks.last_ack(self.settings.subscription))

    def latestOffset(self):
        if self.cursor is None:
            self.cursor = self.acks.last_ack(self.settings.subscription)
        self.cursor = self.table.advance(self.cursor, self.settings.max_messages, self.rewind)
        return self._offset(self.cursor)

    def partitions(self, start, end):
        if start.get("rewind", 0) != self.rewind.number:
            raise RuntimeError(f"{self.settings.subscription} was set back after this checkpoint was made; start with a new checkpoint")
        s, e = int(start["pos"]), int(end["pos"])
        self.cursor = max(self.cursor or 0, s, e)
        if e <= s:
            return []
        return plan_slices(self.settings, self.table, s, e, self.rewind)

    def read(self, partition):
        return read_slice(partition, self.fields)

    def commit(self, end):
        self.acks.acknowledge(self.settings.subscription, self.table, int(end["pos"]))


class TableBatchReader(DataSourceReader):
    """One bounded pull: the next ``maxMessages`` unacknowledged messages (or an explicit range)."""

    def __init__(self, settings: _Settings, schema: StructType):
        self.settings = settings
        self.fields = list(schema.fields)
        self.wanted = Span()

    def pushFilters(self, filters):
        """Row groups without the publish times asked for are not read; Spark still checks every row."""
        for f in filters:
            if getattr(f, "attribute", None) == ("publishTime",):
                since, until = self.wanted.since, self.wanted.until
                if isinstance(f, (EqualTo, GreaterThan, GreaterThanOrEqual)):
                    since = max(since, f.value * 1_000_000)
                if isinstance(f, (EqualTo, LessThan, LessThanOrEqual)):
                    until = min(until, (f.value + 1) * 1_000_000)
                self.wanted = Span(since, until)
            yield f

    def partitions(self):
        table, acks = MessageTable(self.settings.path), AckTable(self.settings.ack_path)
        rewind = acks.rewound(self.settings.subscription)
        if self.settings.start is not None and self.settings.end is not None:
            s, e = int(self.settings.start), int(self.settings.end)
        else:
            s = acks.last_ack(self.settings.subscription)
            e = table.advance(s, self.settings.max_messages, rewind)
        slices = plan_slices(self.settings, table, s, e, rewind, self.wanted) if e > s else []
        return slices or [Slice([], self.settings.extra)]

    def read(self, partition):
        return read_slice(partition, self.fields)


def register(spark) -> None:
    """Register both source names and the publishing sink on a session (once per session)."""
    if getattr(spark, "_msgstream_registered", False):
        return
    legacy = type(
        "LegacyMessageStreamSourceAtParallelism",
        (LegacyMessageStreamSource,),
        {"default_partitions": spark.sparkContext.defaultParallelism, "__module__": __name__},
    )
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")  # else Spark refuses readers that take filters
    spark.dataSource.register(MessageStreamSource)
    spark.dataSource.register(legacy)
    spark.dataSource.register(TopicSink)
    spark._msgstream_registered = True
