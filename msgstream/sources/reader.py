"""Executor side of the table backend: reading one slice of a micro-batch as Arrow batches."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql.datasource import InputPartition
from pyspark.sql.types import LongType, StringType, StructField, StructType

from msgstream.sources.table import filesystem, publish_times

ENVELOPE = StructType([
    StructField("messageId", StringType()),
    StructField("data", StringType()),
    StructField("publishTime", LongType()),
])

STORED_COLUMNS = ("message_id", "payload", "publish_ts")


@dataclass(frozen=True)
class Span:
    """Publish times from ``since`` to before ``until``, in microseconds."""

    since: int = -(2**63)
    until: int = 2**63 - 1

    def may_hold(self, times: tuple[int, int] | None) -> bool:
        """Whether rows with these first and last publish times can be in the span."""
        return times is None or (times[1] >= self.since and times[0] < self.until)

    def within(self, rows: pa.RecordBatch) -> pa.RecordBatch:
        if self == Span():
            return rows
        kind = rows.schema.field("publish_ts").type
        published = pc.cast(pc.cast(rows.column("publish_ts"), pa.timestamp("us", kind.tz), safe=False), pa.int64())
        return rows.filter(pc.and_(pc.greater_equal(published, self.since), pc.less(published, self.until)))


class Slice(InputPartition):
    """One task's share of a micro-batch: file row ranges in message order, each with the publish times to read, if not all."""

    def __init__(self, segments: list[tuple[str, int, int, int]], extra: list[str], spans: list[Span] | None = None):
        self.segments = segments
        self.extra = extra
        self.spans = spans or [Span()] * len(segments)


def _decode(payloads: pa.Array) -> pa.Array:
    """Lenient UTF-8 decoding of a binary Arrow array (maximal subparts become U+FFFD).

    A batch that is valid UTF-8 is cast as a whole. Otherwise ASCII rows are
    kept from a zero-copy string view and only the other rows go through
    Python's decoder (``errors="replace"`` follows the same maximal-subpart
    practice as Spark's ``make_valid_utf8``).
    """
    if isinstance(payloads, pa.ChunkedArray):
        payloads = payloads.combine_chunks()
    try:
        return pc.cast(payloads, pa.string())
    except pa.ArrowInvalid:
        pass
    view = payloads.view(pa.string())
    plain = pc.fill_null(pc.string_is_ascii(view), True)
    others = payloads.filter(pc.invert(plain)).to_pylist()
    texts = pa.array([b.decode("utf-8", "replace") for b in others], pa.string())
    return pc.replace_with_mask(view, pc.invert(plain), texts)


def _floor_seconds(ts: pa.Array) -> pa.Array:
    if not pa.types.is_timestamp(ts.type):
        raise TypeError(f"publish_ts must be a timestamp, not {ts.type}")
    per_second = {"s": 1, "ms": 1_000, "us": 1_000_000, "ns": 1_000_000_000}[ts.type.unit]
    ints = pc.cast(ts, pa.int64()) if ts.type.tz is None else pc.cast(ts.cast(pa.timestamp(ts.type.unit)), pa.int64())
    if per_second == 1:
        return ints
    q = pc.divide(ints, per_second)
    fix = pc.and_(pc.less(ints, 0), pc.not_equal(pc.multiply(q, per_second), ints))
    return pc.if_else(fix, pc.subtract(q, 1), q)


def read_slice(part: Slice, schema_fields: list[StructField]):
    """Yield Arrow batches of the envelope (plus extra columns) for one slice."""
    columns = list(STORED_COLUMNS) + [c for c in part.extra if c not in STORED_COLUMNS]
    for (file, lo, hi, _batch), span in zip(part.segments, part.spans):
        fs, p = filesystem(file)
        with fs.open_input_file(p) as f:
            pf = pq.ParquetFile(f)
            offset = 0
            for g in range(pf.metadata.num_row_groups):
                n = pf.metadata.row_group(g).num_rows
                if lo < offset + n and offset < hi and span.may_hold(publish_times(pf.metadata.row_group(g))):
                    for rows in _rows_between(pf, g, columns, max(lo - offset, 0), min(hi - offset, n)):
                        yield _envelope_batch(span.within(rows), part.extra)
                offset += n


def _rows_between(pf: pq.ParquetFile, group: int, columns: list[str], start: int, stop: int):
    """Yield rows ``[start, stop)`` of a row group as they are decoded, and decode no further than needed."""
    at = 0
    for rb in pf.iter_batches(batch_size=8192, row_groups=[group], columns=columns):
        a, b = max(start - at, 0), min(stop - at, rb.num_rows)
        if a < b:
            yield rb.slice(a, b - a)
        at += rb.num_rows
        if at >= stop:
            break


def _envelope_batch(rb: pa.RecordBatch, extra: list[str]) -> pa.RecordBatch:
    arrays = [
        pc.cast(rb.column("message_id"), pa.string()),
        _decode(rb.column("payload")),
        _floor_seconds(rb.column("publish_ts")),
    ]
    return pa.RecordBatch.from_arrays([*arrays, *(rb.column(c) for c in extra)], names=["messageId", "data", "publishTime", *extra])
