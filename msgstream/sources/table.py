"""The message table and its acknowledgement table (the table backend).

Message table (``path``)
    Either a Parquet file or folder read as one immutable batch, or a folder of
    ``publishBatch=<n>/`` sub-folders written by :func:`msgstream.streaming.publish.publish`,
    each visible once it holds ``_SUCCESS``. Listing stops at the first
    incomplete folder, so readers never see a half-written append. Rows carry
    ``message_id STRING, payload BINARY, publish_ts TIMESTAMP`` and any extra
    columns.

Positions
    Message order is (batch number, file name, row index). A subscription's
    offset is the number of rows consumed, ``{"pos": n}``, and is mapped back to
    file row ranges through Parquet footers, each opened once - only metadata is
    read on the driver; payloads are read by executors.

Acknowledgement table (``ackPath``)
    One small Parquet file per acknowledged range under
    ``subscription=<name>/block=<n>/``, named by its end position; a block
    holds the ranges ending in one span of ``ACK_BLOCK`` positions, so finding
    the last acknowledged position lists only the newest block, however long
    the subscription has run. Ranges are contiguous from 0 and never overlap;
    acknowledging a range again writes nothing.

Setting back
    A subscription can be set back to a publish time: what was published since
    then is unacknowledged again. Its ranges then start from 0 anew, in a folder
    named for the time and for the position up to which it holds; earlier
    messages below that position are passed over. Files that hold only such
    messages are known by the statistics in their footers and are not read.
"""

from __future__ import annotations

import datetime as _dt
import os
import re
import uuid
from bisect import bisect_right
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq

BATCH_DIR = re.compile(r"^publishBatch=(\d+)$")
ACK_FILE = re.compile(r"^ack-(\d{20})-(\d{20})\.parquet$")
ACK_BLOCK_DIR = re.compile(r"^block=(\d+)$")
REWIND_DIR = re.compile(r"^_rewind-(\d+)-(\d+)-(-?\d+)$")
# Positions per block folder of acknowledgement files.
ACK_BLOCK = 1_000_000
SUCCESS = "_SUCCESS"

ACK_SCHEMA = pa.schema([
    ("subscription", pa.string()),
    ("publishBatch", pa.int64()),
    ("file", pa.string()),
    ("rowStart", pa.int64()),
    ("rowEnd", pa.int64()),
    ("posStart", pa.int64()),
    ("posEnd", pa.int64()),
    ("ackTs", pa.timestamp("us", tz="UTC")),
])


def filesystem(path: str) -> tuple[pafs.FileSystem, str]:
    """A pyarrow filesystem and in-filesystem path for a local path or URI."""
    if path.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), os.path.abspath(path)


def qualified(fs: pafs.FileSystem, path: str) -> str:
    if isinstance(fs, pafs.LocalFileSystem):
        return "file://" + path
    return f"{fs.type_name}://{path}"


EPOCH = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)


def micros(time: _dt.datetime) -> int:
    """Microseconds since 1970; a time without a zone, as Parquet files may hold, is in UTC."""
    return ((time if time.tzinfo else time.replace(tzinfo=_dt.timezone.utc)) - EPOCH) // _dt.timedelta(microseconds=1)


@dataclass(frozen=True)
class DataFile:
    batch: int
    path: str
    rows: int
    start: int
    newest: int | None = None


@dataclass(frozen=True)
class Rewind:
    """Of the positions below ``before``, only messages published at ``since`` (microseconds) or later are read."""

    number: int = 0
    before: int = 0
    since: int = 0

    def passes_over(self, file: DataFile) -> bool:
        return file.newest is not None and file.newest < self.since and file.start + file.rows <= self.before


# Footers opened at a time when a reader meets new files.
FOOTER_READERS = 32


def publish_times(group: pq.RowGroupMetaData) -> tuple[int, int] | None:
    """First and last publish time of a row group by its statistics, if it has any."""
    for i in range(group.num_columns):
        column = group.column(i)
        if column.path_in_schema == "publish_ts" and column.statistics is not None and column.statistics.has_min_max:
            if isinstance(column.statistics.max, _dt.datetime):
                return micros(column.statistics.min), micros(column.statistics.max)
    return None


def _footer(fs: pafs.FileSystem, path: str) -> tuple[int, int | None]:
    """A file's number of rows and latest publish time."""
    with fs.open_input_file(path) as f:
        meta = pq.ParquetFile(f).metadata
    times = [publish_times(meta.row_group(g)) for g in range(meta.num_row_groups)]
    return meta.num_rows, max(t[1] for t in times) if times and None not in times else None


def _parquet_files(fs: pafs.FileSystem, folder: str) -> list[pafs.FileInfo]:
    infos = fs.get_file_info(pafs.FileSelector(folder, recursive=False))
    files = [i for i in infos if i.type == pafs.FileType.File and not os.path.basename(i.path).startswith(("_", "."))]
    return sorted(files, key=lambda i: i.path)


class MessageTable:
    """Ordered, position-addressable view of a message table.

    Files of complete publish folders never change, so they are listed and their
    footers opened once; later calls look only for folders that have come since.
    The same holds for a single file, and for a plain folder with ``_SUCCESS``.
    """

    def __init__(self, path: str):
        self.path = path
        self.fs, self.root = filesystem(path)
        self._files: list[DataFile] = []
        self._last_batch = -1
        self._whole = False

    def _exists(self, path: str) -> bool:
        return self.fs.get_file_info(path).type == pafs.FileType.File

    def _append(self, files: list[DataFile], batch: int, infos: list[pafs.FileInfo]) -> None:
        pos = files[-1].start + files[-1].rows if files else 0
        with ThreadPoolExecutor(FOOTER_READERS) as pool:
            footers = list(pool.map(lambda i: _footer(self.fs, i.path), infos))
        for info, (rows, newest) in zip(infos, footers):
            files.append(DataFile(batch, qualified(self.fs, info.path), rows, pos, newest))
            pos += rows

    def _batch_folders(self) -> list[tuple[int, str]]:
        subs = self.fs.get_file_info(pafs.FileSelector(self.root, recursive=False))
        return sorted((int(m.group(1)), s.path) for s in subs if s.type == pafs.FileType.Directory
                      for m in [BATCH_DIR.match(os.path.basename(s.path))] if m)

    def layout(self) -> list[DataFile]:
        """All visible files in message order, with their first position."""
        if self._whole:
            return self._files
        info = self.fs.get_file_info(self.root)
        if info.type == pafs.FileType.NotFound:
            return []
        if info.type == pafs.FileType.File:
            self._append(self._files, 0, [info])
            self._whole = True
            return self._files
        batches = self._batch_folders()
        if not batches:
            files: list[DataFile] = []
            self._whole = self._exists(f"{self.root}/{SUCCESS}")
            self._append(files, 0, _parquet_files(self.fs, self.root))
            self._files = files if self._whole else []
            return files
        for batch, folder in batches[bisect_right(batches, self._last_batch, key=lambda b: b[0]):]:
            if not self._exists(f"{folder}/{SUCCESS}"):
                break
            self._append(self._files, batch, _parquet_files(self.fs, folder))
            self._last_batch = batch
        return self._files

    def available(self) -> int:
        files = self.layout()
        return files[-1].start + files[-1].rows if files else 0

    def batches(self) -> list[int]:
        """Numbers of the complete ``publishBatch`` folders."""
        return sorted({f.batch for f in self.layout()}) if self.is_batched() else []

    def is_batched(self) -> bool:
        return self.fs.get_file_info(self.root).type == pafs.FileType.Directory and bool(self._batch_folders())

    def advance(self, start: int, count: int, rewind: Rewind = Rewind()) -> int:
        """The position ``count`` messages after ``start``, not counting files that ``rewind`` passes over."""
        for f in self._from(self.layout(), start):
            stop = f.start + f.rows
            if not rewind.passes_over(f):
                stop = min(stop, start + count)
                count -= max(stop - start, 0)
            start = max(start, stop)
            if start < f.start + f.rows:
                break
        return start

    @staticmethod
    def _from(files: list[DataFile], pos: int) -> Iterator[DataFile]:
        """The files from the one that holds a position on."""
        return (files[i] for i in range(max(bisect_right(files, pos, key=lambda f: f.start) - 1, 0), len(files)))

    def segments(self, start: int, end: int, files: list[DataFile] | None = None) -> list[tuple[str, int, int, int]]:
        """``(file, row_start, row_end, batch)`` pieces covering positions ``[start, end)``."""
        files = self.layout() if files is None else files
        out = []
        for f in self._from(files, start):
            if f.start >= end:
                break
            lo, hi = max(start, f.start), min(end, f.start + f.rows)
            if lo < hi:
                out.append((f.path, lo - f.start, hi - f.start, f.batch))
        return out


class AckTable:
    """Durable, idempotent acknowledgement state of the subscriptions of a message table."""

    def __init__(self, path: str, cache: bool = False):
        self.path = path
        self.fs, self.root = filesystem(path)
        # A stream reader is the only writer of its subscription while it runs,
        # so it may keep the last position instead of listing on every commit.
        self._cache = {} if cache else None

    def rewound(self, subscription: str) -> Rewind:
        """How the subscription was last set back."""
        infos = self.fs.get_file_info(pafs.FileSelector(f"{self.root}/subscription={subscription}", allow_not_found=True))
        found = [Rewind(*map(int, m.groups())) for i in infos for m in [REWIND_DIR.match(i.base_name)] if m]
        return max(found, key=lambda r: r.number, default=Rewind())

    def set_back(self, subscription: str, since: int) -> Rewind:
        """Make what was published at ``since`` (microseconds) or later unacknowledged again, in one step.

        Streams of the subscription must have stopped; new ones need a new checkpoint.
        """
        last, current = self.last_ack(subscription), self.rewound(subscription)
        if last < current.before:
            raise ValueError(f"{subscription} was set back before and has read only {last} of {current.before} positions again")
        rewind = Rewind(current.number + 1, last, since)
        self.fs.create_dir(self._folder(subscription, rewind), recursive=True)
        return rewind

    def _folder(self, subscription: str, rewind: Rewind | None = None) -> str:
        r = rewind or self.rewound(subscription)
        folder = f"{self.root}/subscription={subscription}"
        return f"{folder}/_rewind-{r.number}-{r.before}-{r.since}" if r.number else folder

    def last_ack(self, subscription: str) -> int:
        if self._cache is not None and subscription in self._cache:
            return self._cache[subscription]
        folder = self._folder(subscription)
        if self.fs.get_file_info(folder).type != pafs.FileType.Directory:
            return 0
        blocks = [int(m.group(1)) for i in self.fs.get_file_info(pafs.FileSelector(folder))
                  if i.type == pafs.FileType.Directory for m in [ACK_BLOCK_DIR.match(os.path.basename(i.path))] if m]
        last = 0
        for block in sorted(blocks, reverse=True):
            ends = [int(m.group(1)) for i in self.fs.get_file_info(pafs.FileSelector(f"{folder}/block={block}"))
                    for m in [ACK_FILE.match(os.path.basename(i.path))] if m]
            if ends:
                last = max(ends)
                break
        if self._cache is not None:
            self._cache[subscription] = last
        return last

    def acknowledge(self, subscription: str, table: MessageTable, end: int, files: list[DataFile] | None = None) -> int:
        """Acknowledge positions up to ``end``; returns how many new positions were acknowledged.

        ``files`` is the table's layout, if the caller has one that reaches ``end``.
        """
        start = self.last_ack(subscription)
        if end <= start:
            return 0
        now = _dt.datetime.now(_dt.timezone.utc)
        rows = table.segments(start, end, files)
        t = pa.table(
            {
                "subscription": [subscription] * len(rows),
                "publishBatch": pa.array([r[3] for r in rows], pa.int64()),
                "file": [r[0] for r in rows],
                "rowStart": pa.array([r[1] for r in rows], pa.int64()),
                "rowEnd": pa.array([r[2] for r in rows], pa.int64()),
                "posStart": pa.array([start] * len(rows), pa.int64()),
                "posEnd": pa.array([end] * len(rows), pa.int64()),
                "ackTs": pa.array([now] * len(rows), pa.timestamp("us", tz="UTC")),
            },
            schema=ACK_SCHEMA,
        )
        folder = f"{self._folder(subscription)}/block={end // ACK_BLOCK}"
        self.fs.create_dir(folder, recursive=True)
        final = f"{folder}/ack-{end:020d}-{start:020d}.parquet"
        staging = f"{folder}/.ack-{uuid.uuid4().hex}.tmp"
        with self.fs.open_output_stream(staging) as out:
            pq.write_table(t, out)
        self.fs.move(staging, final)
        if self._cache is not None:
            self._cache[subscription] = end
        return end - start
