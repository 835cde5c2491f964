"""``msgstreamPublish``: publish the payloads of a stream to a live topic, and keep the ids that the service assigned.

``writeStream.format("msgstreamPublish")`` sends column ``payload`` of each
micro-batch from the executors, one client per task, in chunks. The ids of a
chunk are stored under ``<path>/batch=<n>/`` as soon as the service has confirmed
it, under a name made from its place and content. A task that runs again finds
the chunks it has sent and goes on after them; ``commit`` marks the batch
complete, and a complete batch is never sent again. Only a chunk that was sent
but not yet stored when its task was lost is sent twice.

Options: ``topic`` and ``path`` (required), ``chunk`` (messages per chunk,
1000), and those that the publisher needs (see ``service.publisher_for``).
"""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamArrowWriter, WriterCommitMessage

from msgstream.sources.options import OptionError
from msgstream.sources.service import named_factory, publisher_for
from msgstream.sources.table import SUCCESS, filesystem

log = logging.getLogger(__name__)

SINK_FORMAT = "msgstreamPublish"
# The local property in which Spark gives tasks the number of their micro-batch.
BATCH_ID = "streaming.sql.batchId"


@dataclass
class Sent(WriterCommitMessage):
    messages: int


def _content_name(payloads: list[bytes]) -> str:
    digest = hashlib.sha256()
    for p in payloads:
        digest.update(len(p).to_bytes(8, "big"))
        digest.update(p)
    return digest.hexdigest()[:32]


class TopicWriter(DataSourceStreamArrowWriter):
    def __init__(self, options: dict, columns: list[str]):
        self.conf = {k.lower(): v for k, v in options.items()}
        for name in ("topic", "path"):
            if not self.conf.get(name):
                raise OptionError(name, f"option '{name}' is required")
        if "payload" not in columns:
            raise OptionError("payload", "the stream has no column 'payload'")
        self.conf["clientfactory"] = named_factory(self.conf.get("clientfactory"))
        self.chunk = int(self.conf.get("chunk") or 1000)

    def _folder(self, batch: int | str) -> tuple[pafs.FileSystem, str]:
        fs, root = filesystem(self.conf["path"])
        return fs, f"{root}/batch={batch}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Sent:
        task = TaskContext.get()
        return self.send(iterator, task.getLocalProperty(BATCH_ID), task.partitionId())

    def send(self, batches: Iterator[pa.RecordBatch], batch: str, part: int) -> Sent:
        """Publish what task ``part`` of micro-batch ``batch`` has not sent before."""
        fs, folder = self._folder(batch)
        complete = fs.get_file_info(f"{folder}/{SUCCESS}").type == pafs.FileType.File
        fs.create_dir(folder, recursive=True)
        client, place, sent = publisher_for(self.conf), 0, 0
        try:
            for rows in batches:
                for start in range(0, 0 if complete else rows.num_rows, self.chunk):
                    payloads = rows.column("payload").slice(start, self.chunk).to_pylist()
                    sent += self._send_chunk(client, fs, f"{folder}/part-{part:05d}-{place:06d}", payloads)
                    place += 1
        finally:
            client.close()
        return Sent(sent)

    def _send_chunk(self, client, fs: pafs.FileSystem, prefix: str, payloads: list[bytes]) -> int:
        if None in payloads:
            raise ValueError("publish: payload is null; every message needs a payload")
        final = f"{prefix}-{_content_name(payloads)}.parquet"
        if fs.get_file_info(final).type == pafs.FileType.File:
            return 0
        ids = [str(i) for i in client.publish(self.conf["topic"], payloads)]
        folder, _, name = final.rpartition("/")
        staging = f"{folder}/.{name}-{uuid.uuid4().hex}.tmp"
        with fs.open_output_stream(staging) as out:
            pq.write_table(pa.table({"message_id": ids, "payload": pa.array(payloads, pa.binary())}), out)
        fs.move(staging, final)
        return len(ids)

    def commit(self, messages: list[Sent | None], batchId: int) -> None:
        fs, folder = self._folder(batchId)
        fs.create_dir(folder, recursive=True)
        with fs.open_output_stream(f"{folder}/{SUCCESS}"):
            pass
        log.info("published %d messages of micro-batch %d to %s", sum(m.messages for m in messages if m), batchId, self.conf["topic"])

    def abort(self, messages: list[Sent | None], batchId: int) -> None:
        log.warning("micro-batch %d failed; what it sent is kept and not sent again", batchId)


class TopicSink(DataSource):
    @classmethod
    def name(cls) -> str:
        return SINK_FORMAT

    def streamWriter(self, schema, overwrite):
        return TopicWriter(dict(self.options), schema.names)


def published_ids(spark: SparkSession, path: str) -> DataFrame:
    """The messages that the service has confirmed: ``message_id`` as assigned, and ``payload``."""
    return spark.read.schema("message_id STRING, payload BINARY").parquet(path)
