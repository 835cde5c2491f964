"""Service backend: read a live subscription through the vendor client, landing each pull first.

The service cannot be read by offset, so each micro-batch is made replayable
by landing it: task ``p`` of batch ``n`` pulls its share of ``maxMessages`` on
the executor, writes it to ``<path>/publishBatch=<n>/part-<p>.parquet`` (create
if absent), acknowledges the landed ack ids to the service, and then yields
rows *from that file*. A retried task finds the file, reads it and pulls
nothing, so a batch always replays the same rows. ``commit`` marks the batch
folder complete. A message is acknowledged only once it is durable in the
table. Until then its acknowledgement deadline is extended again and again,
however long landing takes; if landing fails, the message is released, so that
the service hands it out again at once.

The client is chosen with the ``clientFactory`` option (``"module:function"``,
called in each task with the source settings), and otherwise
built from ``google.cloud.pubsub_v1`` on first use; that library is optional.
"""

from __future__ import annotations

import importlib
import logging
import os
import threading
import uuid
from collections.abc import Callable
from urllib.parse import quote

import pandas as pd
import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSourceStreamReader, InputPartition

from msgstream.sources.reader import Slice, read_slice
from msgstream.sources.table import SUCCESS, filesystem, qualified

log = logging.getLogger(__name__)

LANDED_SCHEMA = pa.schema([
    ("message_id", pa.string()),
    ("payload", pa.binary()),
    ("publish_ts", pa.timestamp("us", tz="UTC")),
    ("ack_id", pa.string()),
])

# A subscription's deadline is 10 seconds at least, so a lease renewed this often never runs out.
RENEW_EVERY_S = 4
EXTEND_TO_S = 30


def _vendor_client(settings):
    try:
        from google.cloud import pubsub_v1
        from google.oauth2 import service_account
    except ImportError as e:
        raise RuntimeError("the service backend needs the google-cloud-pubsub package") from e

    creds = service_account.Credentials.from_service_account_file(settings.opts.json_key)
    sub = pubsub_v1.SubscriberClient(credentials=creds)

    class _Client:
        def pull(self, subscription, max_messages):
            resp = sub.pull(request={"subscription": subscription, "max_messages": max_messages})
            return [
                (m.ack_id, m.message.message_id, bytes(m.message.data), m.message.publish_time)
                for m in resp.received_messages
            ]

        def acknowledge(self, subscription, ack_ids):
            for i in range(0, len(ack_ids), 1000):
                sub.acknowledge(request={"subscription": subscription, "ack_ids": ack_ids[i:i + 1000]})

        def extend(self, subscription, ack_ids, seconds):
            for i in range(0, len(ack_ids), 1000):
                sub.modify_ack_deadline(request={"subscription": subscription, "ack_ids": ack_ids[i:i + 1000], "ack_deadline_seconds": seconds})

        def release(self, subscription, ack_ids):
            self.extend(subscription, ack_ids, 0)

        def close(self):
            sub.close()

    return _Client()


def named_factory(factory):
    """The function that ``"module:function"`` names. Readers and writers find it before they are sent to the tasks."""
    if isinstance(factory, str) and factory:
        module, _, name = factory.partition(":")
        return getattr(importlib.import_module(module), name)
    return factory


def client_for(settings):
    """The client named by ``clientFactory``, or the vendor client.

    A client has ``pull(subscription, max_messages) -> list[(ack_id, message_id, payload, publish_ts)]``,
    ``acknowledge(subscription, ack_ids)``, ``extend(subscription, ack_ids, seconds)``, which sets the time
    left to acknowledge messages, ``release(subscription, ack_ids)``, which makes the service hand them out
    again at once, and ``close()``.
    """
    return (named_factory(settings.client_factory) or _vendor_client)(settings)


class Lease:
    """Keeps pulled messages from being handed out again while they land, and releases them if that fails."""

    def __init__(self, client, subscription: str, ack_ids: list[str]):
        self.client = client
        self.subscription = subscription
        self.ack_ids = ack_ids
        self.ended = threading.Event()
        self.renewer = threading.Thread(target=self._renew, daemon=True)

    def _renew(self) -> None:
        while not self.ended.wait(RENEW_EVERY_S):
            try:
                self.client.extend(self.subscription, self.ack_ids, EXTEND_TO_S)
            except Exception:
                log.warning("could not extend the deadline of %d messages; they may come again", len(self.ack_ids), exc_info=True)

    def __enter__(self) -> Lease:
        if self.ack_ids:
            self.renewer.start()
        return self

    def __exit__(self, error_type, error, trace) -> None:
        self.ended.set()
        if self.ack_ids:
            self.renewer.join()
            if error_type is not None:
                self.client.release(self.subscription, self.ack_ids)


def resource_name(settings) -> str:
    return f"projects/{settings.opts.project_id}/subscriptions/{settings.opts.subscription_id}"


class Pull(InputPartition):
    def __init__(self, batch: int, part: int, share: int, settings):
        self.batch = batch
        self.part = part
        self.share = share
        self.settings = settings


def shares(max_messages: int, num_partitions: int) -> list[int]:
    """Per-task pull sizes of a batch under the split rule (non-empty slices only)."""
    k = max(1, max_messages // num_partitions)
    out = []
    for p in range(num_partitions):
        lo = p * k
        hi = max_messages if p == num_partitions - 1 else min(max_messages, (p + 1) * k)
        if hi > lo:
            out.append(hi - lo)
    return out


def _land_once(client, subscription: str, share: int, fs: pafs.FileSystem, folder: str, name: str) -> int:
    """Pull into ``<folder>/<name>`` unless it exists, acknowledge what it holds, and return the number of messages.

    Several attempts of one task may run at a time, or one may end between
    landing and acknowledging. The first to land decides the content; what
    another attempt pulled is released, so the service sends it again.
    Every attempt acknowledges the landed messages, which repeats harmlessly.
    """
    final = f"{folder}/{name}"
    pulled: list[str] = []
    if fs.get_file_info(final).type != pafs.FileType.File:
        got = client.pull(subscription, share)
        pulled = [g[0] for g in got]
        with Lease(client, subscription, pulled):
            _land(got, fs, folder, name)
    with fs.open_input_file(final) as f:
        landed = pq.read_table(f, columns=["ack_id"])["ack_id"].to_pylist()
    if landed:
        client.acknowledge(subscription, landed)
    if overtaken := sorted(set(pulled) - set(landed)):
        client.release(subscription, overtaken)
    return len(landed)


def _land(got: list[tuple], fs: pafs.FileSystem, folder: str, name: str) -> None:
    """Write pulled messages to ``<folder>/<name>`` unless another attempt has."""
    table = pa.table(
        {
            "message_id": [g[1] for g in got],
            "payload": pa.array([g[2] for g in got], pa.binary()),
            "publish_ts": pa.array([g[3] for g in got], pa.timestamp("us", tz="UTC")),
            "ack_id": [g[0] for g in got],
        },
        schema=LANDED_SCHEMA,
    )
    fs.create_dir(folder, recursive=True)
    staging = f"{folder}/.{name}-{uuid.uuid4().hex}.tmp"
    with fs.open_output_stream(staging) as out:
        pq.write_table(table, out)
    name_once(fs, staging, f"{folder}/{name}")


def land_and_read(part: Pull):
    """Executor side: land this task's pull once, acknowledge what landed, then yield it from the landed file."""
    fs, root = filesystem(part.settings.path)
    folder, name = f"{root}/publishBatch={part.batch}", f"part-{part.part:05d}.parquet"
    client = client_for(part.settings)
    try:
        landed = _land_once(client, resource_name(part.settings), part.share, fs, folder, name)
    finally:
        client.close()
    return read_slice(Slice([(qualified(fs, f"{folder}/{name}"), 0, landed, 0)], []), []) if landed else iter(())


def pull_subscriptions_once(subscriptions: DataFrame, path: str, connect: Callable[[], object], max_messages: int = 100) -> tuple[DataFrame, int]:
    """Send one pull request per subscription; returns the messages received and their number.

    ``subscriptions`` has a column ``subscription`` with resource names, and
    ``path`` is a new folder. ``connect`` makes a client (see ``client_for``) in
    each task. Messages are written to ``path`` first; then exactly these are
    acknowledged. An empty pull acknowledges nothing. A retried task continues
    with what has landed, so no message is lost or pulled in vain. The result
    reads the landed rows: ``message_id, payload, publish_ts, ack_id, subscription``.
    """
    spark = subscriptions.sparkSession
    fs, root = filesystem(path)
    fs.create_dir(root, recursive=True)

    def pull(batches):
        client = connect()
        try:
            for names in batches:
                counts = []
                for name in names["subscription"]:
                    folder = f"{root}/subscription={quote(name, safe='')}"
                    counts.append(_land_once(client, name, max_messages, filesystem(path)[0], folder, "pull.parquet"))
                yield pd.DataFrame({"n": counts})
        finally:
            client.close()

    names = subscriptions.select("subscription").distinct().repartition(spark.sparkContext.defaultParallelism, "subscription")
    pulled = names.mapInPandas(pull, "n long").agg(F.sum("n")).first()[0] or 0
    log.info("pulled %d messages from the service", pulled)
    schema = "message_id STRING, payload BINARY, publish_ts TIMESTAMP, ack_id STRING, subscription STRING"
    return spark.read.schema(schema).parquet(path), pulled


def name_once(fs: pafs.FileSystem, staging: str, final: str) -> None:
    """Give a written file its final name unless another file has it, in one step.

    A local link and a rename in HDFS both fail if the name is taken. Object
    stores have no such step, so they cannot hold the landing folder.
    """
    try:
        if isinstance(fs, pafs.LocalFileSystem):
            os.link(staging, final)
            os.unlink(staging)
        else:
            fs.move(staging, final)
    except OSError:
        if fs.get_file_info(final).type != pafs.FileType.File:
            raise


class ServiceStreamReader(DataSourceStreamReader):
    """Offsets count batches; every batch lands before it is read.

    The service has no notion of "available" data, so every trigger plans one
    more batch (an empty pull lands an empty file, which keeps replays exact).
    A new checkpoint starts at the first batch folder without ``_SUCCESS`` and
    re-reads anything already landed there, because the service will not
    resend it.
    """

    def __init__(self, settings, schema):
        self.settings = settings
        settings.client_factory = named_factory(settings.client_factory)
        self.fs, self.root = filesystem(settings.path)
        self.cursor = None

    def _folders(self) -> list[tuple[int, bool]]:
        infos = self.fs.get_file_info(pafs.FileSelector(self.root, allow_not_found=True))
        return sorted(
            (int(i.base_name.split("=")[1]), self.fs.get_file_info(f"{i.path}/{SUCCESS}").type == pafs.FileType.File)
            for i in infos if i.type == pafs.FileType.Directory and i.base_name.startswith("publishBatch=")
        )

    def _completed(self) -> int:
        done = 0
        for n, complete in self._folders():
            if n != done or not complete:
                break
            done += 1
        return done

    def initialOffset(self):
        return {"batch": self._completed()}

    def latestOffset(self):
        if self.cursor is None:
            self.cursor = max([n + 1 for n, _ in self._folders()], default=0)
        self.cursor += 1
        return {"batch": self.cursor}

    def partitions(self, start, end):
        self.cursor = max(self.cursor or 0, int(end["batch"]))
        out = []
        for b in range(int(start["batch"]), int(end["batch"])):
            for p, share in enumerate(shares(self.settings.max_messages, self.settings.num_partitions)):
                out.append(Pull(b, p, share, self.settings))
        return out

    def read(self, partition):
        return land_and_read(partition)

    def commit(self, end):
        for b in range(self._completed(), int(end["batch"])):
            folder = f"{self.root}/publishBatch={b}"
            if self.fs.get_file_info(folder).type == pafs.FileType.Directory:
                marker = f"{folder}/{SUCCESS}"
                if self.fs.get_file_info(marker).type != pafs.FileType.File:
                    with self.fs.open_output_stream(marker):
                        pass


def _vendor_publisher(settings):
    try:
        from google.cloud import pubsub_v1
        from google.oauth2 import service_account
    except ImportError as e:
        raise RuntimeError("publishing to the service needs the google-cloud-pubsub package") from e

    creds = service_account.Credentials.from_service_account_file(settings["jsonkey"])
    pub = pubsub_v1.PublisherClient(credentials=creds)

    class _Publisher:
        def publish(self, topic, payloads):
            futures = [pub.publish(topic, p) for p in payloads]
            return [f.result() for f in futures]

        def close(self):
            pub.stop()

    return _Publisher()


def publisher_for(settings: dict):
    """The publisher named by ``clientFactory`` (called with the settings dict), or the vendor publisher.

    A publisher has ``publish(topic, payloads) -> ids`` (blocking until every
    send is confirmed, failing if any fails) and ``close()``.
    """
    return (named_factory(settings.get("clientfactory")) or _vendor_publisher)(settings)


def publish_to_service(df, topic: str, out: str, settings: dict, payload: str = "payload", chunk: int = 1000):
    """Publish every row's payload to a live topic from the executors, one client per task.

    Returns the ``message_id, payload`` rows confirmed by the service, written
    once to ``out`` and read back, so later actions never send again. A failed
    send fails the task; a retried task sends its rows again under new ids, so
    publishing stays at-least-once (drop repeats downstream by payload and time).
    """
    from pyspark.sql.types import BinaryType, StringType, StructField, StructType

    conf = {k.lower(): v for k, v in settings.items()}
    schema = StructType([StructField("message_id", StringType()), StructField("payload", BinaryType())])

    def send(batches):
        client = publisher_for(conf)
        try:
            for pdf in batches:
                values = [bytes(b) for b in pdf["payload"]]
                for i in range(0, len(values), chunk):
                    part = values[i:i + chunk]
                    ids = client.publish(topic, part)
                    yield pd.DataFrame({"message_id": [str(x) for x in ids], "payload": part})
        finally:
            client.close()

    rows = df.select(
        F.when(F.col(payload).isNull(), F.raise_error(F.lit("publish: payload is null; every message needs a payload")))
        .otherwise(F.col(payload)).cast("binary").alias("payload")
    )
    rows.mapInPandas(send, schema).write.mode("errorifexists").parquet(out)
    return df.sparkSession.read.parquet(out)
