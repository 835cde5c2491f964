"""Consuming live service subscriptions with a handler, each message acknowledged only after its handler succeeded."""

from __future__ import annotations

import time
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgstream.sources.table import filesystem


class Message(NamedTuple):
    message_id: str
    data: str


class HandlerFailed(RuntimeError):
    """A message's handler failed as often as allowed."""


def _write_lines(out: str, lines: list[tuple[str, str]]) -> None:
    """Store lines under a new name, visible only when whole."""
    fs, root = filesystem(out)
    name = uuid.uuid4().hex
    with fs.open_output_stream(f"{root}/.{name}.tmp") as file:
        pq.write_table(pa.table({"ackId": [a for a, _ in lines], "line": [x for _, x in lines]}), file)
    fs.move(f"{root}/.{name}.tmp", f"{root}/{name}.parquet")


def handle_until_empty(
    client, subscription: str, handler: Callable[[Message], str], out: str, max_messages: int, deadline: float | None, attempts: int, chunk: int = 1000
) -> int:
    """Pull, handle, store and acknowledge until the service has nothing left; returns the number of messages handled.

    What the handler returned is stored before its message is acknowledged.
    Messages whose handler failed are released, so that the service hands them
    out again at once. Lines are stored ``chunk`` at a time, or when a pull
    returns nothing.
    """
    lines: list[tuple[str, str]] = []
    failures: Counter[str] = Counter()
    handled = 0
    while True:
        if deadline is not None and time.time() > deadline:
            raise TimeoutError(f"{subscription} still has messages when the time is up")
        got = client.pull(subscription, max_messages)
        failed = []
        for ack_id, message_id, payload, _ in got:
            try:
                lines.append((ack_id, handler(Message(message_id, payload.decode("utf-8", "replace")))))
            except Exception as error:
                failures[message_id] += 1
                if failures[message_id] >= attempts:
                    raise HandlerFailed(f"message {message_id} of {subscription} failed {attempts} times") from error
                failed.append(ack_id)
        if failed:
            client.release(subscription, failed)
        if lines and (len(lines) >= chunk or not got):
            _write_lines(out, lines)
            client.acknowledge(subscription, [ack_id for ack_id, _ in lines])
            handled += len(lines)
            lines = []
        elif not got:
            return handled


def consume_service(
    consumers: DataFrame,
    connect: Callable[[int], object],
    handler: Callable[[Message], str],
    out: str,
    max_messages: int = 100,
    timeout_s: float | None = None,
    attempts: int = 5,
) -> DataFrame:
    """Call ``handler`` on every message that the service has, and return ``ackId`` and the ``line`` it gave, once each.

    ``consumers`` has one row per consumer to start: ``subscription``, a
    resource name, and ``consumer``, a number for those of one subscription,
    among which the service divides the messages. ``connect`` makes a consumer's
    client (see ``sources.service.client_for``). ``out`` is a new folder.

    The job ends when no consumer gets messages any more. If ``timeout_s``
    passes first, or a message fails ``attempts`` times, it fails and returns no
    lines; what was handled stays acknowledged and stored in ``out``. A task that
    is run again goes on with what the service still has. It may repeat messages
    whose lines were stored but not acknowledged, so lines are told apart by
    their ack id.
    """
    spark = consumers.sparkSession
    fs, root = filesystem(out)
    fs.create_dir(root, recursive=True)
    deadline = None if timeout_s is None else time.time() + timeout_s

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for subscription, consumer in zip(batch["subscription"], batch["consumer"].tolist()):
                client = connect(consumer)
                try:
                    yield pd.DataFrame({"n": [handle_until_empty(client, subscription, handler, out, max_messages, deadline, attempts)]})
                finally:
                    client.close()

    started = consumers.select("subscription", F.col("consumer").cast("bigint")).distinct()
    started.repartition(4 * spark.sparkContext.defaultParallelism, "subscription", "consumer").mapInPandas(run, "n bigint").agg(F.sum("n")).collect()
    return spark.read.schema("ackId STRING, line STRING").parquet(out).dropDuplicates(["ackId"])


def data_line(message: Message) -> str:
    """The line of a handler that prints what it gets."""
    return f"Data : {message.data}"
