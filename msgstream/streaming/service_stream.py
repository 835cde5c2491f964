"""Streaming a live service subscription into a table until the service has nothing left."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from msgstream.sources.source import register


def wait_until_idle(query: StreamingQuery, empty_batches: int = 1) -> None:
    """Wait for ``empty_batches`` micro-batches in a row without messages, then stop the query.

    A service never says that it is empty, so the source plans batches for ever
    and ``processAllAvailable`` would not return. A batch under way when the
    query stops has either landed, and is read by the next run, or its messages
    come again when their deadline has passed.
    """
    try:
        while query.isActive:
            recent = [int(p["numInputRows"]) for p in (query.recentProgress or [])[-empty_batches:]]
            if len(recent) == empty_batches and not any(recent):
                break
            time.sleep(0.2)
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()


def ingest_service(spark: SparkSession, options: dict[str, str], sink: str, checkpoint: str, trigger: str = "0 seconds") -> DataFrame:
    """Write a service subscription to a Parquet table, each message once landed and acknowledged, until none is left.

    ``options`` are those of the ``msgstream`` source; ``path`` names the landing
    table. Started again with the same paths, it goes on where it stopped.
    """
    register(spark)
    stream = spark.readStream.format("msgstream").options(**options, backend="service").load()
    writer = stream.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    wait_until_idle(writer.trigger(processingTime=trigger).start())
    return spark.read.schema(stream.schema).parquet(sink)
