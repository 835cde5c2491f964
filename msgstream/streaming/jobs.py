"""Structured-streaming jobs over subscriptions, the message table and the delivery log.

Each ``*_job`` function does the work on DataFrames and paths it is given; the
functions named after a job take ``(spark, folder)``, read the traffic tables
of ``folder`` and run in a fresh folder under the session's shared checkpoint
root. Streams over stored logs are read with Spark's Parquet file source;
subscriptions are read with the ``msgstream`` source.
"""

from __future__ import annotations

import datetime as dt
import itertools
import math
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from msgstream.functions.envelope import md5_hex, payload_key, utc_date_of_seconds
from msgstream.operators.dedup import drop_redeliveries_stream
from msgstream.session import plain_renames, work_dir
from msgstream.sources.options import LEGACY_FORMAT
from msgstream.sources.table import MessageTable, filesystem
from msgstream.streaming.merge import UpsertWriter, read_upserts
from msgstream.streaming.publish import publish
from msgstream.streaming.run import (
    EpochWriter,
    LineWriter,
    Subscription,
    consume,
    drain,
    pull_once,
    pull_until_empty,
    read_epochs,
    run_once,
)
from msgstream.tables import read_table, table_path

# Watermark delay of the log streams: longer than any lateness in a two-week log.
LOG_WATERMARK = "31 days"


def batch_cap(path: str, share: float = 0.3) -> int:
    """A per-batch cap of ``ceil(share * rows)`` (at least 1), so a table drains in a few batches."""
    return max(1, math.ceil(share * MessageTable(path).available()))


def tasks_for(max_messages: int, messages_a_task: int = 250_000) -> int:
    """Slices for batches of up to ``max_messages``, so that more messages mean more tasks, not longer ones."""
    return max(4, math.ceil(max_messages / messages_a_task))


def subscription_of(path: str, run: str, name: str, max_messages: int, num_partitions: int | None = None, **kw) -> Subscription:
    return Subscription(path=path, ack_path=f"{run}/acks", name=name, max_messages=max_messages,
                        num_partitions=num_partitions or tasks_for(max_messages), **kw)


def log_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int = 64) -> DataFrame:
    """A stored log table, one file or a folder of part files, read as a stream with Spark's file source.

    The file source wants a pattern or a folder; the pattern here matches just the table's name.
    ``max_files_per_trigger`` bounds each micro-batch when the log has many files.
    """
    schema = read_table(spark, folder, name).schema
    return (
        spark.readStream.schema(schema).option("maxFilesPerTrigger", str(max_files_per_trigger))
        .parquet(f"{folder.rstrip('/')}/{name}.parque[t]")
    )


# ---------------------------------------------------------------- subscription to table


def ingest_to_table_job(spark: SparkSession, sub: Subscription, sink: str, checkpoint: str,
                        trigger: str | None = "7 seconds", query_name: str | None = None) -> int | None:
    """Stream a subscription into a Parquet table, acknowledging each batch after its commit; drain and stop.

    ``trigger`` is a processing-time interval; ``None`` starts each batch as soon as the previous one ends.
    """
    w = (
        sub.read_stream(spark).writeStream.format("parquet").option("path", sink)
        .option("checkpointLocation", checkpoint).queryName(query_name or f"ingest_{uuid.uuid4().hex[:8]}")
    )
    if trigger:
        w = w.trigger(processingTime=trigger)
    with plain_renames(spark, sink, checkpoint):
        query = w.start()
    return drain(query, sub)


def stream_ingest_to_table(spark: SparkSession, folder: str) -> DataFrame:
    run = work_dir(spark, "stream_ingest_to_table")
    path = table_path(folder, "published")
    sub = subscription_of(path, run, "ingest", batch_cap(path))
    ingest_to_table_job(spark, sub, f"{run}/sink", f"{run}/checkpoint", query_name=f"stream_ingest_to_table_{uuid.uuid4().hex[:6]}")
    return spark.read.parquet(f"{run}/sink")


def legacy_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    run = work_dir(spark, "legacy_stream_ingest")
    path = table_path(folder, "published")
    sub = subscription_of(path, run, "legacy", batch_cap(path), source_format=LEGACY_FORMAT)
    ingest_to_table_job(spark, sub, f"{run}/sink", f"{run}/checkpoint", trigger=None,
                        query_name=f"legacy_stream_ingest_{uuid.uuid4().hex[:6]}")
    return spark.read.parquet(f"{run}/sink")


# ---------------------------------------------------------------- batch shape reports


def _batch_ids(per_epoch: DataFrame) -> DataFrame:
    """Number non-empty micro-batches from 0 in epoch order (a handful of rows)."""
    return per_epoch.withColumn("batchId", (F.dense_rank().over(Window.orderBy("epoch")) - 1).cast("bigint"))


def batch_sizes_job(spark: SparkSession, sub: Subscription, run: str) -> DataFrame:
    """Stream a subscription and report the rows of each non-empty micro-batch."""
    writer = EpochWriter(f"{run}/batches", transform=lambda b, e: b.agg(F.count(F.lit(1)).alias("n")))
    q = sub.read_stream(spark).writeStream.foreachBatch(writer).option("checkpointLocation", f"{run}/checkpoint").start()
    drain(q, sub)
    per_epoch = spark.read.parquet(f"{run}/batches").where(F.col("n") > 0)
    return _batch_ids(per_epoch).select("batchId", "n")


def stream_max_messages(spark: SparkSession, folder: str) -> DataFrame:
    run = work_dir(spark, "stream_max_messages")
    path = table_path(folder, "published")
    return batch_sizes_job(spark, subscription_of(path, run, "capped", batch_cap(path)), run)


def batch_slices_job(spark: SparkSession, sub: Subscription, run: str) -> DataFrame:
    """Stream a subscription and report how each micro-batch was cut into per-task slices."""
    def per_task(b, e):
        return b.groupBy(F.spark_partition_id().cast("bigint").alias("part")).agg(F.count(F.lit(1)).alias("n"))

    q = sub.read_stream(spark).writeStream.foreachBatch(EpochWriter(f"{run}/slices", transform=per_task)).option(
        "checkpointLocation", f"{run}/checkpoint").start()
    drain(q, sub)
    return _batch_ids(spark.read.parquet(f"{run}/slices")).select("batchId", "part", "n")


def stream_partition_split(spark: SparkSession, folder: str) -> DataFrame:
    run = work_dir(spark, "stream_partition_split")
    path = table_path(folder, "published")
    return batch_slices_job(spark, subscription_of(path, run, "split", batch_cap(path), 7), run)


# ---------------------------------------------------------------- restarts and fan-out


def resume_every_batch_job(spark: SparkSession, sub: Subscription, run: str) -> DataFrame:
    """Run single-batch queries from one checkpoint until a run finds nothing; tag rows with the run number."""
    checkpoint = f"{run}/checkpoint"
    for r in itertools.count(1):
        q = (
            sub.read_stream(spark).writeStream.foreachBatch(EpochWriter(f"{run}/rows", {"run": r}))
            .option("checkpointLocation", checkpoint).trigger(once=True).start()
        )
        if run_once(q, sub) == 0:
            break
    return spark.read.parquet(f"{run}/rows").select("messageId", F.col("run").cast("bigint").alias("run"), "data")


def resume_every_batch(spark: SparkSession, folder: str) -> DataFrame:
    run = work_dir(spark, "resume_every_batch")
    path = table_path(folder, "published")
    return resume_every_batch_job(spark, subscription_of(path, run, "stepwise", batch_cap(path)), run)


def two_subscription_fanout_job(spark: SparkSession, path: str, run: str, cap: int) -> DataFrame:
    """Two independent subscriptions of one table: 'a' stops after one batch and restarts, 'b' runs straight through."""
    subs = {
        "a": Subscription(path, f"{run}/acks-a", name="a", max_messages=cap, num_partitions=tasks_for(cap)),
        "b": Subscription(path, f"{run}/acks-b", name="b", max_messages=cap, num_partitions=tasks_for(cap)),
    }
    a, b = subs["a"], subs["b"]
    sink = {k: EpochWriter(f"{run}/rows-{k}", {"subscription": k}) for k in subs}
    q = a.read_stream(spark).writeStream.foreachBatch(sink["a"]).option("checkpointLocation", f"{run}/ck-a").trigger(once=True).start()
    run_once(q, a)
    q = b.read_stream(spark).writeStream.foreachBatch(sink["b"]).option("checkpointLocation", f"{run}/ck-b").start()
    drain(q, b)
    q = a.read_stream(spark).writeStream.foreachBatch(sink["a"]).option("checkpointLocation", f"{run}/ck-a").start()
    drain(q, a)
    rows = spark.read.parquet(f"{run}/rows-a").unionByName(spark.read.parquet(f"{run}/rows-b"))
    return rows.select("subscription", "messageId", "publishTime")


def two_subscription_fanout(spark: SparkSession, folder: str) -> DataFrame:
    run = work_dir(spark, "two_subscription_fanout")
    path = table_path(folder, "published")
    return two_subscription_fanout_job(spark, path, run, batch_cap(path))


# ---------------------------------------------------------------- one-shot pulls and handlers


def pulls_job(spark: SparkSession, sub: Subscription, run: str, rounds: int | None) -> list[int]:
    """Successive one-shot pulls into ``<run>/pulls/round=<r>``; ``rounds=None`` repeats until a pull is empty."""
    if rounds is None:
        return pull_until_empty(spark, sub, f"{run}/pulls")
    return [pull_once(spark, sub, f"{run}/pulls/round={r}") for r in range(rounds)]


def one_shot_pull(spark: SparkSession, folder: str, cap: int = 100) -> DataFrame:
    run = work_dir(spark, "one_shot_pull")
    sub = subscription_of(table_path(folder, "published"), run, "sync", cap, 1)
    pulls_job(spark, sub, run, 2)
    return read_epochs(spark, f"{run}/pulls", "messageId STRING, data STRING, publishTime BIGINT, round INT").select(
        F.col("round").cast("bigint").alias("pull"), "messageId", "data", "publishTime"
    )


def drain_until_empty(spark: SparkSession, folder: str, cap: int = 100) -> DataFrame:
    run = work_dir(spark, "drain_until_empty")
    sub = subscription_of(table_path(folder, "published"), run, "drain", cap, 1)
    counts = pulls_job(spark, sub, run, None)
    return spark.createDataFrame(list(enumerate(counts)), "round BIGINT, n BIGINT")


def handler_consume(spark: SparkSession, folder: str, timeout_s: float | None = None) -> DataFrame:
    """One line per message of the table; a timeout that passes before all are handled is an error."""
    run = work_dir(spark, "handler_consume")
    path = table_path(folder, "published")
    sub = subscription_of(path, run, "handler", batch_cap(path))
    if not consume(spark, sub, LineWriter(f"{run}/lines"), f"{run}/checkpoint", timeout_s=timeout_s):
        raise TimeoutError(f"messages were left after {timeout_s} s; {sub.last_ack()} are acknowledged")
    return read_epochs(spark, f"{run}/lines", "messageId STRING, line STRING")


REWIND_TO = dt.datetime(2026, 3, 9, tzinfo=dt.timezone.utc)


def rewind_subscription_job(spark: SparkSession, sub: Subscription, run: str, since: dt.datetime) -> DataFrame:
    """Drain a subscription, set it back to a publish time and drain it again; count how often each message was read."""
    for reading in ("first", "again"):
        sink = EpochWriter(f"{run}/rows/reading={reading}")
        drain(sub.read_stream(spark).writeStream.foreachBatch(sink).option("checkpointLocation", f"{run}/{reading}").start(), sub)
        if reading == "first":
            sub.set_back(since)
    rows = spark.read.schema("messageId STRING, publishTime BIGINT").parquet(f"{run}/rows")
    return rows.groupBy("messageId", "publishTime").agg(F.count("*").alias("reads"))


def rewind_subscription(spark: SparkSession, folder: str) -> DataFrame:
    """Each message with the number of times it was read by a subscription that is set back to ``REWIND_TO`` once."""
    run, path = work_dir(spark, "rewind_subscription"), table_path(folder, "published")
    fs, root = filesystem(run)
    fs.create_dir(f"{root}/rows", recursive=True)
    return rewind_subscription_job(spark, subscription_of(path, run, "rewound", batch_cap(path)), run, REWIND_TO)


REWIND_SUBSCRIPTION_SQL = """
SELECT message_id AS "messageId", epoch_us(publish_ts) // 1000000 AS "publishTime",
       CASE WHEN epoch_us(publish_ts) >= 1773014400000000 THEN 2 ELSE 1 END::BIGINT AS reads
FROM published
"""


# ---------------------------------------------------------------- publishing


def publish_dataframe_roundtrip_job(spark: SparkSession, messages: DataFrame, topic: str) -> DataFrame:
    """Publish every payload once to a new topic and count the distinct new ids per payload read back."""
    publish(messages.select("payload"), topic)
    back = spark.read.parquet(f"{topic}/publishBatch=*")
    return back.groupBy(payload_key("payload").alias("key")).agg(
        F.first(md5_hex("payload")).alias("digest"), F.countDistinct("message_id").alias("distinctIds")
    ).select("digest", "distinctIds")


def publish_dataframe_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    run = work_dir(spark, "publish_dataframe_roundtrip")
    return publish_dataframe_roundtrip_job(spark, read_table(spark, folder, "published"), f"{run}/topic")


def republish_job(spark: SparkSession, sub: Subscription, topic: str, checkpoint: str) -> None:
    """Republish a subscription micro-batch by micro-batch; a batch id already published is skipped on replay."""
    def send(batch: DataFrame, epoch_id: int):
        publish(batch.select("payload"), topic, batch=epoch_id)

    q = sub.read_stream(spark).writeStream.foreachBatch(send).option("checkpointLocation", checkpoint).start()
    drain(q, sub)


def stream_republish(spark: SparkSession, folder: str) -> DataFrame:
    run = work_dir(spark, "stream_republish")
    path = table_path(folder, "published")
    sub = subscription_of(path, run, "republish", batch_cap(path), extra_columns=["payload"])
    republish_job(spark, sub, f"{run}/topic", f"{run}/checkpoint")
    back = spark.read.parquet(f"{run}/topic/publishBatch=*")
    return back.groupBy(payload_key("payload").alias("key")).agg(
        F.first(md5_hex("payload")).alias("digest"), F.count(F.lit(1)).alias("copies")
    ).select("digest", "copies")


# ---------------------------------------------------------------- partitioned landing


def landing_job(spark: SparkSession, sub: Subscription, sink: str, checkpoint: str, once: bool = False) -> None:
    """Land a subscription into a folder partitioned by topic and UTC publish date (exactly once via the file sink log)."""
    df = sub.read_stream(spark).select(
        "messageId", "data", "publishTime", "topic_id",
        utc_date_of_seconds("publishTime").alias("publish_date"),
    )
    w = df.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint).partitionBy(
        "topic_id", "publish_date"
    )
    if once:
        run_once(w.trigger(once=True).start(), sub)
    else:
        drain(w.start(), sub)


def stream_landing_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    run = work_dir(spark, "stream_landing_partitioned")
    path = table_path(folder, "published")
    sub = subscription_of(path, run, "landing", batch_cap(path), extra_columns=["topic_id"])
    landing_job(spark, sub, f"{run}/landed", f"{run}/checkpoint", once=True)
    landing_job(spark, sub, f"{run}/landed", f"{run}/checkpoint")
    landed = spark.read.schema("messageId STRING, data STRING, publishTime BIGINT, topic_id BIGINT, publish_date DATE")
    return landed.parquet(f"{run}/landed").select("messageId", "data", "publishTime", "topic_id", "publish_date")


# ---------------------------------------------------------------- windowed streams over the logs


def update_log_job(df: DataFrame, sink: str, checkpoint: str) -> None:
    """Run an update-mode aggregation to completion, logging each batch's changed rows under ``epoch=<id>``."""
    q = df.writeStream.outputMode("update").foreachBatch(EpochWriter(sink)).option("checkpointLocation", checkpoint).start()
    try:
        q.processAllAvailable()
    finally:
        q.stop()


def latest_rows(spark: SparkSession, sink: str, keys: list[str]) -> DataFrame:
    """Final state of an update log: for each key, the row of its latest epoch."""
    log = spark.read.parquet(sink)
    newest = Window.partitionBy(*keys).orderBy(F.desc("epoch"))
    return log.withColumn("_r", F.row_number().over(newest)).where("_r = 1").drop("_r", "epoch")


def windowed_publish_counts_of(published: DataFrame, delay: str = LOG_WATERMARK) -> DataFrame:
    w = F.window("publish_ts", "1 minute")
    return published.withWatermark("publish_ts", delay).groupBy("topic_id", w).agg(
        F.count(F.lit(1)).alias("messages"), F.sum(F.octet_length("payload")).cast("bigint").alias("bytes")
    ).select("topic_id", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "messages", "bytes")


def windowed_publish_counts(spark: SparkSession, folder: str) -> DataFrame:
    run = work_dir(spark, "windowed_publish_counts")
    update_log_job(windowed_publish_counts_of(log_stream(spark, folder, "published")), f"{run}/log", f"{run}/checkpoint")
    return latest_rows(spark, f"{run}/log", ["topic_id", "window_start"])


def filter_join_window_of(deliveries: DataFrame, pulls: DataFrame, subscriptions: DataFrame, delay: str = LOG_WATERMARK) -> DataFrame:
    d = deliveries.where(F.octet_length("payload") > 0).select("pull_id", "subscription_id", F.octet_length("payload").alias("nbytes"))
    d = d.join(pulls.select("pull_id", "pull_ts"), "pull_id").join(
        subscriptions.where(F.col("topic_id").isNotNull()).select("subscription_id", "topic_id"), "subscription_id"
    )
    return d.withWatermark("pull_ts", delay).groupBy("topic_id", F.window("pull_ts", "10 minutes")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("nbytes").cast("bigint").alias("bytes")
    ).select("topic_id", F.col("window.start").alias("window_start"), "rows", "bytes")


def stream_filter_join_window(spark: SparkSession, folder: str) -> DataFrame:
    run = work_dir(spark, "stream_filter_join_window")
    df = filter_join_window_of(log_stream(spark, folder, "deliveries"), read_table(spark, folder, "pulls"), read_table(spark, folder, "subscriptions"))
    update_log_job(df, f"{run}/log", f"{run}/checkpoint")
    return latest_rows(spark, f"{run}/log", ["topic_id", "window_start"])


def sliding_delivery_rate_of(deliveries: DataFrame, pulls: DataFrame, delay: str = LOG_WATERMARK) -> DataFrame:
    d = deliveries.select("ack_id", "pull_id", "subscription_id").join(pulls.select("pull_id", "pull_ts"), "pull_id")
    d = d.withWatermark("pull_ts", delay).dropDuplicatesWithinWatermark(["ack_id"])
    return d.groupBy("subscription_id", F.window("pull_ts", "10 minutes", "5 minutes")).agg(
        F.count(F.lit(1)).alias("deliveries")
    ).select("subscription_id", F.col("window.start").alias("window_start"), "deliveries")


def sliding_delivery_rate(spark: SparkSession, folder: str) -> DataFrame:
    run = work_dir(spark, "sliding_delivery_rate")
    df = sliding_delivery_rate_of(log_stream(spark, folder, "deliveries"), read_table(spark, folder, "pulls"))
    update_log_job(df, f"{run}/log", f"{run}/checkpoint")
    return latest_rows(spark, f"{run}/log", ["subscription_id", "window_start"])


def stream_dedup_watermark_job(deliveries: DataFrame, sink: str, checkpoint: str, delay: str) -> None:
    q = drop_redeliveries_stream(deliveries, delay).writeStream.format("parquet").option("path", sink).option(
        "checkpointLocation", checkpoint).start()
    try:
        q.processAllAvailable()
    finally:
        q.stop()


def stream_dedup_watermark(spark: SparkSession, folder: str, delay: str = LOG_WATERMARK) -> DataFrame:
    run = work_dir(spark, "stream_dedup_watermark")
    stream_dedup_watermark_job(log_stream(spark, folder, "deliveries"), f"{run}/sink", f"{run}/checkpoint", delay)
    return spark.read.parquet(f"{run}/sink")


def stream_merge_upsert(spark: SparkSession, folder: str) -> DataFrame:
    run = work_dir(spark, "stream_merge_upsert")
    writer = UpsertWriter(spark, f"{run}/target", read_table(spark, folder, "pulls"))
    stream = log_stream(spark, folder, "deliveries")
    q = stream.writeStream.foreachBatch(writer).option("checkpointLocation", f"{run}/checkpoint").start()
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    return read_upserts(spark, f"{run}/target")


WINDOWED_PUBLISH_COUNTS_SQL = """
SELECT topic_id,
       make_timestamp((epoch_us(publish_ts) // 60000000) * 60000000) AS window_start,
       make_timestamp((epoch_us(publish_ts) // 60000000) * 60000000 + 60000000) AS window_end,
       count(*) AS messages, sum(octet_length(payload))::BIGINT AS bytes
FROM published GROUP BY 1, 2, 3
"""

STREAM_FILTER_JOIN_WINDOW_SQL = """
SELECT s.topic_id, make_timestamp((epoch_us(p.pull_ts) // 600000000) * 600000000) AS window_start,
       count(*) AS rows, sum(octet_length(d.payload))::BIGINT AS bytes
FROM deliveries d JOIN pulls p ON p.pull_id = d.pull_id
                  JOIN subscriptions s ON s.subscription_id = d.subscription_id
WHERE octet_length(d.payload) > 0 AND s.topic_id IS NOT NULL
GROUP BY 1, 2
"""

SLIDING_DELIVERY_RATE_SQL = """
WITH d AS (SELECT DISTINCT d.ack_id, d.subscription_id, epoch_us(p.pull_ts) AS t
           FROM deliveries d JOIN pulls p ON p.pull_id = d.pull_id),
     w AS (SELECT subscription_id, (t // 300000000) * 300000000 AS s FROM d
           UNION ALL
           SELECT subscription_id, (t // 300000000) * 300000000 - 300000000 AS s FROM d)
SELECT subscription_id, make_timestamp(s) AS window_start, count(*) AS deliveries FROM w GROUP BY 1, 2
"""


def consumer_sessions_stream_of(pulls: DataFrame, gap_minutes: int = 30, delay: str = "1 hour") -> DataFrame:
    """Activity sessions per consumer as a streaming session-window aggregation over the pull log.

    A session window grows while pulls arrive at most ``gap_minutes`` apart, so
    its end is the last pull plus the gap, as in the batch job. Sessions are
    emitted (append mode) once the watermark, ``delay`` behind the latest pull,
    passes their end; pulls later than ``delay`` are dropped, so choose it above
    the log's lateness.
    """
    w = F.session_window("pull_ts", f"{gap_minutes} minutes")
    return pulls.withWatermark("pull_ts", delay).groupBy("consumer", w).agg(
        F.count(F.lit(1)).alias("pulls"), F.count(F.when(F.col("status") != "OK", 1)).alias("failed")
    ).select(
        "consumer", F.col("session_window.start").alias("session_start"), F.col("session_window.end").alias("session_end"),
        "pulls", "failed",
    )


def consumer_sessions_stream_job(pulls: DataFrame, sink: str, checkpoint: str, delay: str = "1 hour") -> None:
    """Run the streaming sessions into a Parquet sink until the available log is processed."""
    q = consumer_sessions_stream_of(pulls, delay=delay).writeStream.format("parquet").option("path", sink).option(
        "checkpointLocation", checkpoint).start()
    try:
        q.processAllAvailable()
    finally:
        q.stop()
