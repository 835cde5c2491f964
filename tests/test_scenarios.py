"""End-to-end scenarios: publishing a sequence, a one-message legacy stream, reader decoding, composition."""

import datetime as dt

from pyspark.sql import functions as F

from msgstream.functions.envelope import decode_utf8
from msgstream.streaming.run import EpochWriter, Subscription, drain
from msgstream.tables import read_table
from tests.conftest import data_folder


def test_reader_decoding_equals_column_decoding_on_odd_rows(spark, scratch):
    path = f"{data_folder('odd')}/published.parquet"
    sub = Subscription(path, f"{scratch}/acks", name="decode", max_messages=400, num_partitions=3)
    q = sub.read_stream(spark).writeStream.foreachBatch(EpochWriter(f"{scratch}/out")).option(
        "checkpointLocation", f"{scratch}/ck").start()
    drain(q, sub)
    streamed = spark.read.parquet(f"{scratch}/out").select("messageId", "data", "publishTime")
    batch = read_table(spark, data_folder("odd"), "published").select(
        F.col("message_id").alias("messageId"), decode_utf8("payload").alias("data"), F.unix_seconds("publish_ts").alias("publishTime")
    )
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_filter_static_join_and_window_on_top_of_the_source(spark, scratch):
    folder = data_folder("sf0.001")
    sub = Subscription(f"{folder}/published.parquet", f"{scratch}/acks", name="compose", max_messages=60,
                       num_partitions=2, extra_columns=["topic_id"])
    topics = read_table(spark, folder, "topics").select("topic_id", "topic_name")
    counted = (
        sub.read_stream(spark).where(F.length("data") > 0).join(topics, "topic_id")
        .withColumn("t", F.timestamp_seconds("publishTime")).withWatermark("t", "31 days")
        .groupBy("topic_name", F.window("t", "1 hour")).count()
    )
    q = counted.writeStream.outputMode("update").foreachBatch(EpochWriter(f"{scratch}/agg")).option(
        "checkpointLocation", f"{scratch}/ck").start()
    drain(q, sub)
    log = spark.read.parquet(f"{scratch}/agg")
    latest = log.groupBy("topic_name", "window").agg(F.max_by("count", "epoch").alias("n"))
    published = read_table(spark, folder, "published").where(F.octet_length(decode_utf8("payload")) > 0)
    want = published.join(topics, "topic_id").groupBy(
        "topic_name", F.window(F.timestamp_seconds(F.unix_seconds("publish_ts")), "1 hour")).agg(F.count("*").alias("n"))
    assert latest.exceptAll(want).count() == 0 and want.exceptAll(latest).count() == 0
    assert dt.date(2026, 3, 2) <= latest.agg(F.min("window.start")).first()[0].date()
