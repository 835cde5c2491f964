"""The whole pipeline on a small table with rows that each stage has to drop."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from msgstream.tables import read_table


def test_stages_drop_what_they_are_for(spark, scratch):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs, benchmark = read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    first = docs.orderBy("doc_id").first()
    question = benchmark.orderBy("item_id").first().text
    extra = [(-5, "12 34 !!", None), (-4, " " + first.text, "fr"), (-3, first.text + " fin", "fr"), (-2, f"{question} {question[::-1]}", "en"), (-1, None, "en")]
    rows = spark.createDataFrame([(i, t, lang, "made up", 0) for i, t, lang in extra], docs.schema)
    docs.union(rows).write.parquet(f"{scratch}/documents.parquet")
    benchmark.write.parquet(f"{scratch}/benchmark.parquet")
    result = corpus_pipeline.run(spark, scratch)
    left = {r.doc_id for r in result.collect()}
    assert result.columns == ["doc_id", "n_tokens", "ids"]
    assert not left & {-5, -2, -1, first.doc_id} and len(left & {-4, -3}) == 1
    assert len(left) > 0.6 * docs.count()
    assert result.filter(F.size(F.split("ids", " ")) != F.col("n_tokens")).isEmpty()
