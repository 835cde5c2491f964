"""From raw documents to training tokens: filter, deduplicate, decontaminate, encode.

Each stage takes all documents that the one before it kept, drops some and
leaves the columns as they are; the last one returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from msgstream.llm.bpe import encode_documents
from msgstream.llm.common import written
from msgstream.llm.decontaminate import drop_contaminated
from msgstream.llm.exact_dedup import drop_exact_copies
from msgstream.llm.jobs import tokenizer_file
from msgstream.llm.language import drop_undetermined, learn_profiles
from msgstream.llm.simhash import drop_near_duplicates
from msgstream.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without letters and texts unlike every language that the labelled documents show."""
    return drop_undetermined(docs, learn_profiles(docs), min_score=0.3)


def exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave one document of each set of equal texts."""
    return drop_exact_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave one document of each group whose fingerprints are linked by steps of two bits."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a question of the benchmark."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode what is left: ``doc_id``, ``n_tokens`` and ``ids``, decimal numbers joined by spaces."""
    return encode_documents(docs, tokenizer_file("word_bpe_49k.json")).select("doc_id", "n_tokens", "ids")


STAGES = [
    ("language", known_language),
    ("exact duplicates", exact_copies),
    ("near duplicates", near_copies),
    ("benchmark leaks", without_benchmarks),
    ("token ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written to shared storage and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
