"""The corpus operators applied to the tables of a folder, one function per job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from msgstream.llm.bpe import encode_documents
from msgstream.llm.decontaminate import find_leaks
from msgstream.llm.exact_dedup import exact_copies
from msgstream.llm.html_text import extract_text
from msgstream.llm.language import identify, learn_profiles
from msgstream.llm.line_dedup import drop_repeated_lines
from msgstream.llm.packing import pack_documents
from msgstream.llm.simhash import near_duplicates
from msgstream.llm.substring_dedup import remove_repeated_passages
from msgstream.llm.token_count import count_tokens
from msgstream.tables import read_table


def tokenizer_file(name: str) -> str:
    """A tokenizer's file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark question, as it is or with other numbers, names or units."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a third of the documents, by id, is held out from learning."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1, F.lit(False))
    return identify(docs, learn_profiles(docs.filter(~held_out))).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without passages of 50 words that an earlier document has, as a digest of what is left."""
    result = remove_repeated_passages(read_table(spark, folder, "documents"), window=50)
    return result.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that an earlier document already has, as a digest of what is left."""
    result = drop_repeated_lines(read_table(spark, folder, "documents"), min_chars=10)
    return result.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of it that stays."""
    return exact_copies(read_table(spark, folder, "documents")).drop("content_hash")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash fingerprint and its group of near duplicates."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, radius=2)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of what they decode to."""
    result = encode_documents(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return result.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_counts(spark: SparkSession, folder: str, limit: int = 1024) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it exceeds a context of ``limit`` tokens."""
    result = count_tokens(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return result.withColumn("over_limit", F.col("n_tokens") > limit)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens, with a checksum of its token ids."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), capacity=2048).drop("ids")
