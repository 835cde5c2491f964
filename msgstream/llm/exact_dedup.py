"""Exact duplicates: group by a 128-bit content hash, keep one row, compare bytes to exclude collisions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from msgstream.llm.common import ASCII_WHITE_SPACE, whole, written


def without_white_space(text: Column) -> Column:
    """The text with all ASCII white space deleted. Texts are copies of each other when this is equal."""
    text = whole(text)
    for character in ASCII_WHITE_SPACE:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def _summaries(rows: DataFrame, *keys: str) -> DataFrame:
    """Per group: its size, the id that stays, and how many rows carry that id."""
    best = F.min(F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), F.col("doc_id")))
    return rows.groupBy(*keys).agg(
        F.count("*").alias("group_size"),
        best["doc_id"].alias("keep_id"),
        (F.min("content") == F.max("content")).alias("same_bytes"),
    )


def exact_copies(docs: DataFrame, content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """Find rows whose texts are equal but for ASCII white space.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. The result
    has one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256`` (of the text without white space) and ``content_hash``.

    Of equal texts the row with the most characters stays, then the smallest
    ``doc_id``; a null id comes last. A null text counts as empty, and all empty
    texts are copies of each other. Rows that repeat an id with an equal text are
    all marked as kept; ``drop_exact_copies`` leaves one of them.

    Groups are formed on the hash. The smallest and the largest text of a group
    are equal exactly if all its texts are, which compares the bytes while
    copies are already merged before the shuffle. Where they differ, hashes have
    collided and the group is divided by the texts themselves.
    """
    texts = docs.select(
        "doc_id", F.char_length(whole("text")).alias("n_chars"), without_white_space(F.col("text")).alias("content")
    ).withColumn("content_hash", content_hash(F.col("content")))
    groups = written(_summaries(texts, "content_hash"), "exact-groups")
    columns = [
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
        "content_hash",
    ]
    keys = texts.select("doc_id", "content_hash", F.sha2("content", 256).alias("text_sha256"))
    result = keys.join(groups.filter("same_bytes"), "content_hash").select(*columns)
    collided = groups.filter("not same_bytes").select("content_hash")
    if not collided.isEmpty():
        apart = texts.join(collided, "content_hash", "left_semi").withColumn("text_sha256", F.sha2("content", 256))
        divided = apart.join(_summaries(apart, "content_hash", "content"), ["content_hash", "content"])
        result = result.unionByName(divided.select(*columns))
    return result


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with all its columns, one row left of each set of equal texts."""
    kept = exact_copies(docs).filter("kept").groupBy("content_hash", "doc_id", "text_sha256").agg(F.count("*").alias("copies"))
    kept = kept.select(F.struct("content_hash", "doc_id", "text_sha256").alias("key"), "copies")
    content = without_white_space(F.col("text"))
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"),
        F.struct(F.md5(content).alias("content_hash"), F.col("doc_id"), F.sha2(content, 256).alias("text_sha256")).alias("key"),
    ).join(kept, "key")
    once = rows.filter("copies = 1").select("document.*")
    return once.unionByName(rows.filter("copies > 1").dropDuplicates(["key"]).select("document.*"))
