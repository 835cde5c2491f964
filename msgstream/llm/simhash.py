"""Near duplicates by SimHash fingerprints, found with covering locality-sensitive hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F

from msgstream.llm.common import text_hash, without_documents, written
from msgstream.llm.components import connected_components

BITS = 64
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: str | None, shingle_words: int, seed: int = 42) -> int:
    """The 64-bit SimHash of a text's word shingles, as an unsigned number.

    A-Z are lower-cased and words end at ASCII white space. A text with fewer
    words than a shingle is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    size = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - size + 1].tolist(), (ends[size - 1 :] - 1).tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], seed) for a, b in spans), np.uint64, len(words) - size + 1)
    ones = np.zeros(BITS, np.int64)
    for block in range(0, len(hashes), 65_536):
        rows = hashes[block : block + 65_536].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(rows, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, text_hash, fingerprint)`` of every row; the fingerprint is the bits of a signed long."""

    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.array([fingerprint(t, shingle_words) for t in batch["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "text_hash": batch["text_hash"], "fingerprint": values.view(np.int64)})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", text_hash()).mapInPandas(
        of_batches, "doc_id long, text_hash string, fingerprint long"
    )


def covering_masks(radius: int) -> list[int]:
    """Bit masks such that any two fingerprints within ``radius`` agree on all bits of at least one.

    Bit i gets a non-zero vector m(i) of radius + 1 bits. The mask of a non-zero
    vector v keeps the bits whose m(i) has an odd number of ones in common with
    v. At most ``radius`` differing bits span fewer than radius + 1 dimensions,
    so some v is orthogonal to all of them, and its mask keeps none of them.
    """
    vectors = 2 ** (radius + 1) - 1
    return [sum(1 << i for i in range(BITS) if ((i % vectors + 1) & v).bit_count() % 2) for v in range(1, vectors + 1)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` that join the fingerprints within ``radius`` (1 or 2) bits into their components.

    ``prints`` holds distinct fingerprints with a node number each. Every
    fingerprint goes to one bucket per mask; only those that share a bucket can
    be within the radius. Inside a bucket no pairs are formed, however many
    fingerprints it has: each lists itself and the values one flipped bit away,
    flipping only bits that the mask leaves out. Two fingerprints list a value
    in common exactly if they differ in at most two bits, and at most 65 can
    list the same value.
    """
    if radius not in (1, 2):
        raise ValueError("radius must be 1 or 2")
    masks = covering_masks(radius)
    tables = F.array(*[F.struct(F.lit(t).alias("t"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("bucket")) for t, m in enumerate(masks)])
    placed = prints.select("node", "fingerprint", F.explode(tables).alias("at")).select("node", "fingerprint", "at.*")
    shared = placed.groupBy("t", "bucket").agg(F.count("*").alias("n")).filter("n > 1")
    flips = [[0, *(_signed(1 << i) for i in range(BITS) if not m >> i & 1)] for m in masks]
    near = F.element_at(F.array(*[F.array(*[F.lit(x) for x in row]) for row in flips]), F.col("t") + 1)
    listed = (
        placed.join(shared, ["t", "bucket"])
        .select("node", "fingerprint", F.explode(near).alias("flip"))
        .select("node", "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("value"))
        .distinct()
    )
    if radius == 1:  # values listed by neighbours that are two bits apart do not count
        own = listed.filter("fingerprint = value").select("value", F.col("node").alias("b"))
        return listed.join(own, "value").select(F.col("node").alias("a"), "b").filter("a <> b")
    first = listed.groupBy("value").agg(F.min("node").alias("b"), F.count("*").alias("n")).filter("n > 1")
    return listed.join(first, "value").select(F.col("node").alias("a"), "b").filter("a <> b")


def _grouped(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """The fingerprint of every row, and as ``first`` the row of its group with the smallest id, rows without id last."""
    marked = written(fingerprints(docs, shingle_words), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id"), F.col("text_hash")))
    prints = written(marked.groupBy("fingerprint").agg(first.alias("least")), "distinct-fingerprints")
    numbered = prints.select("fingerprint", F.col("fingerprint").alias("node"))
    groups = connected_components(near_links(numbered, radius))
    reach = groups.join(prints.withColumnRenamed("fingerprint", "node"), "node").groupBy("component").agg(F.min("least").alias("reached"))
    grouped = groups.join(reach, "component").select(F.col("node").alias("fingerprint"), "reached")
    labels = prints.join(grouped, "fingerprint", "left").select("fingerprint", F.coalesce("reached", "least").alias("first"))
    return marked.join(labels, "fingerprint")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``radius`` differing bits.

    ``docs`` needs ``doc_id`` and ``text``. One row per input row comes back:
    ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the
    smallest ``doc_id`` that can be reached. Null and empty texts have
    fingerprint 0 and are linked like any other. Rows that repeat a ``doc_id``
    are linked through it only if their fingerprints are; a row without
    ``doc_id`` takes part under no number of its own, so its component is null
    unless another row shares its fingerprint.
    """
    return _grouped(docs, shingle_words, radius).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with all its columns, left with the document of the smallest id of each group.

    Documents are told apart by id and text, so those without id or with a
    repeated one are judged like any other. Rows equal in both stay together;
    ``drop_exact_copies`` leaves one of them.
    """
    stays = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))
    return without_documents(docs, _grouped(docs, shingle_words, radius).filter(~stays))
