"""Packing documents into training sequences of a fixed length, by large-item matching and best fit."""

from __future__ import annotations

import json
import os
import re
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from msgstream.llm.common import whole, written
from msgstream.llm.running import with_running

#: All but ASCII text without "<", which may start a special token, and precomposed Latin letters, which normalization leaves alone.
_UNUSUAL = re.compile("[^\t-\r -;=-~\u00c0-\u012f\u0131-\u017f]")


class Run(NamedTuple):
    """Where consecutive pieces of one length go: ``per_sequence`` side by side into each sequence from ``sequence`` on."""

    length: int
    first: int
    pieces: int
    per_sequence: int
    sequence: int
    offset: int


class _Open(NamedTuple):
    """Consecutive sequences that are all filled up to ``used``."""

    used: int
    sequence: int
    count: int


def plan_packing(counts: Mapping[int, int], capacity: int) -> list[Run]:
    """Pack ``counts[length]`` pieces of every length into few sequences of ``capacity``.

    At most two pieces of more than a third of the capacity share a sequence:
    from the longest down, each is matched with the longest one left that fits
    beside it. Shorter pieces follow, longest first, each into the smallest gap
    that holds it, or into a new sequence where none does. Pieces of one length
    are placed together, so the work depends on the number of lengths, not on
    that of pieces.
    """
    left = {length: n for length, n in sorted(counts.items()) if n}
    taken = dict.fromkeys(left, 0)
    runs: list[Run] = []
    gaps: list[int] = []
    open_at: dict[int, list[_Open]] = {}
    next_sequence = 0

    def place(length: int, pieces: int, per_sequence: int, sequence: int, offset: int) -> None:
        runs.append(Run(length, taken[length], pieces, per_sequence, sequence, offset))
        taken[length] += pieces
        left[length] -= pieces

    def keep_open(used: int, sequence: int, count: int) -> None:
        gap = capacity - used
        if gap and count:
            if gap not in open_at:
                insort(gaps, gap)
            open_at.setdefault(gap, []).append(_Open(used, sequence, count))

    large = [length for length in left if 3 * length > capacity]
    for length in reversed(large):
        while n := left[length]:
            partner = next((x for x in reversed(large[: bisect_left(large, min(length, capacity - length) + 1)]) if left[x] and (x != length or n > 1)), None)
            pairs = n if partner is None else n // 2 if partner == length else min(n, left[partner])
            place(length, pairs, 1, next_sequence, 0)
            if partner is not None:
                place(partner, pairs, 1, next_sequence, length)
            keep_open(length + (partner or 0), next_sequence, pairs)
            next_sequence += pairs

    for length in [x for x in reversed(left) if 3 * x <= capacity]:
        while n := left[length]:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                count = -(-n // (capacity // length))
                keep_open(0, next_sequence, count)
                next_sequence += count
                continue
            gap = gaps[at]
            used, sequence, count = open_at[gap].pop()
            if not open_at[gap]:
                del open_at[gap], gaps[at]
            each = min(gap // length, n)
            filled = min(count, n // each)
            place(length, filled * each, each, sequence, used)
            keep_open(used + each * length, sequence, filled)
            keep_open(used, sequence + filled, count - filled)
    return runs


def _codes(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The distinct values, and for every value the number of its equal among them."""
    encoded = values.dictionary_encode()
    return encoded.indices.to_numpy(zero_copy_only=False), encoded.dictionary


def _joined(parts: np.ndarray, sizes: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Parts of an array, given by their sizes, joined in the order of ``chosen``."""
    lengths = sizes[chosen]
    shift = (np.cumsum(sizes) - sizes)[chosen] - (np.cumsum(lengths) - lengths)
    return parts[np.arange(lengths.sum()) + np.repeat(shift, lengths)]


def _sums(lists: pa.ListArray, values: np.ndarray) -> np.ndarray:
    """The sum of the values that belong to each list."""
    offsets = lists.offsets.to_numpy()
    return np.diff(np.concatenate([[0], np.cumsum(values)])[offsets - offsets[0]])


class WordIds:
    """Token ids of texts, by a BPE tokenizer that lower-cases, drops white space and marks the ends of words.

    ``tokenizer_json`` is its file in the format of the tokenizers library,
    which encodes every distinct word once.
    """

    def __init__(self, tokenizer_json: str, cache_size: int = 500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        parts = json.loads(tokenizer_json)
        self.pattern = "(" + parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] + ")"
        vocab = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self.ends_word[[i for token, i in vocab.items() if token.endswith(parts["model"]["end_of_word_suffix"])]] = True
        self.cache_size = cache_size
        self.known: dict[str, bytes] = {"": b""}

    def learn(self, pieces: list[str]) -> None:
        """Encode new pieces: plain ones many at a time, cut where a token ends a word, and unusual ones one by one."""
        unusual = {p for p in pieces if _UNUSUAL.search(p)} if _UNUSUAL.search(" ".join(pieces)) else set()
        for piece in unusual:
            self.known[piece] = np.array(self.tokenizer.encode(piece, add_special_tokens=False).ids, "<u4").tobytes()
        plain = [p for p in pieces if p not in unusual]
        for start in range(0, len(plain), 2_000):
            block = plain[start : start + 2_000]
            ids = np.array(self.tokenizer.encode(" ".join(block), add_special_tokens=False).ids, "<u4")
            ends, raw = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist(), ids.tobytes()
            self.known.update(zip(block, [raw[a:b] for a, b in zip([0, *ends], ends)], strict=True))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each has.

        Distinct words are lower-cased and cut into the pieces within which the
        tokenizer merges; words with unusual characters stay as they are.
        """
        words = pc.ascii_split_whitespace(texts)
        word_of, distinct = _codes(words.flatten())
        lowered = pc.utf8_lower(distinct)
        mixed = pc.invert(pc.utf8_is_alpha(distinct))  # a word of letters is one piece
        spaced = pc.ascii_rtrim_whitespace(pc.replace_substring_regex(lowered.filter(mixed), self.pattern, "\\1 "))
        cut = pc.replace_with_mask(lowered, mixed, spaced)
        cut = pc.if_else(pc.match_substring_regex(distinct, _UNUSUAL.pattern), distinct, cut)
        pieces = pc.ascii_split_whitespace(cut)
        piece_of, distinct_pieces = _codes(pieces.flatten())
        needed = distinct_pieces.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > self.cache_size:
            self.known = {"": b""}
        self.learn([p for p in needed if p not in self.known])
        found = [self.known[p] for p in needed]
        ids, sizes = np.frombuffer(b"".join(found), "<u4"), np.fromiter(map(len, found), np.int64, len(found)) // 4
        ids, sizes = _joined(ids, sizes, piece_of), _sums(pieces, sizes[piece_of])
        return _joined(ids, sizes, word_of), _sums(words, sizes[word_of])


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Encode every text, end it with ``end_id`` and cut it where it is longer than ``capacity``.

    One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (tokens of the
    document before it), ``length``, ``ids`` (little-endian unsigned 32-bit
    numbers) and their ``ids_crc32``.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = WordIds(tokenizer_json), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            sizes = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False))
            borders = np.flatnonzero(np.diff(sizes // 8_000_000, prepend=0, append=-1))
            for first, last in zip([0, *borders], borders):
                group = batch.slice(first, last - first)
                ids, counts = encoder.encode(group["text"])
                raw, stops = ids.tobytes(), 4 * np.cumsum(counts)
                rows = []
                for doc_id, a, b in zip(group["doc_id"].to_pylist(), (stops - 4 * counts).tolist(), stops.tolist()):
                    own = raw[a:b] + end
                    rows += [(doc_id, at // capacity, at, own[4 * at : 4 * (at + capacity)]) for at in range(0, len(own) // 4, capacity)]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), kinds.values())] if rows else [pa.array([], t) for t in kinds.values()], list(kinds))

    kinds = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "ids": pa.binary()}
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole("text").alias("text"))
    return rows.mapInArrow(cut, "doc_id long, piece int, start long, ids binary").select(
        "doc_id", "piece", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), "ids", F.crc32("ids").alias("ids_crc32")
    )


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` of 1 to ``capacity`` and a ``row_at``.

    How many pieces there are of each length, at most ``capacity`` numbers,
    decides the plan. Every piece then finds its place by its number among
    those of its length.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = pieces.sparkSession.createDataFrame(
        plan_packing(counts, capacity), "length long, first long, pieces long, per_sequence long, sequence long, first_offset long"
    )
    numbered = with_running(pieces, "length", sums={"number": F.lit(1)})
    within = F.col("number") - 1 - F.col("first")
    placed = numbered.join(F.broadcast(plan), "length").filter((within >= 0) & (within < F.col("pieces")))
    return placed.select(
        *pieces.columns,
        (F.col("sequence") + F.floor(within / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("first_offset") + within % F.col("per_sequence") * F.col("length")).alias("offset"),
    ).drop("row_at")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Cut documents into pieces of at most ``capacity`` tokens and pack these into as few sequences as the plan finds.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null
    text counts as empty and gives a piece with the end id alone. Every row is
    packed, with a null or repeated ``doc_id`` as well. The result has the
    columns of ``token_pieces`` with ``sequence_id`` and ``offset``, the piece's
    place in it; the pieces of a sequence follow each other from 0 without gaps.
    """
    pieces = token_pieces(docs, tokenizer_path, capacity, end_id).withColumn("row_at", F.monotonically_increasing_id())
    return pack(written(pieces, "pieces"), capacity)
