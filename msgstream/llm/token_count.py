"""Token counts of whole texts, however long, by splicing the encodings of overlapping chunks."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from msgstream.llm.common import whole

Pieces = tuple[np.ndarray, np.ndarray]


def spliced_count(pieces: Callable[[str], Pieces], text: str, chunk: int, overlap: int, margin: int) -> int:
    """Count the tokens of a text of which at most a few chunks are encoded at a time.

    ``pieces`` returns where the pieces of a string start, between which the
    tokenizer never merges, and how many tokens each has. The tokenizer has to
    find pieces from left to right, looking at most ``margin`` characters ahead.

    The next chunk starts ``overlap`` characters before the end of the last. Its
    first pieces may be cut wrongly, and so may the last ones of the chunk
    before. Where both have a piece start at the same place, at least ``margin``
    before that chunk's end, it is one of the whole text, and from there on the
    new chunk is right too. If there is no such place, the overlap is doubled,
    at most back to the last proven start.
    """
    end, proven = min(chunk, len(text)), 0
    starts, counts = pieces(text[:end])
    total = 0
    while end < len(text):
        width = overlap
        while True:
            left, right = max(proven, end - width), min(len(text), end + max(chunk, width))
            new_starts, new_counts = pieces(text[left:right])
            new_starts = new_starts + left
            common = np.intersect1d(starts[starts <= end - margin], new_starts)
            if len(common) or left == proven:
                break
            width *= 2
        cut = int(common[-1]) if len(common) else proven
        total += int(counts[starts < cut].sum())
        kept = new_starts >= cut
        starts, counts, proven, end = new_starts[kept], new_counts[kept], cut, right
    return total + int(counts.sum())


class TokenCounter:
    """Counts the tokens that a byte-level BPE tokenizer gives, by default settings, without added special tokens."""

    def __init__(self, tokenizer_json: str, chunk: int, overlap: int, cache_size: int = 500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks share the cores already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocab = self.tokenizer.get_vocab()
        self.starts_word = np.zeros(max(vocab.values()) + 1, bool)
        self.starts_word[[i for token, i in vocab.items() if token.startswith("\u0120")]] = True  # how the vocabulary writes a space
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.margin = max(8, *(len(s) + 1 for s in special)) if special else 8
        self.chunk, self.overlap, self.cache_size = max(chunk, 2 * self.margin), max(overlap, self.margin), cache_size
        self.known: dict[str, int] = {}

    def pieces(self, text: str) -> Pieces:
        """Encode with offsets; a piece starts wherever a token belongs to another word than the one before."""
        encoding = self.tokenizer.encode(text, add_special_tokens=False)
        words = np.array([-1 if w is None else w for w in encoding.word_ids], np.int64)
        first = np.flatnonzero(np.diff(words, prepend=-2) != 0)
        starts = np.array([a for a, _ in encoding.offsets], np.int64)[first]
        return starts, np.diff(first, append=len(words))

    def learn(self, words: list[str]) -> None:
        """Encode " word" for all words that are not known yet, many at a time: a token starts with a space where a word does."""
        if len(self.known) > self.cache_size:
            self.known = {}
        new = [w for w in words if w not in self.known]
        for start in range(0, len(new), 2_000):
            block = new[start : start + 2_000]
            ids = np.array(self.tokenizer.encode(" " + " ".join(block), add_special_tokens=False).ids, np.int64)
            sizes = np.diff(np.flatnonzero(self.starts_word[ids]), append=len(ids))
            self.known.update(zip(block, sizes.tolist(), strict=True))

    def short(self, texts: pa.Array) -> np.ndarray:
        """Counts of texts that are no longer than a chunk.

        A space between two other characters always starts a new piece, so the
        count is the sum over the parts between such spaces. Parts repeat, and
        each is encoded once. Arrow splits at all spaces; what lies around a
        space beside other white space, or at a text's end, is joined again.
        """
        lists = pc.split_pattern(texts, " ")
        encoded = lists.flatten().dictionary_encode()
        word_of, words = encoded.indices.to_numpy(zero_copy_only=False), encoded.dictionary.to_pylist()
        starts = lists.offsets.to_numpy()[:-1]
        first = np.zeros(len(word_of), bool)
        first[starts] = True
        opens = np.array([w == "" or w[0].isspace() for w in words], bool)[word_of]
        closes = np.array([w == "" or w[-1].isspace() for w in words], bool)[word_of]
        joined = ~first & (opens | np.roll(closes, 1))
        begins = np.flatnonzero(~joined)
        ends = np.append(begins[1:], len(word_of))
        single = ends - begins == 1
        plain = begins[single & ~first[begins]]
        others = [(a, ("" if first[a] else " ") + " ".join([words[w] for w in word_of[a:b]])) for a, b in zip(*(x[~single | first[begins]].tolist() for x in (begins, ends)))]
        used = np.unique(word_of[plain])
        needed = [words[w] for w in used]
        self.learn(needed)
        of_word = np.zeros(len(words), np.int64)
        of_word[used] = [self.known[w] for w in needed]
        counts = np.zeros(len(word_of), np.int64)
        counts[plain] = of_word[word_of[plain]]
        encodings = self.tokenizer.encode_batch_fast([part for _, part in others], add_special_tokens=False)
        counts[np.array([a for a, _ in others], np.int64)] = list(map(len, encodings))
        return np.add.reduceat(counts, starts)

    def count(self, texts: pa.Array | list[str]) -> list[int]:
        """Token counts in the order of the texts."""
        texts = pa.array(texts, pa.string()) if isinstance(texts, list) else texts
        counts = np.zeros(len(texts), np.int64)
        lengths = pc.utf8_length(texts).to_numpy(zero_copy_only=False)
        for at in np.flatnonzero(lengths > self.chunk).tolist():
            counts[at] = spliced_count(self.pieces, texts[at].as_py(), self.chunk, self.overlap, self.margin)
        short = np.flatnonzero(lengths <= self.chunk)
        groups = np.cumsum(lengths[short]) // 8_000_000
        for places in np.split(short, np.flatnonzero(np.diff(groups)) + 1):
            if len(places):
                counts[places] = self.short(texts.take(pa.array(places)))
        return counts.tolist()


def count_tokens(docs: DataFrame, tokenizer_path: str, chunk: int = 50_000, overlap: int = 500) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` of every row; a null text counts as empty.

    ``tokenizer_path`` is the file of a byte-level BPE tokenizer; it is read on
    the driver and sent to the tasks. Texts of more than ``chunk`` characters
    are encoded in chunks that overlap by at least ``overlap``.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(tokenizer_json, chunk, overlap)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], pa.array(counter.count(batch["text"]), pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.octet_length(whole("text")).cast("long").alias("n_bytes"), whole("text").alias("text"))
    return rows.mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long")
