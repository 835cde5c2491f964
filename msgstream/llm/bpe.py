"""Byte-pair encoding and decoding of many words at a time, in numpy merge rounds."""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, functions as F

from msgstream.llm.common import whole

_NEVER = np.iinfo(np.int64).max
#: Control characters that Python takes for white space but Unicode does not.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_UNICODE_SPACE = regex.compile(r"\p{White_Space}+")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class WordBpe:
    """A BPE tokenizer that lower-cases, drops white space and marks the ends of words.

    ``definition`` is its file in the JSON format of the tokenizers library.
    """

    def __init__(self, definition: str, cache_size: int = 200_000, long_word: int = 1_000):
        self.long_word = long_word
        parts = json.loads(definition)
        model = parts["model"]
        vocab: dict[str, int] = model["vocab"]
        self.suffix: str = model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.tokens = {i: t for t, i in [*vocab.items(), *self.special.items()]}
        self.split_special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.words = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        characters = byte_characters()
        self.inner = np.array([vocab[c] for c in characters], np.int64)
        self.last = np.array([vocab[c + self.suffix] for c in characters], np.int64)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.base = max(self.tokens) + 1
        keys = np.array([vocab[a] * self.base + vocab[b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self.pair_keys, self.pair_ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.cache_size = cache_size
        self.known: dict[str, tuple[int, str, str]] = {}
        self.known_pieces = self._special_entries()

    def merge(self, words: list[bytes]) -> list[np.ndarray]:
        """Token ids of each non-empty word.

        The symbols of all words lie in one array. In each round every word
        merges its pair of lowest rank, wherever it occurs; words without a pair
        to merge are done and leave the array.
        """
        done: list[np.ndarray] = [np.empty(0, np.int64)] * len(words)
        raw = np.frombuffer(b"".join(words), np.uint8)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.inner[raw]
        ends = np.cumsum(sizes) - 1
        symbols[ends] = self.last[raw[ends]]
        owner = np.repeat(np.arange(len(words)), sizes)
        while len(symbols):
            keys = symbols[:-1] * self.base + symbols[1:]
            at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
            found = (self.pair_keys[at] == keys) & (owner[:-1] == owner[1:])
            ranks = np.append(np.where(found, self.pair_ranks[at], _NEVER), _NEVER)
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            lengths = np.diff(starts, append=len(owner))
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), lengths)
            for start, length in zip(starts[lowest[starts] == _NEVER].tolist(), lengths[lowest[starts] == _NEVER].tolist()):
                done[owner[start]] = symbols[start : start + length]
            chosen = (ranks == lowest) & (lowest != _NEVER)
            places = np.flatnonzero(chosen)
            run = np.maximum.accumulate(np.where(np.diff(places, prepend=-2) > 1, places, 0))
            places = places[(places - run) % 2 == 0]  # of pairs that overlap, every other one from the left
            symbols = symbols.copy()
            symbols[places] = self.merged[ranks[places]]
            stays = lowest != _NEVER
            stays[places + 1] = False
            symbols, owner = symbols[stays], owner[stays]
        return done

    def merge_long(self, word: bytes) -> np.ndarray:
        """Token ids of one long word, as ``merge`` gives them.

        Pairs wait in order of rank and place, and a merge adds only the two new
        pairs beside it, so the work grows with the word's length times its logarithm.
        """
        ranks = dict(zip(self.pair_keys.tolist(), self.pair_ranks.tolist()))
        symbols = self.inner[np.frombuffer(word, np.uint8)].tolist()
        symbols[-1] = int(self.last[word[-1]])
        after, before = [*range(1, len(symbols)), -1], list(range(-1, len(symbols) - 1))

        def pair(at: int) -> int:
            return -1 if at < 0 or after[at] < 0 else symbols[at] * self.base + symbols[after[at]]

        waiting = [(ranks[k], at, k) for at in range(len(symbols)) if (k := pair(at)) in ranks]
        heapq.heapify(waiting)
        while waiting:
            rank, at, key = heapq.heappop(waiting)
            if symbols[at] < 0 or pair(at) != key:
                continue
            gone = after[at]
            symbols[at], symbols[gone] = int(self.merged[rank]), -1
            after[at] = after[gone]
            if after[at] >= 0:
                before[after[at]] = at
            for place in (before[at], at):
                if (k := pair(place)) in ranks:
                    heapq.heappush(waiting, (ranks[k], place, k))
        return np.array([x for x in symbols if x >= 0], np.int64)

    def pieces(self, word: str) -> list[str | int]:
        """What a stretch without white space is encoded from: strings to merge, and ids of special tokens."""
        if "<" not in word:
            return self._plain_pieces(word)
        out: list[str | int] = []
        for part in self.split_special.split(word):
            out += [self.special[part]] if part in self.special else self._plain_pieces(part)
        return out

    def _plain_pieces(self, part: str) -> list[str]:
        return self.words.findall(part.lower() if part.isascii() else "".join(c.lower() for c in unicodedata.normalize("NFC", part)))

    def _entry(self, ids: list[int]) -> tuple[int, str, str]:
        return len(ids), " ".join(map(str, ids)), " ".join([self.tokens[i] for i in ids])

    def learn(self, words: list[str]) -> None:
        """Encode words that are not known yet. Only pieces that no earlier word had are merged."""
        pieces = [self.pieces(w) for w in words]
        new = list({p for own in pieces for p in own if p not in self.known_pieces})
        short = [p for p in new if len(p) <= self.long_word]
        for piece, ids in zip(short, self.merge([p.encode() for p in short])):
            self.known_pieces[piece] = self._entry(ids.tolist())
        for piece in new:
            if len(piece) > self.long_word:
                self.known_pieces[piece] = self._entry(self.merge_long(piece.encode()).tolist())
        for word, own in zip(words, pieces):
            if len(own) == 1:
                self.known[word] = self.known_pieces[own[0]]
            else:
                found = [self.known_pieces[p] for p in own]
                self.known[word] = (sum([x[0] for x in found]), " ".join([x[1] for x in found]), " ".join([x[2] for x in found]))

    def encode(self, texts: list[str]) -> list[tuple[int, str, str]]:
        """Per text: the number of tokens, their ids, and the decoded text, both joined by spaces."""
        split = [_UNICODE_SPACE.split(t) if _SEPARATORS.search(t) else t.split() for t in texts]
        distinct = {w for own in split for w in own}
        new = [w for w in distinct if w not in self.known]
        if len(self.known) + len(new) > self.cache_size:  # keep what these texts need
            self.known = {w: self.known[w] for w in distinct if w in self.known}
        if len(self.known_pieces) > self.cache_size:
            self.known_pieces = self._special_entries()
        self.learn(new)
        out = []
        for own in split:
            found = [x for x in map(self.known.__getitem__, own) if x[0]]
            out.append((sum([x[0] for x in found]), " ".join([x[1] for x in found]), " ".join([x[2] for x in found])))
        return out

    def _special_entries(self) -> dict[str | int, tuple[int, str, str]]:
        return {i: self._entry([i]) for i in self.special.values()}


def groups_of(texts: list[str], most: int) -> Iterator[list[str]]:
    """Consecutive texts in groups of about ``most`` characters."""
    group: list[str] = []
    size = 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= most:
            yield group
            group, size = [], 0
    if group:
        yield group


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``(doc_id, n_tokens, ids, decoded)`` of every row; a null text counts as empty.

    ``ids`` are decimal numbers joined by spaces. ``decoded`` is what the ids
    stand for: the tokens with their end-of-word marks, joined by spaces. The
    tokenizer's file is read on the driver and sent to the tasks.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = WordBpe(definition)
        for batch in batches:
            at = 0
            for group in groups_of(list(batch["text"]), 1_000_000):
                rows = pd.DataFrame(bpe.encode(group), columns=["n_tokens", "ids", "decoded"])
                rows.insert(0, "doc_id", batch["doc_id"].iloc[at : at + len(group)].to_numpy())
                at += len(group)
                yield rows

    rows = docs.select(F.col("doc_id").cast("string").alias("doc_id"), whole("text").alias("text"))
    return rows.mapInPandas(encoded, "doc_id string, n_tokens long, ids string, decoded string").withColumn("doc_id", F.col("doc_id").cast("long"))
