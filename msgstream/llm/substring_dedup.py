"""Removal of long passages that an earlier document already has, by suffix automata.

The first copies of repeated passages form the reference. It is cut into shards
of bounded size, each task builds the suffix automaton of a shard, and the
documents that share a passage with the shard stream past it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from msgstream.llm.common import whole, written

LAST = 2**63 - 1


class SuffixAutomaton:
    """All word sequences of some passages, with the document that has each first.

    Passages have to be added in order of their documents.
    """

    def __init__(self):
        self.next: list[dict] = [{}]
        self.link, self.length, self.first, self.end = [-1], [0], [LAST], 0

    def _state(self, following: dict, link: int, length: int, first: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.first.append(first)
        return len(self.link) - 1

    def add(self, words: list[bytes], document: int) -> None:
        """Add a passage. A mark of its own ends it, so that no match reaches into the next one."""
        following, link, length = self.next, self.link, self.length
        end = self.end
        for word in [*words, len(link)]:
            state = self._state({}, 0, length[end] + 1, document)
            at = end
            while at != -1 and word not in following[at]:
                following[at][word] = state
                at = link[at]
            if at != -1:
                known = following[at][word]
                if length[known] != length[at] + 1:
                    copy = self._state(following[known].copy(), link[known], length[at] + 1, self.first[known])
                    while at != -1 and following[at].get(word) == known:
                        following[at][word] = copy
                        at = link[at]
                    link[known] = copy
                    known = copy
                link[state] = known
            end = state
        self.end = end

    def spans(self, words: list[bytes], document: int, window: int) -> list[tuple[int, int]]:
        """The maximal spans of ``words`` covered by windows that a document before ``document`` has.

        The matching statistic of a position is the length of the longest match
        that ends there. It is held at ``window``, which is all that counts.
        """
        following, link, length, first = self.next, self.link, self.length, self.first
        found: list[tuple[int, int]] = []
        state = matched = 0
        for end, word in enumerate(words, 1):
            while state and word not in following[state]:
                state = link[state]
                matched = length[state]
            state = following[state].get(word, 0)
            matched = matched + 1 if state else 0
            if matched >= window:
                while length[link[state]] >= window:
                    state = link[state]
                matched = window
                if first[state] < document:
                    if found and found[-1][1] >= end - window:
                        found[-1] = (found[-1][0], end)
                    else:
                        found.append((end - window, end))
        return found


def run_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` values, built from runs of 1, 2, 4, ... values."""
    count = len(values) - size + 1
    if count <= 0:
        return values[:0]

    def joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        mixed = a * np.uint64(0x9E3779B97F4A7C15) + b
        return mixed ^ (mixed >> np.uint64(32))

    part, span, out, covered = values, 1, None, 0
    while True:
        if size & span:
            out = part[:count] if out is None else joined(out[:count], part[covered : covered + count])
            covered += span
        if covered == size:
            return out
        part = joined(part[: len(part) - span], part[span:])
        span *= 2


def run_minima(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of every run of ``size`` values."""
    count, span, part = len(values) - size + 1, 1, values
    while span * 2 <= size:
        part = np.minimum(part[: len(part) - span], part[span:])
        span *= 2
    return np.minimum(part[:count], part[size - span : size - span + count])


def window_anchors(words: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray]:
    """Two hashes per window: of the window itself and of its anchor.

    The anchor is the part of just over half the window with the smallest hash.
    Equal windows have equal anchors, and neighbouring windows mostly share one.
    """
    if len(words) < window:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    part = window // 2 + 1
    anchors = run_minima(run_hashes(hashes, part), window - part + 1)
    return run_hashes(hashes, window).view(np.int64), anchors.view(np.int64)


def _anchors(docs: DataFrame, window: int) -> DataFrame:
    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start : start + 500]
                own = [np.unique(window_anchors(t.encode().split(), window)[1]) for t in part["text"]]
                sizes = [len(a) for a in own]
                yield pd.DataFrame({"doc_order": np.repeat(part["doc_order"].to_numpy(), sizes), "anchor": np.concatenate(own)})

    return docs.mapInPandas(found, "doc_order long, anchor long")


def _frames(rows: Iterator[tuple], columns: list[str], most_chars: int = 2**24) -> Iterator[pd.DataFrame]:
    """Rows with a ``text`` last, in frames of about ``most_chars`` characters at most, however many rows one document gives."""
    part, size = [], 0
    for row in rows:
        part.append(row)
        size += len(row[-1]) + 100
        if size >= most_chars:
            yield pd.DataFrame(part, columns=columns)
            part, size = [], 0
    yield pd.DataFrame(part, columns=columns)


def _candidate_windows(suspects: DataFrame, window: int) -> DataFrame:
    """The windows of a document whose anchor other documents have too."""

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for order, text, shared in zip(batch["doc_order"], batch["text"], batch["anchors"]):
                windows, anchors = window_anchors(text.encode().split(), window)
                yield pd.DataFrame({"window": np.unique(windows[np.isin(anchors, shared)]), "doc_order": order})

    return suspects.mapInPandas(found, "window long, doc_order long")


def _passages(owners: DataFrame, window: int, most_words: int) -> DataFrame:
    """The first copies: runs of a document's windows that later documents repeat, cut to a bounded length."""

    def passages(batch: pd.DataFrame) -> Iterator[tuple]:
        for order, text, owned in zip(batch["doc_order"], batch["text"], batch["windows"]):
            words = text.encode().split()
            windows, anchors = window_anchors(words, window)
            at = np.flatnonzero(np.isin(windows, owned))
            for run in np.split(at, np.flatnonzero(np.diff(at) > 1) + 1) if len(at) else ():
                for start in range(int(run[0]), int(run[-1]) + 1, most_words):
                    stop = min(start + most_words, int(run[-1]) + 1)
                    yield order, start, np.unique(anchors[start:stop]), stop - start + window, b" ".join(words[start : stop + window - 1]).decode()

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield from _frames(passages(batch), ["doc_order", "start", "anchors", "n_words", "text"])

    return owners.mapInPandas(found, "doc_order long, start long, anchors array<long>, n_words long, text string")


def _windows_at(rows: DataFrame, window: int) -> DataFrame:
    """The distinct windows that have one of a row's anchors, each with its anchor and the row's ``doc_order`` and ``shard``."""

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for order, shard, text, wanted in zip(batch["doc_order"], batch["shard"], batch["text"], batch["anchors"]):
                windows, anchors = window_anchors(text.encode().split(), window)
                found_at = np.isin(anchors, wanted)
                windows, at = np.unique(windows[found_at], return_index=True)
                yield pd.DataFrame({"window": windows, "anchor": anchors[found_at][at], "doc_order": order, "shard": shard})

    return rows.select("doc_order", "shard", "text", "anchors").mapInPandas(found, "window long, anchor long, doc_order long, shard long")


def _routes(suspects: DataFrame, anchors: DataFrame, sharded: DataFrame, window: int) -> DataFrame:
    """The shards that each document needs, with the anchors around which their passages may occur in it.

    An anchor that a single shard has leads there. A common phrase is an anchor
    in many passages that have nothing else in common; there the windows around
    it decide. Each of them has one first copy, so that a document goes to no
    more shards than have passages of its own, however many hold the phrase.
    """
    owned = sharded.select("shard", F.explode("anchors").alias("anchor"), F.col("doc_order").alias("owner"))
    owned = owned.groupBy("anchor").agg(F.min("owner").alias("owner"), F.min("shard").alias("shard"), F.max("shard").alias("last_shard"))
    owned = written(owned, "anchor-shards")
    led = written(anchors.join(owned, "anchor").filter("doc_order > owner"), "led")
    direct = led.filter("shard = last_shard").select("doc_order", "anchor", "shard")

    by_document = led.filter("shard < last_shard").groupBy("doc_order").agg(F.collect_list("anchor").alias("anchors"))
    held = _windows_at(suspects.select("doc_order", "text", F.lit(-1).cast("long").alias("shard")).join(by_document, "doc_order"), window)
    common = owned.filter("shard < last_shard").select("anchor")
    by_passage = sharded.select("doc_order", "start", F.explode("anchors").alias("anchor")).join(common, "anchor")
    by_passage = by_passage.groupBy("doc_order", "start").agg(F.collect_list("anchor").alias("anchors"))
    first = _windows_at(sharded.drop("anchors").join(by_passage, ["doc_order", "start"]), window)
    first = first.groupBy("window").agg(F.min("doc_order").alias("owner"), F.min("shard").alias("shard"))
    exact = held.drop("shard").join(first, "window").filter("doc_order > owner").select("doc_order", "anchor", "shard").distinct()
    return written(direct.union(exact), "routes")


def _segments(routed: DataFrame, window: int) -> DataFrame:
    """For each shard, the parts of a document in which the shard's passages may occur."""

    def segments(batch: pd.DataFrame) -> Iterator[tuple]:
        for order, text, digest, routes in zip(batch["doc_order"], batch["text"], batch["text_hash"], batch["routes"]):
            words = text.encode().split()
            anchors = window_anchors(words, window)[1]
            by_shard: dict[int, list[int]] = {}
            for route in routes:
                by_shard.setdefault(route["shard"], []).append(route["anchor"])
            for shard, own in by_shard.items():
                at = np.flatnonzero(np.isin(anchors, own))
                for run in np.split(at, np.flatnonzero(np.diff(at) > window) + 1) if len(at) else ():
                    start, stop = int(run[0]), int(run[-1]) + window
                    yield shard, order, digest, start, b" ".join(words[start:stop]).decode()

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield from _frames(segments(batch), ["shard", "doc_order", "text_hash", "start", "text"])

    return routed.mapInPandas(found, "shard long, doc_order long, text_hash long, start long, text string")


def _matched(rows: DataFrame, window: int) -> DataFrame:
    """Stream rows sorted by shard, each shard's passages before the parts of documents, past the shard's automaton."""

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, automaton = None, SuffixAutomaton()
        for batch in batches:
            out = []
            columns = [batch[c] for c in ("shard", "copy", "streamed", "doc_order", "text_hash", "start", "text")]
            for key, copy, streamed, order, digest, start, text in zip(*columns):
                if (key, copy) != shard:
                    shard, automaton = (key, copy), SuffixAutomaton()
                words = text.encode().split()
                if not streamed:
                    automaton.add(words, order)
                elif spans := automaton.spans(words, order, window):
                    out.append((order, digest, [{"start": start + a, "stop": start + b} for a, b in spans]))
            yield pd.DataFrame(out, columns=["doc_order", "text_hash", "spans"])

    return rows.mapInPandas(found, "doc_order long, text_hash long, spans array<struct<start:long,stop:long>>")


def _ordered(docs: DataFrame) -> DataFrame:
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc_order")
    return docs.select(order, F.xxhash64(whole("text")).alias("text_hash"), whole("text").alias("text"))


def _marked(docs: DataFrame, window: int) -> tuple[DataFrame, DataFrame]:
    """All texts, marked as suspects if they share an anchor with another document, and the shared anchors."""
    texts = _ordered(docs)
    anchors = written(_anchors(texts, window), "anchors")
    shared = anchors.groupBy("anchor").agg(F.min("doc_order").alias("a"), F.max("doc_order").alias("b")).filter("a < b").select("anchor")
    anchors = written(anchors.join(shared, "anchor"), "shared-anchors")
    marked = texts.join(anchors.groupBy("doc_order").agg(F.collect_list("anchor").alias("anchors")), "doc_order", "left")
    return written(marked.withColumn("suspect", F.col("anchors").isNotNull()), "texts", "suspect"), anchors


def repeated_spans(marked: DataFrame, anchors: DataFrame, window: int = 50, shard_words: int = 100_000, shard_documents: int = 5_000) -> DataFrame:
    """Find the words covered by ``window`` consecutive words that a document with a smaller id also has.

    Takes what ``_marked`` returns. Returns ``(doc_order, text_hash, spans)``,
    the spans as word positions; a document can have several rows and has none
    if nothing of it is repeated.

    1. Windows are grouped by their anchors. Documents that share no anchor with
       another one are done.
    2. Among the windows left, those that several documents have mark the first
       copies of repeated passages. These are the reference.
    3. Every document goes to the shards that hold passages of its own, with the
       parts around their anchors, and only an automaton's match on the words
       themselves removes anything. A shard that many documents need is copied,
       so that no task streams more than about ``shard_documents`` of them or
       builds an automaton of much more than ``shard_words`` words.
    """
    suspects = marked.filter("suspect")
    holders = _candidate_windows(suspects, window).groupBy("window").agg(F.min("doc_order").alias("doc_order"), F.max("doc_order").alias("last"))
    owned = holders.filter("doc_order < last").groupBy("doc_order").agg(F.collect_list("window").alias("windows"))
    reference = written(_passages(suspects.select("doc_order", "text").join(owned, "doc_order"), window, shard_words), "passages")

    total = reference.agg(F.sum("n_words")).first()[0] or 0
    part = F.floor(F.col("start") / shard_words)  # what one document first had mostly stays together, as its copies need all of it
    sharded = reference.withColumn("shard", F.pmod(F.xxhash64("doc_order", part), F.lit(total // shard_words + 1)))
    routes = _routes(suspects, anchors, sharded, window)
    loads = routes.groupBy("shard").agg(F.ceil(F.approx_count_distinct("doc_order") / shard_documents).alias("copies"))
    copies = written(loads, "shard-copies")
    routed = suspects.select("doc_order", "text_hash", "text").join(
        routes.groupBy("doc_order").agg(F.collect_list(F.struct("anchor", "shard")).alias("routes")), "doc_order"
    )
    every_copy = F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)).alias("copy")
    passages = sharded.join(copies, "shard").select("*", every_copy).withColumns({"streamed": F.lit(False), "text_hash": F.lit(0).cast("long")})
    streamed = _segments(routed, window).join(copies, "shard").withColumns(
        {"streamed": F.lit(True), "copy": F.pmod(F.xxhash64("doc_order"), F.col("copies"))}
    )
    columns = ["shard", "copy", "streamed", "doc_order", "text_hash", "start", "text"]
    rows = passages.select(*columns).union(streamed.select(*columns))
    rows = rows.repartition("shard", "copy").sortWithinPartitions("shard", "copy", "streamed", "doc_order", "start")
    return _matched(rows, window)


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every word that lies in ``window`` words in a row which a document with a smaller id also has.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words end
    at ASCII white space and are compared as they are; windows are judged on the
    texts as given, not on what is left of them. One row comes back per input
    row: ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``, the remaining
    words joined by one space. Null and empty texts have no words. A row without
    ``doc_id`` counts as the last document, and rows with the same id do not
    remove each other's passages.
    """
    marked, anchors = _marked(docs, window)
    spans = repeated_spans(marked, anchors, window).groupBy("doc_order", "text_hash").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    spans = written(spans, "repeated-spans")

    def kept(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(batch["doc_id"], batch["text"], batch["spans"]):
                words = left = text.encode().split()
                if spans is not None:
                    stays = np.ones(len(words), bool)
                    for span in spans:
                        stays[span["start"] : span["stop"]] = False
                    left = [w for w, s in zip(words, stays.tolist()) if s]
                rows.append((doc_id, len(words), len(words) - len(left), b" ".join(left).decode()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "kept_text"])

    columns = ["doc_order", "text", "spans"]
    rows = marked.filter("suspect").join(spans, ["doc_order", "text_hash"], "left").select(*columns)
    rows = rows.union(marked.filter("not suspect").select("doc_order", "text", F.lit(None).cast(spans.schema["spans"].dataType)))
    return (
        rows.select(F.when(F.col("doc_order") < LAST, F.col("doc_order")).cast("string").alias("doc_id"), "text", "spans")
        .mapInPandas(kept, "doc_id string, n_words long, n_removed long, kept_text string")
        .withColumn("doc_id", F.col("doc_id").cast("long"))
    )
