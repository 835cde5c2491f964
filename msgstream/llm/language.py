"""Language identification by rank-order n-gram profiles.

A profile is the list of a text's most frequent n-grams, most frequent first. A
document is compared with each language's profile by the out-of-place distance:
the sum over its n-grams of how far their ranks in the two lists are apart.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from msgstream.llm.common import whole

UNDETERMINED = "und"
_NOT_LETTERS = re.compile(r"[\W\d_]+")
#: Fractions, superscripts, Roman numerals and the like, which Python takes for word characters.
_OTHER_NUMBERS = re.compile("[" + "".join(c for c in map(chr, range(0x10000)) if c.isnumeric() and not c.isalpha() and not c.isdecimal()) + "]")
_SPACE = ord(" ")
#: Hashes are sampled in steps of one part in this many, far finer than one row of any corpus.
_HASH_RANGE = 2**50


def ngrams(text: str) -> np.ndarray:
    """Codes of all n-grams of one to three characters, 21 bits a character, repeats included.

    Letters are lower-cased, and everything between words becomes one space.
    N-grams with a space stand for the starts and ends of words; those that
    reach into two words are left out.
    """
    if not text.isascii():
        text = _OTHER_NUMBERS.sub(" ", text)
    words = _NOT_LETTERS.sub(" ", text.lower()).strip()
    if not words:
        return np.empty(0, np.int64)
    c = np.frombuffer(f" {words} ".encode("utf-32-le"), np.int32).astype(np.int64)
    letter = c != _SPACE
    pairs = (c[:-1] << 21) | c[1:]
    triples = (pairs[:-1] << 21) | c[2:]
    return np.concatenate((c[letter], pairs, triples[letter[1:-1]]))


def ranked(codes: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent codes, most frequent first, ties in order of the code."""
    found, counts = np.unique(codes, return_counts=True)
    return found[np.argsort(-counts, kind="stable")[:size]]


@dataclass(frozen=True)
class Profiles:
    """The ranked n-grams of every language, as one table: ``ranks[language, n-gram]``, ``size`` where it has none."""

    languages: list[str]
    codes: np.ndarray
    ranks: np.ndarray
    size: int

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language with the smallest distance, and 1 minus that distance over the largest possible one.

        Texts without letters get ``und`` and 0. At equal distances the
        language that is first in alphabetical order wins.
        """
        own = ranked(ngrams(text or ""), self.size)
        if not len(own) or not self.languages:
            return UNDETERMINED, 0.0
        at = np.minimum(np.searchsorted(self.codes, own), len(self.codes) - 1)
        theirs = np.where(self.codes[at] == own, self.ranks[:, at], self.size)
        apart = np.where(theirs < self.size, np.abs(theirs - np.arange(len(own))), self.size).sum(axis=1)
        best = int(np.argmin(apart))
        return self.languages[best], float(1 - apart[best] / (self.size * len(own)))


def learn_profiles(labelled: DataFrame, size: int = 400, sample_rows: int = 20_000, least_rows: int = 1_000) -> Profiles:
    """Learn a profile per language from ``(text, lang)``.

    About ``sample_rows`` distinct texts are used, chosen by their hash, so a text
    with very many copies weighs as much as any other. Of a language that would
    have fewer than ``least_rows`` among them, so many are used, or all it has:
    every labelled language gets a profile. Rows without text or language are
    left out. The counts are summed by Spark; only the ``size`` first n-grams of
    each language reach the driver.
    """
    labelled = labelled.select("text", "lang").filter("text is not null and lang is not null")
    distinct = F.least(F.count("*"), F.approx_count_distinct(F.xxhash64("text")))
    texts = {row["lang"]: max(1, row["n"]) for row in labelled.groupBy("lang").agg(distinct.alias("n")).collect()}
    share = sample_rows / max(1, sum(texts.values()))
    below = [(lang, math.ceil(min(1.0, max(share, least_rows / n)) * _HASH_RANGE)) for lang, n in texts.items()]
    shares = labelled.sparkSession.createDataFrame(below, "lang string, below long")
    chosen = labelled.join(F.broadcast(shares), "lang").filter(F.pmod(F.xxhash64("text"), F.lit(_HASH_RANGE)) < F.col("below"))
    sample = chosen.select("text", "lang").distinct()

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                for start in range(0, len(texts), 500):
                    codes, counts = np.unique(np.concatenate([ngrams(t) for t in texts.iloc[start : start + 500]]), return_counts=True)
                    yield pd.DataFrame({"lang": lang, "code": codes, "n": counts})

    sums = sample.mapInPandas(counted, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "code")
    top = sums.withColumn("rank", F.row_number().over(order) - 1).filter(F.col("rank") < size).toPandas()
    languages, codes = sorted(set(top["lang"])), np.unique(top["code"].to_numpy(np.int64))
    ranks = np.full((len(languages), len(codes)), size, np.int64)
    ranks[[languages.index(x) for x in top["lang"]], np.searchsorted(codes, top["code"])] = top["rank"]
    return Profiles(languages, codes, ranks, size)


def identify(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """``(doc_id, lang_pred, score)`` of every row, judged by its whole ``text`` and by nothing else."""

    def predicted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [profiles.predict(t) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": [x[0] for x in found], "score": [x[1] for x in found]})

    return docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInPandas(
        predicted, "doc_id string, lang_pred string, score double"
    ).withColumn("doc_id", F.col("doc_id").cast("long"))


def drop_undetermined(docs: DataFrame, profiles: Profiles, min_score: float, least_ngrams: int = 40) -> DataFrame:
    """``docs`` with all its columns, without texts that have no letters or resemble no learned language.

    Texts of fewer than ``least_ngrams`` different n-grams are too short to tell
    and stay if they have letters. So do all such texts if no language was learned.
    """
    names = [F.col(f"`{c}`") for c in docs.columns]

    def keeps(text: str) -> bool:
        if profiles.languages and profiles.predict(text)[1] >= max(min_score, 1e-9):
            return True
        found = len(ranked(ngrams(text), profiles.size))
        return 0 < found and (found < least_ngrams or not profiles.languages)

    @F.pandas_udf("boolean")
    def kept(texts: pd.Series) -> pd.Series:
        return pd.Series([keeps(t) for t in texts], dtype=bool)

    return docs.select(F.struct(*names).alias("document"), kept(whole("text")).alias("kept")).filter("kept").select("document.*")
