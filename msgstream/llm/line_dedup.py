"""Line deduplication against levelled, sorted runs of line hashes."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from msgstream.llm.common import ASCII_WHITE_SPACE, ascii_lower, whole, written
from msgstream.session import work_dir

HASH = ["hash_1", "hash_2"]


class LineRuns:
    """The lines seen so far, as runs of 128-bit hashes on several levels.

    A run is a Parquet table that is bucketed and sorted by hash, so a join with
    it reads it in place, without a shuffle or a sort of the run. Every batch
    adds one run of the hashes that no earlier run holds. When a level has
    ``fanout`` runs, they are merged into one run of the next level; a hash is
    thus rewritten once per level, and a batch meets few runs however many
    batches came before.
    """

    def __init__(self, spark: SparkSession, buckets: int | None = None, fanout: int = 3):
        self.spark = spark
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.fanout = fanout
        self.levels: list[list[str]] = []
        self.made: list[str] = []

    def _write(self, hashes: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        hashes.repartition(self.buckets, *HASH).write.format("parquet").option("path", work_dir(self.spark, name)).bucketBy(
            self.buckets, *HASH
        ).sortBy(*HASH).saveAsTable(name)
        self.made.append(name)
        return name

    def add(self, lines: DataFrame) -> DataFrame:
        """Add a batch of ``(doc_order, hash_1, hash_2)`` and return its first holders, in the same columns.

        A line's first holder is the smallest ``doc_order`` of the batch that has
        it. Lines that an earlier batch had are not in the result.
        """
        new = lines.groupBy(*HASH).agg(F.min("doc_order").alias("doc_order"))
        for run in [name for level in self.levels for name in level]:
            new = new.join(self.spark.table(run).select(*HASH), HASH, "left_anti")
        added = self._write(new)
        first = self.spark.table(added)
        self._place(added, 0)
        return first

    def forget(self) -> None:
        """Take the runs written by this object out of the session's catalog."""
        for name in self.made:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _place(self, run: str, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) >= self.fanout:
            runs, self.levels[level] = self.levels[level], []
            merged = self.spark.table(runs[0])
            for name in runs[1:]:
                merged = merged.union(self.spark.table(name))
            self._place(self._write(merged), level + 1)


def _order(doc_id: Column) -> Column:
    """Documents in order of id, rows without id last."""
    return F.coalesce(doc_id.cast("long"), F.lit(2**63 - 1))


def batches_by_id(docs: DataFrame, count: int) -> list[int]:
    """Upper bounds that cut the documents into about ``count`` batches of equal size, in order of id."""
    shares = F.array(*[F.lit(i / count) for i in range(count)])
    cuts = docs.agg(F.percentile_approx(_order(F.col("doc_id")), shares, 1000)).first()[0] or []
    return sorted({2**63 - 1, *cuts[1:]})


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10, batches: int = 4, fanout: int = 3) -> DataFrame:
    """Remove every line that a document with a smaller id already has.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Texts are
    split at line feeds; null and empty texts are one empty line. Lines whose
    key has fewer than ``min_chars`` characters always stay, and so do repeats
    inside the first document that holds a line. The key is the line without
    ASCII white space at both ends, with A-Z lower-cased. The result
    has one row per input row: ``doc_id``, ``n_lines`` (before), ``n_dropped``
    and ``kept_text``, the remaining lines joined by line feeds. A row without
    ``doc_id`` counts as the last document; rows with the same id are one
    document when it comes to which lines it was first to hold.
    """
    text = whole("text")
    keys = F.transform(F.split(ascii_lower(text), "\n", -1), lambda line: F.btrim(line, F.lit(ASCII_WHITE_SPACE)))
    entries = F.filter(
        F.transform(keys, lambda key, at: F.struct(at.alias("at"), F.when(F.char_length(key) >= min_chars, key).alias("key"))),
        lambda entry: entry["key"].isNotNull(),
    )
    bounds = batches_by_id(docs, batches)
    rows = docs.select(_order(F.col("doc_id")).alias("doc_order"), F.xxhash64(text).alias("text_hash"), F.explode(entries).alias("line"))
    batch = F.lit(0)
    for bound in bounds[:-1]:
        batch = batch + (F.col("doc_order") > bound).cast("int")
    lines = written(
        rows.select(
            "doc_order",
            "text_hash",
            F.col("line.at").alias("at"),
            F.xxhash64("line.key").alias("hash_1"),
            F.xxhash64(F.lit("second"), "line.key").alias("hash_2"),
            batch.alias("batch"),
        ),
        "lines",
    )
    runs = LineRuns(docs.sparkSession, fanout=fanout)
    repeated = None
    for number in range(len(bounds)):
        current = lines.filter(F.col("batch") == number)
        first = runs.add(current.select("doc_order", *HASH))
        later = current.join(first, [*HASH, "doc_order"], "left_anti")
        repeated = later if repeated is None else repeated.union(later)
    dropped = written(repeated.groupBy("doc_order", "text_hash").agg(F.collect_set("at").alias("dropped")), "repeated-lines")
    runs.forget()
    split = F.split("text", "\n", -1)
    kept = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), F.coalesce("dropped", F.array().cast("array<int>")))
    return (
        docs.select("doc_id", text.alias("text"), _order(F.col("doc_id")).alias("doc_order"), F.xxhash64(text).alias("text_hash"))
        .join(dropped, ["doc_order", "text_hash"], "left")
        .select("doc_id", split.alias("lines"), kept.alias("kept"))
        .select(
            "doc_id",
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
            F.array_join(F.transform("kept", lambda at: F.get("lines", at)), "\n").alias("kept_text"),
        )
    )
