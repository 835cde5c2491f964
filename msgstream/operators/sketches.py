"""Bounded-memory heavy hitters (Misra-Gries) as a distributed, mergeable sketch.

Each task keeps at most ``k`` counters per group while it streams its Arrow
batches (exact counts of a batch are folded in, then the summary is reduced
back to ``k`` counters). Summaries are shuffled by group - at most ``k`` rows
per task and group, whatever the data size - and merged by summing counters
and subtracting the ``(k+1)``-th largest. Merged summaries keep the classic
guarantee: every estimate is at most the true count and at least the true
count minus ``N / (k + 1)``, where ``N`` is the group's row count.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType


def _reduce(counts: pd.Series, k: int) -> pd.Series:
    """Misra-Gries reduction per group of a ``(group, item) -> count`` series: subtract the (k+1)-th largest, keep positives."""
    sizes = counts.groupby(level=0, sort=False).size()
    big = sizes[sizes > k].index
    if len(big) == 0:
        return counts
    ranked = counts.groupby(level=0, sort=False).rank(method="first", ascending=False)
    cut = counts.where(ranked == k + 1).groupby(level=0, sort=False).max().reindex(sizes.index).fillna(0)
    reduced = counts - cut.reindex(counts.index.get_level_values(0)).to_numpy()
    return reduced[reduced > 0]


def misra_gries(df: DataFrame, group: str, item: str, label: str, k: int) -> DataFrame:
    """Merged Misra-Gries counters ``group, item, label, est`` plus the exact row count per group as ``n``.

    ``item`` is the identity being counted (compared exactly); ``label`` is a
    value determined by the item that is carried along for reporting.
    """
    gtype = df.schema[group].dataType
    schema = StructType([
        StructField(group, gtype), StructField("item", BinaryType()), StructField("label", StringType()),
        StructField("est", LongType()), StructField("rows", LongType()),
    ])

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = labels = rows = None
        for pdf in batches:
            if pdf.empty:
                continue
            per_group = pdf.groupby(group, sort=False).size()
            batch = pdf.groupby([group, item], sort=False).agg(n=("label", "size"), label=("label", "first"))
            if counts is None:
                rows, counts, labels = per_group, batch["n"], batch["label"]
            else:
                rows = rows.add(per_group, fill_value=0)
                counts = counts.add(batch["n"], fill_value=0)
                labels = labels.combine_first(batch["label"])
            if len(counts) > 4 * k * max(1, len(rows)):
                counts = _reduce(counts, k)
                labels = labels.reindex(counts.index)
        if counts is None:
            return
        counts = _reduce(counts, k)
        labels = labels.reindex(counts.index)
        keys = counts.index
        out = pd.DataFrame({
            group: keys.get_level_values(0) if len(keys) else [],
            "item": keys.get_level_values(1) if len(keys) else [],
            "label": labels.to_numpy(),
            "est": counts.to_numpy(dtype="int64"),
            "rows": None,
        })
        totals = pd.DataFrame({group: rows.index, "item": None, "label": None, "est": None, "rows": rows.to_numpy(dtype="int64")})
        yield pd.concat([out, totals], ignore_index=True)

    summaries = df.select(F.col(group), F.col(item).alias(item), F.col(label).alias("label")).mapInPandas(summarize, schema)
    merged = summaries.groupBy(group, "item").agg(
        F.sum("est").alias("est"), F.first("label", ignorenulls=True).alias("label"), F.sum("rows").alias("n")
    )
    # The row without an item holds the group's row count. It ranks first, before the k + 1 largest counters.
    order = Window.partitionBy(group).orderBy(F.col("item").isNotNull(), F.desc("est"), "item")
    top = merged.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= k + 2)
    whole = Window.partitionBy(group)
    cut = F.coalesce(F.max(F.when(F.col("_r") == k + 2, F.col("est"))).over(whole), F.lit(0))
    pruned = top.select(group, "item", "label", (F.col("est") - cut).alias("est"), F.max("n").over(whole).alias("n"))
    return pruned.where(F.col("item").isNotNull() & (F.col("est") > 0))
