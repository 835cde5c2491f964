"""Running totals per key in a given order, also where one key holds much of the table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from msgstream.llm.common import written


def in_order(rows: DataFrame, *order: Column | str) -> DataFrame:
    """``rows`` sorted over all partitions, with ``row_at``, a number that grows in that order; written to shared storage."""
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return written(sorted_rows.withColumn("row_at", F.monotonically_increasing_id()), "ordered")


def with_running(rows: DataFrame, key: str, sums: dict[str, Column] | None = None, xors: dict[str, Column] | None = None, size: str | None = None) -> DataFrame:
    """Add running totals over the rows of the same ``key``, up to and including each row, in the order of ``row_at``.

    ``sums`` and ``xors`` name the totals and say what is added up, or combined
    bit by bit. ``size`` names a column for the number of rows that the key has
    in all. ``row_at`` is what ``monotonically_increasing_id`` gave when the
    rows were written: its upper bits are the partition. Totals run within each
    partition, and one row per key and partition carries them on to the next, so
    that a frequent key is no larger a task than a partition. ``key`` must not
    be null; a struct of nullable columns never is.
    """
    named = [(n, c, F.sum, lambda a, b: a + b) for n, c in (sums or {}).items()]
    named += [(n, c, F.bit_xor, lambda a, b: a.bitwiseXOR(b)) for n, c in (xors or {}).items()]
    rows = rows.withColumn("part", F.shiftright("row_at", 33))
    here = Window.partitionBy(key, "part").orderBy("row_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(key, "part").agg(*[total(c).alias(n) for n, c, total, _ in named], F.count("*").alias("rows_of_part"))
    in_all = [F.sum("rows_of_part").over(Window.partitionBy(key)).alias(size)] if size else []
    carried = parts.select(key, "part", *in_all, *[F.coalesce(total(n).over(earlier), F.lit(0)).alias(f"earlier_{n}") for n, _, total, _ in named])
    joined = rows.withColumns({n: total(c).over(here) for n, c, total, _ in named}).join(carried, [key, "part"])
    joined = joined.withColumns({n: add(F.col(n), F.col(f"earlier_{n}")) for n, _, _, add in named})
    return joined.drop("part", *[f"earlier_{n}" for n, *_ in named])
