"""Order-dependent operators that stay parallel when one key dominates.

A plain ``Window.partitionBy(key).orderBy(ts)`` puts every row of a key into
one task. A consumer or subscription can own a third of a log, so the rows are
first split into time buckets: the window runs per ``(key, bucket)`` and a
small per-bucket summary (one row per key and bucket) carries values across
bucket borders. Results are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 3600


def _bucket(ts: str, bucket_seconds: int):
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(bucket_seconds * 1_000_000)).cast("bigint")


def with_previous(
    df: DataFrame,
    keys: list[str],
    ts: str,
    tiebreak: str,
    carry: list[str],
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Attach ``prev_<c>`` for ``c`` in ``[ts, tiebreak] + carry``: the preceding row per key in ``(ts, tiebreak)`` order.

    The first row of each key gets nulls.
    """
    fields = [ts, tiebreak] + [c for c in carry if c not in (ts, tiebreak)]
    b = "_bucket"
    x = df.withColumn(b, _bucket(ts, bucket_seconds))
    inner = Window.partitionBy(*keys, b).orderBy(ts, tiebreak)
    row = F.struct(*[F.col(c).alias(c) for c in fields])
    x = x.withColumn("_prev", F.lag(row).over(inner))
    last = x.groupBy(*keys, b).agg(F.max_by(row, F.struct(ts, tiebreak)).alias("_last"))
    across = Window.partitionBy(*keys).orderBy(b)
    carried = last.select(*keys, b, F.lag("_last").over(across).alias("_carried"))
    x = x.join(carried, keys + [b], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_carried"))
    return x.select(
        *[c for c in df.columns],
        *[prev.getField(c).alias(f"prev_{c}") for c in fields],
    )


def sessionize(
    df: DataFrame,
    keys: list[str],
    ts: str,
    tiebreak: str,
    gap_seconds: int,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add ``session_start``: rows more than ``gap_seconds`` after the previous row of their key start a session.

    The start of the session a row belongs to is the latest session start at
    or before it, found per bucket with a running max and carried across
    buckets through the bucket summary.
    """
    b = "_bucket"
    x = with_previous(df, keys, ts, tiebreak, [], bucket_seconds)
    gap = F.unix_micros(F.col(ts)) - F.unix_micros(F.col(f"prev_{ts}"))
    starts = F.col(f"prev_{ts}").isNull() | (gap > F.lit(gap_seconds * 1_000_000))
    x = x.withColumn("_start", F.when(starts, F.col(ts))).withColumn(b, _bucket(ts, bucket_seconds))
    running = Window.partitionBy(*keys, b).orderBy(ts, tiebreak).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    x = x.withColumn("_open", F.max("_start").over(running))
    last = x.groupBy(*keys, b).agg(F.max("_start").alias("_last_start"))
    before = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select(*keys, b, F.max("_last_start").over(before).alias("_carried"))
    x = x.join(carried, keys + [b], "left")
    return x.select(*df.columns, F.coalesce("_open", "_carried").alias("session_start"))


def with_max_before(
    df: DataFrame,
    keys: list[str],
    ts: str,
    tiebreak: str,
    value: str,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add ``max_before``: the largest ``value`` among the earlier rows per key in ``(ts, tiebreak)`` order, null for the first."""
    b = "_bucket"
    x = df.withColumn(b, _bucket(ts, bucket_seconds))
    inner = Window.partitionBy(*keys, b).orderBy(ts, tiebreak).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    largest = x.groupBy(*keys, b).agg(F.max(value).alias("_largest"))
    carried = largest.select(*keys, b, F.max("_largest").over(before).alias("_carried"))
    x = x.withColumn("_max", F.max(value).over(inner)).join(carried, keys + [b], "left")
    return x.select(*df.columns, F.greatest("_max", "_carried").alias("max_before"))
