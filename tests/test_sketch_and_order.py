"""Operators built for skew: the sketch with tiny k, and bucketed ordering against plain windows."""

import collections
import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from msgstream.operators.ordered import sessionize, with_previous
from msgstream.operators.sketches import misra_gries


def test_misra_gries_bound_holds_with_a_small_sketch(spark):
    rnd = random.Random(7)
    items = [rnd.choice("aaaaabbbc") if rnd.random() < 0.5 else f"u{rnd.randrange(3000)}" for _ in range(6000)]
    rows = [(i % 3, s.encode(), s) for i, s in enumerate(items)]
    df = spark.createDataFrame(rows, "g int, item binary, label string").repartition(5)
    k = 9
    got = misra_gries(df, "g", "item", "label", k).collect()
    exact = collections.Counter((g, s) for g, _, s in rows)
    n = collections.Counter(g for g, _, _ in rows)
    for r in got:
        c = exact[(r.g, r.label)]
        assert c - n[r.g] / (k + 1) <= r.est <= c
        assert r.n == n[r.g]
    assert len({(r.g, r.label) for r in got}) <= 3 * k


def test_bucketed_previous_and_sessions_match_a_plain_window(spark):
    rnd = random.Random(3)
    t0 = dt.datetime(2026, 3, 2)
    rows = []
    for key in ("hot", "cold", "lone"):
        t = t0
        for i in range(400 if key == "hot" else (30 if key == "cold" else 1)):
            t += dt.timedelta(seconds=rnd.choice([1, 5, 60, 600, 1800, 1801, 7200, 0]))
            rows.append((key, i, t))
    df = spark.createDataFrame(rows, "k string, id int, ts timestamp")
    w = Window.partitionBy("k").orderBy("ts", "id")
    want = {(r.k, r.id): r.p for r in df.withColumn("p", F.lag("id").over(w)).collect()}
    got = {(r.k, r.id): r.prev_id for r in with_previous(df, ["k"], "ts", "id", [], bucket_seconds=900).collect()}
    assert got == want
    gap = F.unix_micros("ts") - F.unix_micros(F.lag("ts").over(w))
    plain = df.withColumn("start", F.when(gap.isNull() | (gap > 1800 * 10**6), F.col("ts")))
    plain = plain.withColumn("s", F.max("start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    want = {(r.k, r.id): r.s for r in plain.collect()}
    got = {(r.k, r.id): r.session_start for r in sessionize(df, ["k"], "ts", "id", 1800, bucket_seconds=900).collect()}
    assert got == want
