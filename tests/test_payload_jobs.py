"""Payload jobs against brute-force Python over the same rows."""

import collections
import hashlib
import math
import random

import pytest
from msgstream.plans import envelope
from msgstream.plans.latency import approx_ack_latency_quantiles, approx_delivery_lag_quantiles, approx_distinct_messages_daily
from tests.compare import duck
from tests.conftest import data_folder

SCALES = ["sf0.001", "odd"]


def published_rows(spark, folder):
    return spark.read.parquet(f"{folder}/published.parquet").collect()


def is_valid(b: bytes) -> bool:
    try:
        b.decode("utf-8")
        return True
    except UnicodeDecodeError:
        return False


@pytest.mark.parametrize("scale", SCALES)
def test_dedup_redeliveries_keeps_first_delivery(spark, scale):
    folder = data_folder(scale)
    con = duck(folder)
    want = {
        (s, m): (d, pt, n, f)
        for s, m, d, pt, n, f in con.execute("""
        WITH d AS (SELECT DISTINCT ON (ack_id) * FROM deliveries),
             j AS (SELECT d.*, p.pull_ts FROM d LEFT JOIN pulls p USING (pull_id)),
             r AS (SELECT *, row_number() OVER (PARTITION BY subscription_id, message_id
                          ORDER BY pull_ts IS NULL, pull_ts, pull_id, pull_pos) AS rn FROM j)
        SELECT subscription_id, message_id, any_value(payload) FILTER (rn = 1), max(publish_time.seconds), count(*), min(pull_ts)
        FROM r GROUP BY 1, 2""").fetchall()
    }
    got = envelope.dedup_redeliveries(spark, folder).collect()
    assert len(got) == len(want)
    for g in got:
        payload, seconds, n, first = want[(g.subscription_id, g.messageId)]
        assert g.data == bytes(payload).decode("utf-8", "replace")
        assert (g.publishTime, g.deliveries) == (seconds, n)
        assert (g.first_pull_ts is None) == (first is None)
    assert sum(g.deliveries for g in got) == con.execute("SELECT count(DISTINCT ack_id) FROM deliveries").fetchall()[0][0]


def _rank_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    lo, hi = max(1, math.floor(target - 0.01 * n)), min(n, math.ceil(target + 0.01 * n))
    return any(values[i - 1] == got for i in range(lo, hi + 1))


@pytest.mark.parametrize("scale", SCALES)
def test_approximate_jobs_stay_within_their_bounds(spark, scale):
    folder = data_folder(scale)
    con = duck(folder)
    lat = collections.defaultdict(list)
    for s, v in con.execute("""
        WITH d AS (SELECT DISTINCT ack_id, subscription_id, pull_id FROM deliveries),
             f AS (SELECT ack_id, min(ack_ts) AS t FROM acks GROUP BY 1)
        SELECT d.subscription_id, (epoch_us(f.t) - epoch_us(p.pull_ts)) / 1e6
        FROM d JOIN f USING (ack_id) JOIN pulls p USING (pull_id)""").fetchall():
        lat[s].append(v)
    for r in approx_ack_latency_quantiles(spark, folder).collect():
        vals = lat[r.subscription_id]
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert _rank_ok(vals, q, v)
    assert len(lat) == approx_ack_latency_quantiles(spark, folder).count()
    lags = collections.defaultdict(list)
    from msgstream.plans.latency import DELIVERY_LAG_SQL
    for s, v in con.execute(DELIVERY_LAG_SQL + " SELECT subscription_id, lag FROM l").fetchall():
        lags[s].append(v)
    got = approx_delivery_lag_quantiles(spark, folder).collect()
    assert len(got) == len(lags)
    for r in got:
        assert r.n == len(lags[r.subscription_id])
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok([round(x, 6) for x in lags[r.subscription_id]], q, round(v, 6))
    exact = {(s, d): n for s, d, n in con.execute("""
        SELECT d.subscription_id, CAST(p.pull_ts AT TIME ZONE 'UTC' AS DATE), count(DISTINCT d.message_id)
        FROM deliveries d JOIN pulls p USING (pull_id) GROUP BY 1, 2""").fetchall()}
    est = {(r.subscription_id, r.day): r.est_messages for r in approx_distinct_messages_daily(spark, folder).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
