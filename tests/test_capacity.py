"""Stream settings from past traffic, against simulations and SQL."""

from collections import Counter, defaultdict

import pytest

from msgstream.plans.capacity import WATERMARK_DELAY_PLAN_SQL, consumer_capacity_plan, consumer_capacity_plan_of, watermark_delay_plan
from msgstream.tables import Tables
from tests.compare import assert_same, duck
from tests.conftest import data_folder

STEP = 7_000_000


def simulated(rows, cap):
    """Per topic: messages, peak backlog, longest wait and last trigger, one message at a time."""
    topics = defaultdict(list)
    for topic, us in rows:
        topics[topic].append(us)
    out = {}
    for topic, times in topics.items():
        times.sort()
        due, taken = [-(-us // STEP) for us in times], []
        for i, k in enumerate(due):
            taken.append(max(k, taken[i - cap] + 1) if i >= cap else k)
        came, went, waiting, peak = Counter(due), Counter(taken), 0, 0
        for k in sorted(came | went):
            waiting += came[k] - went[k]
            peak = max(peak, waiting)
        wait = max(k * STEP - us for k, us in zip(taken, times))
        out[topic, cap] = (len(times), peak, wait / 1e6, taken[-1] * STEP)
    return out


def planned(plan):
    rows = plan.selectExpr("*", "unix_micros(drained_ts) as drained_us").collect()
    return {(r.topic_id, r.cap): (r.messages, r.peak_backlog, r.longest_wait_s, r.drained_us) for r in rows}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_capacity_equals_a_simulation_of_every_message(spark, scale):
    folder = data_folder(scale)
    rows = [tuple(r) for r in Tables(spark, folder).published.selectExpr("topic_id", "unix_micros(publish_ts)").collect()]
    assert planned(consumer_capacity_plan(spark, folder)) == simulated(rows, 1) | simulated(rows, 7) | simulated(rows, 1000)


def test_capacity_with_bursts_ties_and_times_at_a_trigger(spark):
    seconds = [0, 0, 0, 7, 7, 7.000001, 13.9, 14, 14, 14, 700, 700.5, -3, -7]
    rows = [(t, int(s * 1_000_000)) for t in (1, 2) for s in seconds[t - 1 :]]
    published = spark.createDataFrame(rows, "topic_id bigint, us bigint").selectExpr("topic_id", "timestamp_micros(us) as publish_ts")
    assert planned(consumer_capacity_plan_of(published, caps=(1, 2, 3))) == simulated(rows, 1) | simulated(rows, 2) | simulated(rows, 3)
    assert consumer_capacity_plan_of(published.limit(0)).collect() == []


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_watermark_delays_match_sql(spark, scale):
    folder = data_folder(scale)
    assert_same(watermark_delay_plan(spark, folder), duck(folder), WATERMARK_DELAY_PLAN_SQL)
