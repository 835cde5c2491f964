import datetime as dt

from msgstream.plans.acks import dead_letter_candidates_of


def test_messages_out_of_attempts_without_a_timely_ack(spark):
    t0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    subs = spark.createDataFrame(
        [(1, 10, 3), (2, 10, None)], "subscription_id bigint, ack_deadline_s int, max_delivery_attempts int"
    )
    pulls = spark.createDataFrame([(p, t0 + dt.timedelta(minutes=p)) for p in range(1, 8)], "pull_id bigint, pull_ts timestamp")
    rows = [
        ("a1", 1, 1, "m1", 1), ("a2", 2, 1, "m1", 2), ("a3", 3, 1, "m1", 3),
        ("b1", 1, 1, "m2", 1), ("b2", 2, 1, "m2", 2), ("b3", 3, 1, "m2", 3),
        ("c1", 4, 1, "m3", 1),
        ("d1", 5, 2, "m4", 7),
        ("a3", 3, 1, "m1", 3),
    ]
    deliveries = spark.createDataFrame(rows, "ack_id string, pull_id bigint, subscription_id bigint, message_id string, delivery_attempt int")
    acks = spark.createDataFrame(
        [("b3", t0 + dt.timedelta(minutes=3, seconds=5)), ("a3", t0 + dt.timedelta(minutes=4))],
        "ack_id string, ack_ts timestamp",
    )
    got = [(r.subscription_id, r.message_id, r.max_attempt) for r in dead_letter_candidates_of(deliveries, acks, pulls, subs).collect()]
    assert got == [(1, "m1", 3)]
