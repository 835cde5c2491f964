import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from msgstream.functions.envelope import (
    decode_utf8,
    encode_utf8,
    is_well_formed_utf8,
    publish_seconds,
    replaced_sequences,
)

FFFD = "�"

# Deliberately malformed UTF-8, made up for the test.
DECODE_CASES = [
    (b"a\xffb", "a" + FFFD + "b"),
    (b"\xe2\x82", FFFD),
    (b"\xf0\x9f\x98", FFFD),
    (b"\xc0\xaf", FFFD * 2),
    (b"\xed\xa0\x80", FFFD * 3),
    (b"\xf4\x90\x80\x80", FFFD * 4),
    (b"\xf0\x9f\x98\x80", "\U0001F600"),
    (b"", ""),
    (b" \xc2\xa0x\xe2\x80\x8b ", "  x​ "),
]


def test_lenient_decode_follows_maximal_subparts(spark):
    df = spark.createDataFrame([(b,) for b, _ in DECODE_CASES], "p binary")
    got = [r.d for r in df.select(decode_utf8("p").alias("d")).collect()]
    assert got == [want for _, want in DECODE_CASES]


def test_replaced_counts_only_inserted_characters(spark):
    # Malformed bytes made up for the test; a valid U+FFFD already in the bytes is not a replacement.
    rows = [(b"x\xef\xbf\xbdy\xff", 1), (b"\xe2\x82\xef\xbf\xbd", 1), (b"\xc0\xaf", 2), (b"ok", 0), (b"\xef\xbf\xbd", 0)]
    df = spark.createDataFrame(rows, "p binary, want bigint")
    out = df.select(replaced_sequences("p").alias("n"), "want", is_well_formed_utf8("p").alias("ok")).collect()
    assert [r.n for r in out] == [r.want for r in out]
    assert [r.ok for r in out] == [False, False, False, True, True]


def test_publish_seconds_round_down_in_any_zone(spark):
    rows = [(dt.datetime(2024, 1, 1, 0, 0, 7, 999999),), (dt.datetime(1969, 12, 31, 23, 59, 59, 500000),)]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        df = spark.createDataFrame(rows, "ts timestamp")
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = [r.s for r in df.select(publish_seconds("ts").alias("s")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [1704067207, -1]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.binary(max_size=12), min_size=1, max_size=20))
def test_decode_agrees_with_python_and_encode_round_trips(spark, payloads):
    df = spark.createDataFrame([(p,) for p in payloads], "p binary")
    out = df.select("p", decode_utf8("p").alias("d"), encode_utf8(decode_utf8("p")).alias("e"), is_well_formed_utf8("p").alias("ok")).collect()
    for r in out:
        assert r.d == bytes(r.p).decode("utf-8", "replace")
        valid = True
        try:
            bytes(r.p).decode("utf-8")
        except UnicodeDecodeError:
            valid = False
        assert r.ok == valid
        assert (bytes(r.e) == bytes(r.p)) == valid


def test_utc_buckets_ignore_the_session_zone(spark):
    from msgstream.functions.envelope import utc_date, utc_hour, wall_clock_as_utc

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        df = spark.createDataFrame([(dt.datetime(2026, 3, 2, 23, 59, 59, 999999),)], "ts timestamp").cache()
        df.count()
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        r = df.select(utc_date("ts").alias("d"), F.unix_micros(utc_hour("ts")).alias("h")).first()
        assert r.d == dt.date(2026, 3, 2)
        assert r.h == int(dt.datetime(2026, 3, 2, 23, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
        ntz = spark.sql("SELECT TIMESTAMP_NTZ '2024-01-01 00:00:07.5' AS w").select(F.unix_micros(wall_clock_as_utc("w")).alias("u"))
        assert ntz.first().u == 1704067207500000
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.text(max_size=20), min_size=1, max_size=20))
def test_encoding_then_decoding_gives_the_text_back(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    out = df.select("t", decode_utf8(encode_utf8("t")).alias("back"), F.octet_length(encode_utf8("t")).alias("n")).collect()
    assert all(r.back == r.t and r.n == len(r.t.encode("utf-8")) for r in out)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.none(), st.binary(max_size=10), st.text(max_size=6).map(str.encode)), max_size=30))
def test_reader_decoding_matches_python(payloads):
    import pyarrow as pa

    from msgstream.sources.reader import _decode

    out = _decode(pa.array(payloads, pa.binary()))
    assert out.to_pylist() == [None if p is None else p.decode("utf-8", "replace") for p in payloads]
    out.validate(full=True)
