import pytest

from msgstream.plans.options import validate_source_options_of
from msgstream.sources.options import CURRENT_FORMAT, LEGACY_FORMAT, OptionError, SourceOptions, parse_positive_int
from msgstream.tables import read_table
from tests.conftest import data_folder

BASE = [("projectId", "p"), ("subscriptionId", "s"), ("jsonKey", "/k.json")]


def test_integer_options():
    for text, want in [("1", 1), ("+25", 25), ("007", 7), ("2147483647", 2147483647)]:
        assert parse_positive_int(text) == want
    for text in ["abc", "", "0", "-4", " 50", "1e3", "2147483648", "12.5", "+"]:
        assert parse_positive_int(text) is None


def test_checks_in_order_and_last_value_wins():
    o = SourceOptions.parse(BASE + [("MAXMESSAGES", "5"), ("maxMessages", "7"), ("numpartitions", "2")])
    assert (o.max_messages, o.num_partitions) == (7, 2)
    with pytest.raises(OptionError) as e:
        SourceOptions.parse([("subscriptionId", "s")])
    assert e.value.cause == "projectId" and "projectId" in str(e.value)
    with pytest.raises(OptionError) as e:
        SourceOptions.parse(BASE + [("maxMessages", "0"), ("numPartitions", "x")])
    assert e.value.cause == "maxMessages"
    with pytest.raises(OptionError) as e:
        SourceOptions.parse(BASE, user_schema="a INT")
    assert e.value.cause == "user_schema"
    legacy = SourceOptions.parse(BASE + [("numPartitions", "bad")], LEGACY_FORMAT)
    assert legacy.num_partitions is None and legacy.max_messages == 1000


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_table_validation_agrees_with_the_source(spark, scale):
    src = read_table(spark, data_folder(scale), "source_options")
    got = {r.config_id: r for r in validate_source_options_of(src).collect()}
    for row in src.collect():
        pairs = [(o["key"], o["value"]) for o in row.options]
        try:
            o = SourceOptions.parse(pairs, row.source_format, row.user_schema)
            want = (True, None, o.project_id, o.subscription_id, o.max_messages, o.num_partitions)
        except OptionError as e:
            want = (False, e.cause, None, None, None, None)
        g = got[row.config_id]
        assert (g.valid, g.error, g.projectId, g.subscriptionId, g.maxMessages, g.numPartitions) == want, row.config_id
    assert CURRENT_FORMAT == "msgstream"


KEYS = ["projectId", "PROJECTID", "projectid", "subscriptionId", "SubscriptionID", "jsonKey", "JSONKEY",
        "maxMessages", "MaxMessages", "numPartitions", "NUMPARTITIONS", "unknownKey"]
VALUES = ["p", "", "1", "7", "+25", "007", "0", "-4", " 50", "1e3", "12.5", "abc", "2147483647", "2147483648", "+", "00"]


def test_random_configurations_agree(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    configs = []

    @settings(max_examples=300, deadline=None, database=None)
    @given(st.lists(st.tuples(st.sampled_from(KEYS), st.sampled_from(VALUES)), max_size=8),
           st.sampled_from([CURRENT_FORMAT, LEGACY_FORMAT]), st.sampled_from([None, "a INT"]))
    def collect(pairs, fmt, schema):
        configs.append((pairs, fmt, schema))

    collect()
    rows = [(i, fmt, [{"key": k, "value": v} for k, v in pairs], schema) for i, (pairs, fmt, schema) in enumerate(configs)]
    df = spark.createDataFrame(rows, "config_id bigint, source_format string, options array<struct<key:string,value:string>>, user_schema string")
    got = {r.config_id: r for r in validate_source_options_of(df).collect()}
    for i, (pairs, fmt, schema) in enumerate(configs):
        try:
            o = SourceOptions.parse(pairs, fmt, schema)
            want = (True, None, o.project_id, o.subscription_id, o.max_messages, o.num_partitions)
        except OptionError as e:
            want = (False, e.cause, None, None, None, None)
        g = got[i]
        assert (g.valid, g.error, g.projectId, g.subscriptionId, g.maxMessages, g.numPartitions) == want, pairs
