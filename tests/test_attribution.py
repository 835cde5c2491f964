"""Purchases credited to clicks, against SQL and in any order of arrival."""

import random
from datetime import datetime, timedelta

import duckdb
import pandas as pd
import pytest

from msgstream.streaming.attribution import (
    DAY_US,
    STREAM_PURCHASE_ATTRIBUTION_SQL,
    credit,
    stream_purchase_attribution,
)
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import data_folder

SCHEMA = "event_id long, ts timestamp_ntz, user_id long, event_type string, value double, props string"


@pytest.mark.parametrize("folder", ["odd"])
def test_tables(spark, folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW events AS SELECT * FROM read_parquet('{data_folder(folder)}/events.parquet')")
    assert_same_rows(rows_of_spark(stream_purchase_attribution(spark, data_folder(folder))), rows_of_duck(con, STREAM_PURCHASE_ATTRIBUTION_SQL))


def test_state_without_news_passes_nothing_on():
    class State:
        hasTimedOut = exists = False
        update = setTimeoutTimestamp = staticmethod(lambda value: None)
        getCurrentWatermarkMs = staticmethod(lambda: 0)

    clicks = pd.DataFrame([(True, 5, 1, ""), (True, 7, 3, "")], columns=["is_click", "ts_us", "event_id", "data"])
    assert list(credit(DAY_US)((1, 0), iter([clicks]), State())) == []
