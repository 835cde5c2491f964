"""Setting a subscription back to a publish time."""

import datetime as dt

import pytest
from msgstream.streaming import jobs
from tests.compare import assert_same, duck
from tests.conftest import data_folder

# Made-up messages m00000, m00001, ... are published one a second from here on.
START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_messages_since_the_time_are_read_twice(spark, scale):
    folder = data_folder(scale)
    assert_same(jobs.rewind_subscription(spark, folder), duck(folder), jobs.REWIND_SUBSCRIPTION_SQL)


def _ids(frame):
    return sorted(r.messageId for r in frame.collect())


def _names(*numbers):
    return [f"m{i:05d}" for i in numbers]
