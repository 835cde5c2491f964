from hypothesis import given
from hypothesis import strategies as st

from msgstream.operators.split import slice_bounds
from msgstream.sources.service import shares


def sizes(received, cap, parts):
    return [hi - lo for lo, hi in slice_bounds(0, received, cap, parts)]


def test_worked_split_cases():
    assert sizes(7, 7, 2) == [3, 4]
    assert sizes(4, 7, 2) == [3, 1]
    assert sizes(3, 7, 2) == [3]
    assert sizes(0, 7, 2) == []
    assert sizes(7, 7, 4) == [1, 1, 1, 4]
    assert sizes(5, 10, 4) == [2, 2, 1]
    assert sizes(1000, 1000, 3) == [333, 333, 334]
    assert sizes(100, 1000, 4) == [100]
    assert sizes(2, 2, 4) == [1, 1]


@given(st.integers(0, 5000), st.integers(1, 3000), st.integers(1, 64), st.integers(0, 10**6))
def test_slices_are_disjoint_ordered_and_complete(received, cap, parts, start):
    received = min(received, cap)
    bounds = slice_bounds(start, start + received, cap, parts)
    k = max(1, cap // parts)
    pos = start
    for i, (lo, hi) in enumerate(bounds):
        assert lo == pos and hi > lo
        if i < parts - 1:
            assert hi - lo <= k
        pos = hi
    assert pos == start + received
    assert len(bounds) <= parts


def test_service_shares_cover_the_cap():
    assert shares(7, 2) == [3, 4]
    assert sum(shares(1000, 3)) == 1000
    assert shares(2, 4) == [1, 1]
