"""The source's batch-split rule.

A micro-batch of a subscription is cut into at most ``P`` contiguous slices.
With the configured cap ``M``, slice size ``k = max(1, M // P)``; message
``i`` (0-based within the batch) goes to slice ``min(i // k, P - 1)``, so the
last slice takes the remainder. The size uses the configured cap, not the
number of messages received, so a short batch lands in the first slices.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def slice_size(max_messages: int, num_partitions: int) -> int:
    return max(1, max_messages // num_partitions)


def slice_bounds(start: int, end: int, max_messages: int, num_partitions: int) -> list[tuple[int, int]]:
    """Non-empty ``[lo, hi)`` position ranges of the slices of batch ``[start, end)``."""
    k = slice_size(max_messages, num_partitions)
    out = []
    for p in range(num_partitions):
        lo = start + p * k
        hi = end if p == num_partitions - 1 else min(end, start + (p + 1) * k)
        if lo >= end:
            break
        if hi > lo:
            out.append((lo, hi))
    return out


def slice_index(position, max_messages, num_partitions) -> Column:
    """Slice of a 0-based position within its batch, as a column expression (BIGINT)."""
    pos = F.col(position) if isinstance(position, str) else position
    m = F.col(max_messages) if isinstance(max_messages, str) else F.lit(max_messages)
    p = F.col(num_partitions) if isinstance(num_partitions, str) else F.lit(num_partitions)
    k = F.greatest(F.lit(1), F.floor(m / p))
    return F.least(F.floor(pos / k), p - 1).cast("bigint")
