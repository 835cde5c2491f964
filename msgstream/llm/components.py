"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from msgstream.llm.common import written


def _signature(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``(node, component)``.

    ``links`` has two integer columns, ``a`` and ``b``; direction and repeats do
    not matter. Nodes without links are not in the result.

    Two steps alternate until no link changes: every node hands its larger
    neighbours to its smallest neighbour, then its smaller ones. Each step is an
    aggregation and a join, so a node with very many links is split like any
    other skewed key, and the number of rounds grows with the logarithm of the
    longest chain. Every round is written to shared storage.
    """
    links = written(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct(), "links"
    )
    before = _signature(links)
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = written(smaller.union(least.select("a", "least")).filter("a <> b").distinct(), "links")
        after = _signature(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
