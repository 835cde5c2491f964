"""Conversations that begin alike, as a tree of shared beginnings with totals of every subtree."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from msgstream.llm.common import whole, written
from msgstream.llm.running import in_order, with_running

TOTALS = ("leaves", "saved")
NO_ENDS = hashlib.sha256().hexdigest()


def _number(digits: Column) -> Column:
    return F.conv(digits, 16, 10).cast("long")


def beginnings(turns: DataFrame) -> DataFrame:
    """One row per conversation and length of beginning, ``depth``, with 120-bit hashes of that beginning and of the one before.

    The hash of a beginning combines the MD5 digests of its turns, each taken
    together with the turn's place, bit by bit. So it can be carried on from
    partition to partition, however long a conversation is.
    """
    role, text = whole("role"), whole("text")
    rows = turns.filter("conv_id is not null").select(
        "conv_id", "turn", F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)).alias("content"), F.octet_length(text).cast("long").alias("size")
    )
    rows = in_order(rows, F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("content"))
    rows = with_running(rows, "conv_id", sums={"depth": F.lit(1)}, size="turns")
    placed = F.md5(F.concat(F.col("depth").cast("string"), F.lit(":"), F.col("content")))
    rows = written(
        rows.select("conv_id", "row_at", "depth", "turns", "size", _number(F.substring(placed, 1, 15)).alias("a"), _number(F.substring(placed, 16, 15)).alias("b")), "turns"
    )
    rows = with_running(rows, "conv_id", xors={"prefix_a": F.col("a"), "prefix_b": F.col("b")})
    key = lambda a, b: F.struct(a.alias("a"), b.alias("b"))
    return written(
        rows.select(
            "conv_id",
            "depth",
            (F.col("depth") == F.col("turns")).alias("ends"),
            "size",
            key(F.col("prefix_a"), F.col("prefix_b")).alias("prefix"),
            key(F.col("prefix_a").bitwiseXOR(F.col("a")), F.col("prefix_b").bitwiseXOR(F.col("b"))).alias("shorter"),
        ),
        "beginnings",
    )


def _priority(node: Column) -> Column:
    """Of neighbours in a chain, which is removed first: every other depth, then every fourth, and so on."""
    depth = node["depth"]
    return F.struct(depth.bitwiseAND(-depth), F.xxhash64(depth))


def subtree_totals(nodes: DataFrame) -> DataFrame:
    """Add up ``leaves`` and ``saved`` over the subtree of every node, by tree contraction.

    ``nodes`` has ``node``, a struct with a ``depth`` that is larger than that
    of its ``parent`` (null for the root), and the node's own amounts. Each
    round rakes the leaves, whose totals are then known and go to their
    parents, and compresses chains of nodes with one child: nodes that are not
    neighbours are taken out, and the edge that replaces them keeps their
    amounts. So wide trees and long chains alike are gone in a number of rounds
    that grows with the logarithm of their size. Afterwards the nodes taken out
    come back, last ones first, each with its child's total and what lay between.
    """
    total = lambda prefix="": [F.col(f"{prefix}{t}") for t in TOTALS]
    active = nodes.select("node", "parent", *TOTALS, *[F.lit(0).cast("long").alias(f"edge_{t}") for t in TOTALS])
    raked: list[DataFrame] = []
    spliced: list[DataFrame | None] = []
    while True:
        children = active.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("children"))
        marked = written(active.join(children, "node", "left"), "marked")
        leaves, inner = marked.filter("children is null"), marked.filter("children is not null").drop("children")
        raked.append(leaves.select("node", *TOTALS))
        if inner.isEmpty():
            break

        gains = leaves.groupBy(F.col("parent").alias("node")).agg(*[F.sum(own + edge).alias(f"gain_{t}") for t, own, edge in zip(TOTALS, total(), total("edge_"))])
        grown = {t: F.col(t) + F.coalesce(f"gain_{t}", F.lit(0)) for t in TOTALS}
        inner = written(inner.join(gains, "node", "left").withColumns(grown).drop(*[f"gain_{t}" for t in TOTALS]), "inner")

        only = inner.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("children"), F.max("node").alias("child"))
        lowest = (_priority(F.col("node")) < _priority(F.col("child"))) & ((F.col("parent.depth") == 0) | (_priority(F.col("node")) < _priority(F.col("parent"))))
        chained = inner.filter("parent is not null").join(only.filter("children = 1"), "node").filter(lowest)
        chained = written(
            chained.select(F.col("node").alias("out"), F.col("parent").alias("above"), F.col("child").alias("node"), *[F.col(t).alias(f"out_{t}") for t in TOTALS], *[F.col(f"edge_{t}").alias(f"out_edge_{t}") for t in TOTALS]),
            "chained",
        )
        if chained.isEmpty():
            spliced.append(None)
            active = inner
            continue
        kept = inner.join(chained.select(F.col("out").alias("node")), "node", "left_anti").join(chained, "node", "left")
        between = {t: F.col(f"out_{t}") + F.col(f"edge_{t}") for t in TOTALS}
        kept = written(kept.withColumns({f"between_{t}": c for t, c in between.items()}), "kept")
        spliced.append(kept.filter("out is not null").select("out", "node", *[f"between_{t}" for t in TOTALS]))
        active = kept.select(
            "node",
            F.coalesce("above", "parent").alias("parent"),
            *TOTALS,
            *[(F.col(f"edge_{t}") + F.coalesce(F.col(f"out_{t}") + F.col(f"out_edge_{t}"), F.lit(0))).alias(f"edge_{t}") for t in TOTALS],
        )

    known = raked.pop()
    while spliced:
        if (taken := spliced.pop()) is not None:
            back = taken.join(known, "node").select(F.col("out").alias("node"), *[(F.col(t) + F.col(f"between_{t}")).alias(t) for t in TOTALS])
            known = known.union(written(back, "restored"))
        known = known.union(raked.pop())
    return known


def ends_digests(ends: DataFrame) -> DataFrame:
    """Per ``node``, SHA-256 of the decimal ``conv_id``s in ascending order, joined by commas.

    Up to 10,000 ids that follow each other become one row. A task then reads a
    node's rows in order and hashes them as they come.
    """

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for conv_id, depth, ids in zip(batch["conv_id"].tolist(), batch["depth"].tolist(), batch["ids"]):
                if (conv_id, depth) == node:
                    state.update(b",")
                else:
                    if node is not None:
                        done.append((*node, state.hexdigest()))
                    node, state = (conv_id, depth), hashlib.sha256()
                state.update(ids.encode())
            yield pd.DataFrame(done, columns=["conv_id", "depth", "ends_sha256"])
        if node is not None:
            yield pd.DataFrame([(*node, state.hexdigest())], columns=["conv_id", "depth", "ends_sha256"])

    ordered = in_order(ends, "node", "conv_id")
    chunks = ordered.groupBy("node", F.floor(F.col("row_at") / 10_000).alias("chunk")).agg(F.concat_ws(",", F.sort_array(F.collect_list("conv_id")).cast("array<string>")).alias("ids"))
    chunks = chunks.repartition("node").sortWithinPartitions("node", "chunk").select("node.*", "ids")
    found = chunks.mapInPandas(digests, "conv_id long, depth long, ends_sha256 string")
    return found.select(F.struct("conv_id", "depth").alias("node"), "ends_sha256")


def conversation_trie(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """The distinct beginnings of conversations as nodes of a tree, from the empty one down.

    ``turns`` has ``conv_id``, ``turn`` (the order within a conversation; null
    first, equal numbers in the order of their contents' hashes), ``role`` and
    ``text`` (null counts as empty); rows without a ``conv_id`` are left out.
    ``members`` may name conversations by ``conv_id`` that have no turns.

    A node is named by the smallest conversation that begins with it and its
    ``depth`` in turns. Further columns: ``parent_conv_id`` (null for the root;
    the parent is one turn shorter), ``n_convs`` that begin so, ``n_children``,
    ``n_leaves`` of the subtree, ``saved_tokens`` (over the subtree: what
    storing each node's last turn once saves, in bytes of text) and
    ``ends_sha256`` of the conversations that end there. Without conversations
    there is no node.
    """
    rows = beginnings(turns)
    nodes = rows.groupBy("depth", "prefix").agg(
        F.struct(F.min("conv_id").alias("conv_id"), F.col("depth")).alias("node"), F.count("*").alias("n_convs"), F.max("size").alias("size"), F.first("shorter").alias("shorter")
    )
    nodes = written(nodes, "nodes")
    convs = rows.filter("ends").select("conv_id")
    turnless = None
    if members is not None:
        turnless = members.filter("conv_id is not null").select("conv_id").distinct().join(convs, "conv_id", "left_anti")
        turnless = written(turnless, "turnless")
        convs = convs.union(turnless)
    first_conv, n_convs = convs.agg(F.min("conv_id"), F.count("*")).first()
    root = F.struct(F.lit(first_conv).cast("long").alias("conv_id"), F.lit(0).cast("long").alias("depth"))

    longer = nodes.select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("shorter"), F.col("node").alias("parent"))
    below = nodes.filter("depth > 1").join(longer, ["depth", "shorter"]).select("node", "parent", "n_convs", "size")
    first = nodes.filter("depth = 1").select("node", root.alias("parent"), "n_convs", "size")
    top = turns.sparkSession.range(min(n_convs, 1)).select(
        root.alias("node"), F.lit(None).cast(nodes.schema["node"].dataType).alias("parent"), F.lit(n_convs).alias("n_convs"), F.lit(0).alias("size")
    )
    tree = below.union(first).union(top)
    children = tree.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    tree = written(tree.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long"))), "tree")
    own = tree.select("node", "parent", (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved"))

    ends = rows.filter("ends").select("conv_id", "depth", "prefix").join(nodes.select("depth", "prefix", "node"), ["depth", "prefix"]).select("node", "conv_id")
    if turnless is not None:
        ends = ends.union(turnless.select(root.alias("node"), "conv_id"))
    result = tree.join(subtree_totals(own), "node").join(ends_digests(ends), "node", "left")
    return result.select(
        "node.conv_id",
        "node.depth",
        F.col("parent.conv_id").alias("parent_conv_id"),
        "n_convs",
        "n_children",
        F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"),
    )
