"""A Merkle manifest of a dataset: a digest of every row, one root, and for every row the proof that leads from one to the other."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StructField, StructType

from msgstream.llm.common import written
from msgstream.llm.running import in_order, with_running

#: Per level of the tree, the digests before and after the row's own in its run, joined.
PROOF = "array<struct<before: string, after: string>>"


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 of the columns' values, each written as its length in bytes, a colon and the value, or ``-`` for null."""
    fields = [F.col(c) if isinstance(c, str) else c for c in columns]
    texts = [F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")), F.lit("-")) for c in fields]
    return F.sha2(F.concat(*texts), 256)


def fold(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a row's digest and its proof lead to. It equals the manifest's root if the row is unchanged."""
    leaf, proof = (F.col(c) if isinstance(c, str) else c for c in (leaf, proof))
    return F.aggregate(proof, leaf, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


def siblings_digest(proof: Column | str) -> Column:
    """SHA-256 of all digests in a proof, level by level from the row to the root, left to right."""
    proof = F.col(proof) if isinstance(proof, str) else proof
    return F.sha2(F.concat_ws("", F.transform(proof, lambda run: F.concat(run["before"], run["after"]))), 256)


def subtree(digests: list[str], fanout: int, levels: int | None) -> list[list[str]]:
    """The levels of a tree over ``digests``: ``levels`` above them, or as many as it takes to a single node if that is None."""
    tree = [digests]
    while len(tree[-1]) > 1 if levels is None else len(tree) <= levels:
        below = tree[-1]
        tree.append([hashlib.sha256("".join(below[i : i + fanout]).encode()).hexdigest() for i in range(0, len(below), fanout)])
    return tree


def proofs_within(tree: list[list[str]], fanout: int, above: list[dict[str, str]]) -> list[list[dict[str, str]]]:
    """The proof of every digest of the lowest level; ``above`` is that of the top node."""
    proofs = [above]
    for nodes in tree[-2::-1]:
        first = [i - i % fanout for i in range(len(nodes))]
        proofs = [
            [{"before": "".join(nodes[a:i]), "after": "".join(nodes[i + 1 : a + fanout])}, *proofs[i // fanout]] for i, a in enumerate(first)
        ]
    return proofs


def _exchange(blocks: DataFrame, fanout: int, span: int) -> DataFrame:
    """One butterfly round: blocks whose node covers ``span`` blocks get their siblings' nodes and hash them together.

    Every block of a subtree holds the subtree's node. Block number ``i`` of
    one asks block ``i`` of each sibling, or if that is shorter, starts over
    from its first block. So no block is asked by more than its share.
    """
    group = F.floor(F.col("block") / span)
    start = lambda place: (group - group % fanout + place) * span
    partner = lambda place: start(place) + (F.col("block") % span) % F.least(F.lit(span), F.col("blocks") - start(place))
    asked = F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(fanout - 1)), lambda place: F.struct(place.alias("place"), F.when(start(place) < F.col("blocks"), partner(place)).alias("partner"))),
        lambda x: x["partner"].isNotNull(),
    )
    asks = blocks.filter(F.col("blocks") > span).select("tree", "block", (group % fanout).alias("own"), F.explode(asked).alias("ask"))
    nodes = blocks.select("tree", F.col("block").alias("partner"), "node")
    answers = asks.select("tree", "block", "own", F.col("ask.place").alias("place"), F.col("ask.partner").alias("partner")).join(nodes, ["tree", "partner"])
    runs = answers.groupBy("tree", "block", "own").agg(F.array_sort(F.collect_list(F.struct("place", "node"))).alias("run"))
    joined = lambda keep: F.concat_ws("", F.transform(F.filter("run", keep), lambda x: x["node"]))
    step = runs.select(
        "tree",
        "block",
        F.sha2(joined(lambda x: F.lit(True)), 256).alias("parent"),
        F.array(F.struct(joined(lambda x: x["place"] < F.col("own")).alias("before"), joined(lambda x: x["place"] > F.col("own")).alias("after"))).alias("step"),
    )
    return blocks.join(step, ["tree", "block"], "left").select(
        "tree", "block", "blocks", F.coalesce("parent", "node").alias("node"), F.when(F.col("step").isNull(), F.col("proof")).otherwise(F.concat("proof", "step")).alias("proof")
    )


def in_blocks(leaves: DataFrame, fanout: int, levels: int) -> DataFrame:
    """Number the leaves of every ``tree`` in the order of ``row_at`` and cut them into aligned blocks of ``fanout ** levels``."""
    size = fanout**levels
    numbered = with_running(leaves, "tree", sums={"number": F.lit(1)}, size="leaves")
    numbered = numbered.withColumns({"block": F.floor((F.col("number") - 1) / size), "blocks": F.ceil(F.col("leaves") / size)})
    return written(numbered.drop("leaves", "row_at"), "leaves")


def block_proofs(leaves: DataFrame, fanout: int, levels: int) -> DataFrame:
    """One row per block with the root of its tree as ``node`` and the ``proof`` that leads there from the block's own node.

    Each block is hashed up to one node. Then the blocks exchange nodes round
    by round, and each hashes its own ancestors, the same ones in several
    places, so that at the end it has its proof without a way back down.
    """

    def top(block: pa.Table) -> pa.Table:
        digests = block.sort_by("number")["leaf"].to_pylist()
        tree = subtree(digests, fanout, levels if block["blocks"][0].as_py() > 1 else None)
        return block.select(["tree", "block", "blocks"]).slice(0, 1).append_column("node", pa.array(tree[-1]))

    narrow = leaves.select("tree", "block", "blocks", "number", "leaf")
    blocks = narrow.groupBy("tree", "block").applyInArrow(top, "tree string, block long, blocks long, node string")
    blocks = written(blocks.withColumn("proof", F.array().cast(PROOF)), "blocks")
    most = blocks.agg(F.max("blocks")).first()[0] or 0
    span = 1
    while span < most:
        blocks = written(_exchange(blocks, fanout, span), "blocks")
        span *= fanout
    return blocks


def with_proofs(leaves: DataFrame, blocks: DataFrame, fanout: int, levels: int) -> DataFrame:
    """Add to every leaf its ``proof``, that within its block and then that of the block, and the other columns of ``blocks``."""
    shared = [f for f in blocks.schema if f.name not in ("tree", "block", "proof")]

    def prove(block: pa.Table, upper: pa.Table) -> pa.Table:
        block = block.sort_by("number")
        tree = subtree(block["leaf"].to_pylist(), fanout, levels if block["blocks"][0].as_py() > 1 else None)
        proofs = proofs_within(tree, fanout, upper["proof"][0].as_py())
        for field in shared:
            block = block.append_column(field.name, pa.repeat(upper[field.name][0], len(block)))
        return block.append_column("proof", pa.array(proofs, upper.schema.field("proof").type))

    schema = StructType([*leaves.schema, *shared, StructField("proof", blocks.schema["proof"].dataType)])
    return leaves.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(prove, schema)


def build_manifest(docs: DataFrame, carried: Sequence[str] = (), fanout: int = 3, levels: int = 7) -> DataFrame:
    """The manifest of documents: ``doc_id``, ``source``, ``leaf``, ``subroot``, ``root`` and ``proof``.

    A leaf is the digest of ``doc_id``, ``source``, ``lang``, ``n_chars`` and
    ``text``. The leaves of a source form a tree in the order of ``doc_id``
    (null first; equal ids by their digests), and ``subroot`` is its root. The
    subroots form another tree in the order of the sources (null first, then by
    their UTF-8 bytes), with ``root`` on top. While a tree has more than one
    node, every ``fanout`` consecutive ones are hashed into one.

    Every row is a leaf, repeated rows as well. ``carried`` names further
    columns to hand through. ``fanout ** levels`` leaves are hashed in one task.
    """
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("tree"),
        "doc_id",
        "source",
        row_digest("doc_id", "source", "lang", "n_chars", "text").alias("leaf"),
        *carried,
    )
    leaves = in_blocks(in_order(leaves, "tree", "doc_id", "leaf"), fanout, levels)
    blocks = block_proofs(leaves, fanout, levels)
    sources = blocks.groupBy(F.col("tree").alias("member")).agg(F.min("node").alias("leaf")).withColumn("tree", F.lit(""))
    sources = in_blocks(in_order(sources, "member"), fanout, levels)
    roots = block_proofs(sources, fanout, levels)
    tops = with_proofs(sources, roots.select("tree", "block", "proof", F.col("node").alias("root")), fanout, levels)
    tops = tops.select(F.col("member").alias("tree"), F.col("leaf").alias("subroot"), "root", F.col("proof").alias("upper"))
    blocks = blocks.join(tops, "tree").select("tree", "block", "subroot", "root", F.concat("proof", "upper").alias("proof"))
    return with_proofs(leaves, written(blocks, "proofs"), fanout, levels).select("doc_id", "source", "leaf", "subroot", "root", "proof", *carried)
