"""The manifest against a plain recursive version, on rows made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from msgstream.llm.manifest import build_manifest, fold, row_digest, siblings_digest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, tree string, found string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def grow(nodes, fanout):
    """The root of a list of digests, and for each the siblings on its way there."""
    siblings = [[] for _ in nodes]
    below = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(a, min(a + fanout, len(nodes))) for a in range(0, len(nodes), fanout)]
        for run in runs:
            for own in run:
                for i in below[own]:
                    siblings[i] += [nodes[j] for j in run if j != own]
        below = [[i for own in run for i in below[own]] for run in runs]
        nodes = [sha(*[nodes[j] for j in run]) for run in runs]
    return nodes[0], siblings


def expected(rows, fanout):
    sources = defaultdict(list)
    for row in rows:
        sources[row[1]].append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        own = sorted(sources[name], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        trees[name] = ([r[0] for r in own], [leaf(r) for r in own], *grow([leaf(r) for r in own], fanout))
    root, above = grow([trees[name][2] for name in names], fanout)
    return sorted(
        (str(i), str(name), digest, trees[name][2], root, sha(*own, *upper))
        for name, upper in zip(names, above)
        for i, digest, own in zip(trees[name][0], trees[name][1], trees[name][3])
    )


@pytest.mark.parametrize("fanout, levels, sources", [(3, 1, 5), (3, 2, 1), (2, 1, 9), (3, 7, 4)])
def test_manifest(spark, fanout, levels, sources):
    rng = random.Random(levels + 10 * sources)
    names = [None, "", "é", "z", "Z", "longer name", "a", "b", "中"][:sources]
    rows = [(i, rng.choice([names[0], *names]), rng.choice([None, "de"]), rng.choice([None, i]), rng.choice([None, "", "text\n", f"é {i}"]), "x", "y") for i in range(120)]
    rows += [rows[3], rows[3], (3, *rows[3][1:4], "other text", "x", "y"), (None, None, None, None, None, None, None)]
    rng.shuffle(rows)
    got = build_manifest(spark.createDataFrame(rows, SCHEMA), ["found"], fanout, levels)
    got = got.withColumns({"siblings": siblings_digest("proof"), "folded": fold("leaf", "proof"), "other": fold(F.sha2("leaf", 256), "proof")}).collect()
    assert sorted((str(r.doc_id), str(r.source), r.leaf, r.subroot, r.root, r.siblings) for r in got) == expected(rows, fanout)
    assert all(r.folded == r.root != r.other for r in got)
    assert {r.found for r in got} == {"y", None}


def test_one_row_is_its_own_root(spark):
    row = (7, "a", "en", 4, "text", None, None)
    (got,) = build_manifest(spark.createDataFrame([row], SCHEMA)).collect()
    assert (got.leaf, got.subroot, got.root, got.proof) == (leaf(row), leaf(row), leaf(row), [])


def test_empty_table(spark):
    assert build_manifest(spark.createDataFrame([], SCHEMA)).collect() == []


def test_digest_keeps_values_apart(spark):
    rows = spark.createDataFrame([("a", None), ("a", ""), ("a:1", "b"), ("a", "1b"), (None, "a")], "x string, y string")
    assert rows.select(row_digest("x", "y")).distinct().count() == 5
