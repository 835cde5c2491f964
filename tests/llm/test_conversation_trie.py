"""The tree of shared beginnings against a plain version, on conversations made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from msgstream.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth string, parent string"


def frame(spark, rows):
    return spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA)


def expected(turns, members):
    """Every node with its members, then all totals by walking over all its descendants."""
    convs = {c: [] for c in members} | {c: [] for c, *_ in turns if c is not None}
    for c, t, role, text in sorted((r for r in turns if r[0] is not None), key=lambda r: (r[1] is not None, r[1] or 0)):
        convs[c].append((role or "", text or ""))
    nodes = defaultdict(list)
    for c, own in convs.items():
        for d in range(len(own) + 1):
            nodes[tuple(own[:d])].append(c)
    children = defaultdict(list)
    for node in nodes:
        if node:
            children[node[:-1]].append(node)
    totals = {}
    for node in sorted(nodes, key=len, reverse=True):
        saved = (len(nodes[node]) - 1) * len(node[-1][1].encode()) if node else 0
        below = [totals[c] for c in children[node]]
        totals[node] = (sum(x for x, _ in below) or 1, saved + sum(x for _, x in below))
    return sorted(
        (
            min(own), len(node), min(nodes[node[:-1]]) if node else -1, len(own), len(children[node]), *totals[node],
            hashlib.sha256(",".join(str(c) for c in sorted(own) if len(convs[c]) == len(node)).encode()).hexdigest(),
        )
        for node, own in nodes.items()
    )


def found(result):
    return sorted((*r[:2], -1 if r[2] is None else r[2], *r[3:]) for r in result.collect())


@pytest.mark.parametrize("seed", range(4))
def test_trie(spark, seed):
    rng = random.Random(seed)
    texts = ["hello", "héllo", "", None, "yes", "no"]
    turns = []
    for c in range(60):
        turns += [(c, None if t == 0 else 3 * t, rng.choice(["user", "user", None]), rng.choice(texts[: 1 + t % 6])) for t in range(rng.choice([1, 2, 3, 6, 9]))]
    turns += [(c, t, "user", "the same") for c in range(100, 130) for t in range(4)]
    turns += [(200, t, "user", f"turn {t // 2}") for t in range(150)] + [(201, t, "user", f"turn {t // 2}") for t in range(90)]
    turns += [(None, 0, "user", "belongs nowhere")]
    rng.shuffle(turns)
    members = [5, 300, 301, 301]
    got = conversation_trie(frame(spark, turns), spark.createDataFrame([(m,) for m in [*members, None]], "conv_id long"))
    assert found(got) == expected(turns, members)


def test_only_turnless_conversations(spark):
    got = conversation_trie(frame(spark, []), spark.createDataFrame([(4,), (9,)], "conv_id long"))
    assert found(got) == expected([], [4, 9])


def test_empty_table(spark):
    assert conversation_trie(frame(spark, [])).collect() == []
