"""Exact copies, repeated lines and near duplicates against plain Python versions, on rows made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from msgstream.llm.components import connected_components
from msgstream.llm.exact_dedup import drop_exact_copies, exact_copies
from msgstream.llm.line_dedup import drop_repeated_lines
from msgstream.llm.simhash import covering_masks, drop_near_duplicates, fingerprint, near_duplicates

WHITE = " \t\n\x0b\f\r"
SCHEMA = "doc_id long, text string, keep_id string, fingerprint string, dropped string"


def frame(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", None, "y") for i, t in texts], SCHEMA)


ODD = [
    (1, None), (2, ""), (3, " \n\t"), (4, "Same text here"), (5, "Same  text\nhere"), (6, "Sametexthere"),
    (7, "same text here"), (8, "one"), (9, " one"), (10, "ÉTÉ une ligne longue\nété une ligne longue"),
    (11, "ÉTÉ UNE LIGNE LONGUE\n\n  A repeated long line \nshort\nA REPEATED LONG LINE"),
    (12, "a repeated long line\r\nshort\nown text of twelve"), (13, "word " * 30_000), (14, "word " * 30_000 + "end"),
]


def bare(text):
    return "".join(c for c in text or "" if c not in WHITE)


@pytest.mark.parametrize("weak", [False, True])
def test_exact_copies(spark, weak):
    collide = (lambda c: F.substring(F.md5(c), 1, 1)) if weak else F.md5
    got = {r.doc_id: r for r in exact_copies(frame(spark, ODD), collide).collect()}
    groups = defaultdict(list)
    for i, t in ODD:
        groups[bare(t)].append((-len(t or ""), i))
    assert len(got) == len(ODD)
    for content, members in groups.items():
        for _, i in members:
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (min(members)[1], len(members), i == min(members)[1])
            assert got[i].text_sha256 == hashlib.sha256(content.encode()).hexdigest()


def test_one_row_of_each_text_stays(spark):
    docs = frame(spark, [*ODD, (4, "Same text here"), (5, "Same  text\nhere"), (None, "no id"), (None, "no id")])
    left = drop_exact_copies(docs)
    assert left.columns == docs.columns
    texts = [bare(r.text) for r in left.collect()]
    assert sorted(texts) == sorted({bare(t) for _, t in [*ODD, (None, "no id")]})


def test_empty_table(spark):
    none = frame(spark, ODD).filter("false")
    assert exact_copies(none).collect() == drop_repeated_lines(none).collect() == near_duplicates(none).collect() == []
    assert drop_exact_copies(none).collect() == drop_near_duplicates(none).collect() == []


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def without_repeats(docs):
    first, out = {}, {}
    for i, t in sorted(docs, key=lambda d: d[0]):
        lines, kept = (t or "").split("\n"), []
        for line in lines:
            key = lower(line).strip(WHITE)
            if len(key) < 10 or first.setdefault(key, i) == i:
                kept.append(line)
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


@pytest.mark.parametrize("batches", [1, 7])
def test_repeated_lines(spark, batches):
    rng = random.Random(3)
    pool = [f"shared line number {k}" for k in range(40)] + ["tiny", "", "  "]
    docs = [*ODD, *((i, "\n".join(rng.choices(pool, k=rng.randrange(6)))) for i in range(20, 120))]
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_text) for r in drop_repeated_lines(frame(spark, docs), batches=batches, fanout=2).collect()}
    assert got == without_repeats(docs)


def slow_fingerprint(text, size):
    words = [w for w in "".join("\n" if c in WHITE else c for c in lower(text or "")).split("\n") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint():
    for _, text in ODD[:12]:
        assert fingerprint(text, 3) == slow_fingerprint(text, 3)


@pytest.mark.parametrize("radius", [1, 2])
def test_masks_cover_every_difference(radius):
    masks = covering_masks(radius)
    for i in range(64):
        for j in range(64) if radius == 2 else [i]:
            assert any(not m >> i & 1 and not m >> j & 1 for m in masks)


def reachable(prints, radius):
    """Smallest id that each id can reach by steps of at most ``radius`` bits."""
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            least = min(label[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= radius)
            if least < label[i]:
                label[i], changed = least, True
    return label


@pytest.mark.parametrize("radius", [1, 2])
def test_near_duplicates(spark, radius):
    rng = random.Random(5)
    words = [f"w{k}" for k in range(300)]
    docs = list(ODD)
    for group in range(12):
        base = rng.choices(words, k=150)
        for copy in range(8):
            base = list(base)
            base[rng.randrange(150)] = rng.choice(words)
            docs.append((1000 - 10 * group - copy, " ".join(base)))
    got = {r.doc_id: r for r in near_duplicates(frame(spark, docs), 3, radius).collect()}
    prints = {i: slow_fingerprint(t, 3) if len(t or "") < 99_999 else fingerprint(t, 3) for i, t in docs}
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    expected = reachable(prints, radius)
    assert {i: r.component_id for i, r in got.items()} == expected
    left = drop_near_duplicates(frame(spark, docs), 3, radius)
    assert sorted(r.doc_id for r in left.collect()) == sorted(set(expected.values()))


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(1000, 1100)]
    got = dict(map(tuple, connected_components(spark.createDataFrame([*chain, *star, (5, 5)], "a long, b long")).collect()))
    assert got == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(1000, 1100)]}
