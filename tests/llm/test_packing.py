"""Packing against the tokenizers library and against the fewest sequences possible, on rows made up for the tests."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from msgstream.llm.packing import pack_documents, plan_packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, length string, row_at string, sequence string"


def contents(runs):
    """The sequences of a plan as lists of (offset, length, number of the piece)."""
    sequences = defaultdict(list)
    for run in runs:
        for i in range(run.pieces):
            place = run.offset + i % run.per_sequence * run.length
            sequences[run.sequence + i // run.per_sequence].append((place, run.length, run.first + i))
    return sequences


def fewest(lengths, capacity):
    """The smallest number of sequences, by trying every place for every piece."""
    best = len(lengths)

    def fill(rest, gaps):
        nonlocal best
        if len(gaps) >= best:
            return
        if not rest:
            best = len(gaps)
            return
        for gap in {g for g in gaps if g >= rest[0]}:
            others = list(gaps)
            others.remove(gap)
            fill(rest[1:], [*others, gap - rest[0]])
        fill(rest[1:], [*gaps, capacity - rest[0]])

    fill(sorted(lengths, reverse=True), [])
    return best


@pytest.mark.parametrize("seed", range(40))
def test_plan(seed):
    rng = random.Random(seed)
    capacity = rng.choice([7, 12, 30])
    lengths = [rng.randint(1, capacity) for _ in range(rng.randrange(10))]
    sequences = contents(plan_packing(Counter(lengths), capacity))
    placed = [piece[1:] for own in sequences.values() for piece in own]
    assert sorted(placed) == sorted((x, i) for x, n in Counter(lengths).items() for i in range(n))
    for own in sequences.values():
        ends = [at + length for at, length, _ in sorted(own)]
        assert [at for at, *_ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= capacity
    assert sorted(sequences) == list(range(len(sequences)))
    least = fewest(lengths, capacity)
    assert len(sequences) <= least + 1
    if all(3 * x > capacity for x in lengths):
        assert len(sequences) == least


def test_many_short_pieces_fill_sequences():
    rng = random.Random(2)
    counts = Counter(min(2048, int(rng.lognormvariate(5, 1.5)) + 1) for _ in range(50_000))
    sequences = contents(plan_packing(counts, 2048))
    assert len(sequences) == -(-sum(x * n for x, n in counts.items()) // 2048)


def test_documents(spark):
    rng = random.Random(4)
    alphabet = ["the ", "Ökonomie ", "a1b2 ", "\x1c", " ", "<|endoftext|>", "\n", "中文", "é ", "it's "]
    texts = [None, "", " \n", "word " * 5_000, "x" * 3_000, *("".join(rng.choices(alphabet, k=rng.randrange(300))) for _ in range(150))]
    docs = [*enumerate(texts), (None, "no id"), (7, texts[7])]
    capacity = 64
    rows = pack_documents(spark.createDataFrame([(i, t, "a", "b", "c") for i, t in docs], SCHEMA), PATH, capacity).collect()

    library = Tokenizer.from_file(PATH)
    expected = []
    for i, text in docs:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        expected += [(i, at // capacity, at, ids[at : at + capacity]) for at in range(0, len(ids), capacity)]
    got = [(r.doc_id, r.piece, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in rows]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert all(r.length == len(r.ids) // 4 and r.ids_crc32 == zlib.crc32(r.ids) for r in rows)

    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.offset + r.length))
    for own in map(sorted, sequences.values()):
        assert [a for a, _ in own] == [0, *[b for _, b in own[:-1]]] and own[-1][1] <= capacity


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], SCHEMA), PATH).collect() == []
