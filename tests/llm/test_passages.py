"""Repeated passages against a brute-force search, and benchmark leaks, on rows made up for the tests."""

import random

import numpy as np
import pytest

from msgstream.llm.decontaminate import drop_contaminated, find_leaks
from msgstream.llm.simhash import drop_near_duplicates
from msgstream.llm.substring_dedup import SuffixAutomaton, _frames, _marked, _routes, remove_repeated_passages, repeated_spans, window_anchors

SCHEMA = "doc_id long, text string, item_id string, spans string"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "x", None) for i, t in rows], SCHEMA)


def by_force(docs, window):
    first, out = {}, {}
    split = {i: (t or "").encode().split() for i, t in docs}
    for i in sorted(split):
        for at in range(len(split[i]) - window + 1):
            first.setdefault(tuple(split[i][at : at + window]), i)
    for i, words in split.items():
        gone = {at + k for at in range(len(words) - window + 1) if first[tuple(words[at : at + window])] < i for k in range(window)}
        out[i] = (len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode())
    return out


def made_up(window):
    rng = random.Random(window)
    words = [f"w{k}" for k in range(50)]
    pool = [rng.choices(words, k=rng.randrange(window - 2, 3 * window)) for _ in range(15)]
    docs = [(1, None), (2, ""), (3, "a " * 400), (4, "b\x0ba " + "a " * 300), (5, "É" * 5_000)]
    for i in range(10, 150):
        parts = [rng.choices(words, k=rng.randrange(12)) + rng.choice(pool) for _ in range(rng.randrange(4))]
        docs.append((i, rng.choice([" ", "\n", " \t"]).join(w for p in parts for w in p)))
    return [*docs, (500, docs[-1][1]), (501, docs[-1][1])]


@pytest.mark.parametrize("window", [5, 50])
def test_repeated_passages(spark, window):
    docs = made_up(window)
    got = remove_repeated_passages(frame(spark, docs), window).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in got} == by_force(docs, window)


def test_small_shards_find_the_same(spark):
    marked = _marked(frame(spark, made_up(5)), 5)
    gathered = []
    for sizes in ({}, {"shard_words": 40, "shard_documents": 7}):
        covered = {(r.doc_order, k) for r in repeated_spans(*marked, 5, **sizes).collect() for s in r.spans for k in range(s.start, s.stop)}
        gathered.append(covered)
    assert gathered[0] == gathered[1] != set()


def test_automaton_keeps_the_first_document():
    automaton = SuffixAutomaton()
    automaton.add([b"a", b"b", b"c"], 4)
    automaton.add([b"x", b"b", b"c", b"d"], 6)
    words = [b"b", b"c", b"d", b"b", b"c"]
    assert automaton.spans(words, 5, 2) == [(0, 2), (3, 5)]
    assert automaton.spans(words, 7, 2) == [(0, 5)]
    assert automaton.spans(words, 4, 2) == []


ITEM = "Alice drives 120 miles to Boston in 2 hours and then 60 miles more; how fast does Alice go on average over 120 miles?"


def test_leaks(spark):
    benchmark = frame(spark, []).sparkSession.createDataFrame([(7, ITEM), (8, "Too short"), (9, None)], "item_id long, text string")
    padding = "some quite ordinary text that says nothing of interest to anybody at all, "
    changed = ITEM.replace("Alice", "Marta").replace("120", "300").replace("miles", "km").replace("Boston", "Lyon")
    docs = [
        (1, padding + ITEM + " " + padding),
        (2, padding + changed),
        (3, padding + changed.replace("over 300", "over 301").replace("does Marta", "does Peter")),
        (4, padding * 3), (5, None), (6, ""), (8, ITEM[30:].replace(" ", "\n  ")), (9, ("WORDS " * 9 + padding) * 2_000 + ITEM),
    ]
    got = {r.doc_id: r for r in find_leaks(frame(spark, docs), benchmark).collect()}
    assert sorted(got) == [1, 2, 8, 9] and {r.item_id for r in got.values()} == {7}
    assert got[1].n_changed == got[9].n_changed == 0 < got[2].n_changed
    left = drop_contaminated(frame(spark, docs), benchmark)
    assert left.columns == SCHEMA.replace(" long", "").replace(" string", "").split(", ")
    assert sorted(r.doc_id for r in left.collect()) == [3, 4, 5, 6]


def test_identical_words_are_a_leak_whatever_follows(spark):
    numbers = "Add 12 34 56 78 90 and 11 22 33 44 55 66 77"
    benchmark = spark.createDataFrame([(7, ITEM), (8, numbers)], "item_id long, text string")
    docs = [(1, ITEM.replace("over 120", "over 130")), (2, "So: " + numbers), (3, numbers.replace("12", "13").replace("55", "50"))]
    got = {(r.doc_id, r.item_id): r.n_changed for r in find_leaks(frame(spark, docs), benchmark).collect()}
    assert got == {(1, 7): 1, (2, 8): 0}


def test_copies_in_another_case_and_very_short_questions(spark):
    benchmark = spark.createDataFrame([(7, ITEM), (8, "Yes?"), (9, "Why not?")], "item_id long, text string")
    docs = [(1, ITEM.lower()), (2, "x " + ITEM.upper()), (3, "He said yes and went home."), (4, "Is it true? yes. So it is"), (5, "Why not? He left"), (6, "This is why not all left")]
    got = {(r.doc_id, r.item_id, r.n_changed) for r in find_leaks(frame(spark, docs), benchmark).collect()}
    assert got == {(1, 7, 0), (2, 7, 0), (4, 8, 0), (5, 9, 0)}
    left = drop_contaminated(spark.createDataFrame([(1, ITEM, "a", "b"), (2, "clean", "a", "b")], "doc_id long, text string, dropped_id string, text_hash string"), benchmark)
    assert [tuple(r) for r in left.collect()] == [(2, "clean", "a", "b")]


def agreeing_runs(ours, theirs, same):
    """The longest run of agreeing tokens, over all ways to lay one list beside the other."""
    best = 0
    for offset in range(-len(theirs), len(ours)):
        run = 0
        for j, token in enumerate(theirs):
            run = run + 1 if 0 <= offset + j < len(ours) and same(ours[offset + j], token) else 0
            best = max(best, run)
    return best


def test_leaks_by_force(spark):
    """Random texts of few words, made up for the test: every run of 13 equal words is found, and nothing without a run of 13 agreeing ones."""
    rng = random.Random(9)
    words = ["a", "b", "c", "Bob", "Eve", "7", "12"]
    items = [(i, [rng.choice(words) for _ in range(20)]) for i in range(12)]
    docs = []
    for i in range(150):
        text = [rng.choice(words) for _ in range(30)]
        part, at = rng.choice(items)[1], rng.randrange(8)
        copied = [rng.choice([w, w.upper(), w.lower()]) for w in part[at : at + rng.randrange(9, 16)]]
        docs.append((i, text[: rng.randrange(20)] + copied + text))
    joined = lambda rows: [(i, " ".join(t)) for i, t in rows]
    got = {(r.doc_id, r.item_id) for r in find_leaks(frame(spark, joined(docs)), spark.createDataFrame(joined(items), "item_id long, text string")).collect()}
    kind = lambda w: "name" if w in ("Bob", "Eve") else "number" if w.isdigit() else w.lower()
    equal = {(i, j) for i, d in docs for j, t in items if agreeing_runs(d, t, lambda x, y: x.lower() == y.lower()) >= 13}
    alike = {(i, j) for i, d in docs for j, t in items if agreeing_runs(d, t, lambda x, y: x.lower() == y.lower() or kind(x) == kind(y)) >= 13}
    assert len(equal) > 20 and equal <= got <= alike


def test_short_questions_and_scripts_without_spaces(spark):
    chinese = "小明有十二个苹果他给了小红三个请问他现在还剩下几个苹果"
    items = [(1, "Who wrote Hamlet?"), (2, chinese), (3, "?!"), (4, "ใครเขียน"), (5, "What is the capital of France?")]
    docs = [
        (1, "Asked who  wrote\nHamlet, he left."), (2, "问题：" + chinese + "。答案是九"), (3, "Who wrote Macbeth? ?!"), (4, "ถามว่าใครเขียนเรื่องนี้"),
        (5, "What is the capital of France? Who wrote Hamlet?"), (6, "What is the capital of Spain?"), (7, None), (8, "小明有三个苹果"),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.n_tokens for r in find_leaks(frame(spark, docs), benchmark).collect()}
    assert got == {(1, 1): 3, (2, 2): len(chinese), (4, 4): 7, (5, 1): 3, (5, 5): 6}


def test_rows_without_or_with_repeated_ids_are_judged_by_themselves(spark):
    clean = "some quite ordinary text that says nothing of interest to anybody at all"
    near = " ".join(f"w{i}" for i in range(400))
    benchmark = spark.createDataFrame([(7, ITEM)], "item_id long, text string")
    docs = frame(spark, [(None, ITEM), (None, clean), (3, ITEM), (3, clean + " 3"), (4, None)])
    assert sorted(r.text or "" for r in drop_contaminated(docs, benchmark).collect()) == ["", clean, clean + " 3"]
    docs = frame(spark, [(None, near), (None, near.upper()), (5, clean), (5, ITEM), (2, ITEM.upper())])
    assert sorted(r.text.lower() for r in drop_near_duplicates(docs).collect()) == sorted([near, clean, ITEM.lower()])


def test_empty_tables(spark):
    none = frame(spark, [(1, "a")]).filter("false")
    assert remove_repeated_passages(none).collect() == find_leaks(none, none).collect() == []
    assert find_leaks(frame(spark, [(1, ITEM)]), none).collect() == []


def test_documents_go_only_to_shards_with_passages_of_their_own(spark):
    """Pairs of copies, made up for the test, that share nothing with each other but a phrase shorter than the window."""
    phrase, window, pairs = [f"common{i}" for i in range(9)], 10, 30
    texts = {i: " ".join([f"a{i // 2}.{j}" for j in range(12)] + phrase + [f"b{i // 2}.{j}" for j in range(12)]) for i in range(2 * pairs)}
    anchors = {i: np.unique(window_anchors(t.encode().split(), window)[1]).tolist() for i, t in texts.items()}
    suspects = spark.createDataFrame(list(texts.items()), "doc_order long, text string")
    held = spark.createDataFrame([(i, a) for i, own in anchors.items() for a in own], "doc_order long, anchor long")
    passages = [(i, 0, anchors[i], 33, texts[i], i // 2) for i in texts if i % 2 == 0]
    sharded = spark.createDataFrame(passages, "doc_order long, start long, anchors array<long>, n_words long, text string, shard long")
    routes = {(r.doc_order, r.shard) for r in _routes(suspects, held, sharded, window).collect()}
    assert routes == {(2 * i + 1, i) for i in range(pairs)}


def test_rows_are_handed_on_in_frames_of_bounded_size():
    sizes = [len(f) for f in _frames(((i, "x" * 900) for i in range(25)), ["i", "text"], most_chars=10_000)]
    assert sizes == [10, 10, 5]
