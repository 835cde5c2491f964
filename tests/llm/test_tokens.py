"""Encoders against the tokenizers library, on texts made up for the tests."""

import os
import random

import pytest
from tokenizers import Tokenizer

from msgstream.llm.bpe import WordBpe, encode_documents
from msgstream.llm.token_count import TokenCounter, count_tokens

FOLDER = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id long, text string, ids string, n_tokens string"


def texts():
    rng = random.Random(11)
    alphabet = list("abcdeeettaaoo   \n\t'sre'll0123456789.,!?<|>") + ["ß", "É", "é", "Σ", "İ", "中文", " ", " ", "\x1c", "🙂", "ü", "́", " the", "tion", "aaaa", "<|endoftext|>", "<|startoftext|>", "  "]
    made = ["".join(rng.choices(alphabet, k=rng.randrange(1, 400))) for _ in range(300)]
    return [None, "", " ", "\n\n  x", "a" * 5_000, "ab" * 3_000, "Hello, world's end", "<|endoftext|>", "x<|endoftext|", "A  b   c\r\n d", *made]


def test_encoding_is_that_of_the_library(spark):
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = list(enumerate(texts()))
    got = {r.doc_id: r for r in encode_documents(spark.createDataFrame([(i, t, "", "") for i, t in rows], SCHEMA), path).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i].ids == " ".join(map(str, ids)), repr(text)
        assert got[i].decoded == library.decode(ids, skip_special_tokens=False)
        assert got[i].n_tokens == len(ids)


def test_long_words(spark):
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        bpe = WordBpe(file.read())
    library, rng = Tokenizer.from_file(path), random.Random(3)
    for size, letters in ((2, "ab"), (50, "aaab"), (3_000, "ab"), (5_000, "aeinrst"), (80_000, "abcdefghijklmnopqrstuvwxyz")):
        word = "".join(rng.choices(letters, k=size))
        assert bpe.merge_long(word.encode()).tolist() == library.encode(word, add_special_tokens=False).ids


def test_counts_are_those_of_the_library(spark):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = list(enumerate(texts()))
    for chunk, overlap in ((50_000, 500), (60, 5)):
        frame = spark.createDataFrame([(i, t, "", "") for i, t in rows], SCHEMA)
        got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(frame, path, chunk, overlap).collect()}
        assert got == {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in rows}


@pytest.mark.parametrize("text", ["a" * 3_000 + " b" * 50, " " * 2_000 + "x", "word " * 2_000, "\n\n\n" * 500 + "'re" * 300, "中" * 2_000])
def test_overlaps_widen_until_chunks_align(text):
    with open(os.path.join(FOLDER, "byte_bpe_50k.json"), encoding="utf-8") as file:
        counter = TokenCounter(file.read(), chunk=100, overlap=20)
    assert counter.count([text, text[:50]]) == [len(counter.tokenizer.encode(x, add_special_tokens=False).ids) for x in (text, text[:50])]


def test_new_words_are_encoded_together():
    with open(os.path.join(FOLDER, "byte_bpe_50k.json"), encoding="utf-8") as file:
        counter = TokenCounter(file.read(), chunk=50_000, overlap=500)
    library, encoded = counter.tokenizer, []

    class Recorded:
        def encode(self, text, **options):
            encoded.append(text)
            return library.encode(text, **options)

        def encode_batch_fast(self, texts, **options):
            encoded.extend(texts)
            return library.encode_batch_fast(texts, **options)

    counter.tokenizer = Recorded()
    made = [" ".join(f"w{i}x{j}" for j in range(100)) for i in range(50)]  # made-up words, none of them twice
    assert counter.count(made) == [len(x.ids) for x in library.encode_batch(made, add_special_tokens=False)]
    assert len(encoded) <= 60


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert encode_documents(none, os.path.join(FOLDER, "word_bpe_49k.json")).collect() == []
    assert count_tokens(none, os.path.join(FOLDER, "byte_bpe_50k.json")).collect() == []
