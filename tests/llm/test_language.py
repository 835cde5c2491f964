"""Language profiles: the distance on a small example, odd texts, and accuracy on rows held out from learning."""

import os

from pyspark.sql import functions as F

from msgstream.llm.language import drop_undetermined, identify, learn_profiles, ngrams, ranked
from msgstream.tables import read_table


def test_ngrams_stay_within_words():
    def text(code):
        return "".join(chr(code >> s & 0x1FFFFF) for s in (42, 21, 0) if code >> s & 0x1FFFFF)

    assert sorted(map(text, ngrams("Ab, c1").tolist())) == sorted(["a", "b", "c", " a", "ab", "b ", " c", "c ", " ab", "ab ", " c "])


def test_distance_by_hand(spark):
    rows = [("aab", "x"), ("bbbc", "y"), (None, "x"), ("zz", None)]
    profiles = learn_profiles(spark.createDataFrame(rows, "text string, lang string"), size=50)
    own = ranked(ngrams("bb"), 50).tolist()
    distance = {}
    for text, lang in rows[:2]:
        theirs = ranked(ngrams(text), 50).tolist()
        distance[lang] = sum(abs(theirs.index(g) - i) if g in theirs else 50 for i, g in enumerate(own))
    assert profiles.predict("bb") == ("y", 1 - distance["y"] / (50 * len(own)))
    assert distance["y"] < distance["x"]


def test_rare_languages_have_profiles(spark):
    common = spark.range(20_000).selectExpr("concat('the word ', id) as text", "'en' as lang")
    rare = spark.createDataFrame([("καλημέρα κόσμε", "el")] * 3 + [("привет мир", "ru")], "text string, lang string")
    profiles = learn_profiles(common.union(rare), sample_rows=20, least_rows=10)
    assert profiles.languages == ["el", "en", "ru"]
    assert [profiles.predict(t)[0] for t in ("κόσμε", "the word", "мир")] == ["el", "en", "ru"]


def test_held_out_accuracy_and_odd_texts(spark):
    docs = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "documents")
    apart = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    profiles = learn_profiles(docs.filter(~apart))
    judged = docs.filter(apart & F.col("lang").isNotNull()).join(identify(docs, profiles), "doc_id")
    assert judged.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.98
    odd = spark.createDataFrame([(1, None, 0.5), (2, "", 0.5), (3, "12 !? ½ x² Ⅷ".replace("x", ""), 0.5), (None, "the and of that", 0.5), (5, "the and " * 99_999, 0.5)], "doc_id long, text string, score double")
    got = {r.doc_id: (r.lang_pred, r.score > 0) for r in identify(odd, profiles).collect()}
    assert got == {1: ("und", False), 2: ("und", False), 3: ("und", False), None: ("en", True), 5: ("en", True)}
    left = drop_undetermined(odd, profiles, 0.0)
    assert left.columns == odd.columns and {r.doc_id for r in left.collect()} == {None, 5}
    short = spark.createDataFrame([("OK",), ("Да",), ("½",), ("漢字仮名交文" * 9 + "".join(map(chr, range(0x4E00, 0x4E80))),)], "text string")
    assert {r.text for r in drop_undetermined(short, profiles, 0.3).collect()} == {"OK", "Да"}
    assert identify(odd.filter("false"), profiles).collect() == []
