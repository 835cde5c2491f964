"""Benchmark decontamination by templates: numbers, names and units become placeholders.

A question whose numbers or names were changed has the same template as the
original, so windows of the template find it where windows of words would not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from msgstream.llm.common import text_hash, whole, without_documents, written

#: Units of measure that count as such after a number.
UNITS = (
    "mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres "
    "mg g kg t oz lb lbs gram grams kilogram kilograms ounce ounces pound pounds ton tons "
    "ml cl l liter liters litre litres gallon gallons "
    "s sec min h hr second seconds minute minutes hour hours day days week weeks month months year years "
    "percent degree degrees dollar dollars euro euros cent cents"
).split()
#: Letters of scripts that put no spaces between words.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
NUMBER, NAME, UNIT = "<number>", "<name>", "<unit>"


def tokens(text: Column) -> Column:
    """The runs of digits and the runs of letters of a text, in order. In scripts without spaces each letter is a token."""
    return F.regexp_extract_all(text, F.lit(rf"(\p{{N}}+|[\p{{L}}&&[^{UNSPACED}]]+|[\p{{L}}&&[{UNSPACED}]]\p{{M}}*)"), F.lit(1))


def template(words: Column) -> Column:
    """Tokens with placeholders: digits, capitalised words, and units that follow digits. The rest is lower-cased."""

    def placed(word: Column, at: Column) -> Column:
        lower = F.lower(word)
        after_number = (at > 0) & F.get(words, at - 1).rlike(r"^\p{N}")
        return (
            F.when((word == lower) & (word == F.upper(word)) & word.rlike(r"^\p{N}"), NUMBER)
            .when((word != lower) & (F.char_length(word) > 1) & (word != F.upper(word)), NAME)
            .when(lower.isin(UNITS) & after_number, UNIT)
            .otherwise(lower)
        )

    return F.transform(words, placed)


def _windows(words: Column, size: int, step: int) -> Column:
    """Position and hash of the windows that start at every ``step``-th token."""
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(0), F.size(words) - size, F.lit(step)))
    return F.transform(
        F.coalesce(starts, F.array().cast("array<int>")),
        lambda at: F.struct(at.alias("at"), F.xxhash64(F.slice(words, at + 1, size)).alias("window")),
    )


def _searched(rows: DataFrame, id_column: str, size: int, step: int) -> DataFrame:
    """Windows of the rows' templates, and of their words in lower case: an exact copy may write names another way."""
    shapes = rows.select(id_column, template(F.col("words")).alias("shape"), F.transform("words", F.lower).alias("lower"))
    windows = F.concat(_windows(F.col("shape"), size, step), _windows(F.col("lower"), size, step))
    return shapes.select(id_column, F.explode(windows).alias("w")).select(id_column, "w.window", "w.at")


def _consistent(pairs: Column) -> Column:
    """Whether every slot value of the question stands for one value of the document, and the other way round."""
    distinct = F.array_distinct(F.transform(pairs, lambda p: F.struct(F.lower(p["ours"]).alias("ours"), F.lower(p["theirs"]).alias("theirs"))))
    count = F.size(distinct)
    return (count == F.size(F.array_distinct(F.transform(distinct, lambda p: p["theirs"])))) & (
        count == F.size(F.array_distinct(F.transform(distinct, lambda p: p["ours"])))
    )


def _identical(pairs: Column) -> Column:
    """The largest number of tokens in a row that are the same words, upper or lower case."""

    def longer(counts: Column, p: Column) -> Column:
        now = F.when(F.lower(p["ours"]) == F.lower(p["theirs"]), counts["now"] + 1).otherwise(0)
        return F.struct(now.alias("now"), F.greatest(counts["most"], now).alias("most"))

    return F.aggregate(pairs, F.struct(F.lit(0).alias("now"), F.lit(0).alias("most")), longer, lambda counts: counts["most"])


def _sentences(text: Column) -> Column:
    """The sentences and lines of a text as lower-case tokens joined by spaces."""
    return F.transform(F.split(text, r"[.!?;:\n\u2026\u3002\uff01\uff1f]+"), lambda part: F.lower(F.array_join(tokens(part), " ")))


def _short_leaks(docs: DataFrame, items: DataFrame, max_broadcast: int, alone: int = 2) -> DataFrame | None:
    """Places where all words of a short question stand in a row, upper or lower case; None without such questions.

    Questions of up to ``alone`` tokens count only as a sentence of their own.
    """
    sizes = items.groupBy(F.size("words").alias("n")).agg(F.count("*").alias("items")).collect()
    if not sizes:
        return None

    def joined(tokens: Column) -> Column:
        return F.lower(F.array_join(tokens, " "))

    def phrases(n: int) -> Column:
        starts = F.when(F.size("words") >= n, F.sequence(F.lit(1), F.size("words") - n + 1))
        return F.transform(F.coalesce(starts, F.array().cast("array<int>")), lambda at: joined(F.slice("words", at, n)))

    questions = items.select("item_id", joined(F.col("words")).alias("phrase"), F.size("words").alias("n_tokens"))
    if sum(row["items"] for row in sizes) <= max_broadcast:
        questions = F.broadcast(questions)
    searched = [phrases(row["n"]) for row in sizes if row["n"] > alone]
    if any(row["n"] <= alone for row in sizes):
        searched.append(F.filter(_sentences(F.col("text")), lambda x: F.size(F.split(x, " ")) <= alone))
    ours = docs.select("document", F.explode(F.array_distinct(F.concat(*searched))).alias("phrase"))
    return ours.join(questions, "phrase").select("document", "item_id", "n_tokens", F.lit(0).alias("n_changed"))


def _leaks(docs: DataFrame, benchmark: DataFrame, window: int = 8, evidence: int = 13, max_broadcast: int = 1_000_000) -> DataFrame:
    """The rows of ``find_leaks``, with id and text hash of each document as ``document``.

    Any run of a longer question covers one whole window among those that start at every n-th
    token of the document, for the n computed below, so only these are hashed
    and joined with all windows of the questions.
    """
    questions = benchmark.select(F.col("item_id"), tokens(whole("text")).alias("words")).filter(F.size("words") > 0)
    items = questions.filter(F.size("words") >= window)
    items = written(items, "benchmark-items")
    shortest = items.agg(F.min(F.size("words"))).first()[0] or window
    step = min(evidence, shortest) - window + 1
    sized = items.select(F.struct("item_id", F.size("words").alias("n")).alias("item"), "words")
    theirs = _searched(sized, "item", window, 1).withColumnRenamed("at", "their_at")
    n_windows = items.agg(2 * F.sum(F.size("words") - window + 1)).first()[0] or 0
    if n_windows <= max_broadcast:
        theirs = F.broadcast(theirs)

    words = docs.select(F.struct("doc_id", text_hash()).alias("document"), tokens(whole("text")).alias("words"))
    hits = _searched(words, "document", window, step).join(theirs, "window")
    places = written(hits.select("document", "item.item_id", "item.n", (F.col("at") - F.col("their_at")).alias("offset")).distinct(), "benchmark-places")

    ours = words.join(places, "document").select(
        "document", "item_id", "offset", F.slice("words", F.greatest("offset", F.lit(0)) + 1, F.col("n") + F.least("offset", F.lit(0))).alias("ours")
    )
    lined_up = ours.join(items, "item_id").select(
        "document", "item_id", "ours", F.slice("words", F.greatest(-F.col("offset"), F.lit(0)) + 1, F.size("words")).alias("theirs")
    )
    sides = lined_up.select("*", template(F.col("ours")).alias("our_shape"), template(F.col("theirs")).alias("their_shape"))

    def compared(pair: Column, at: Column) -> Column:
        same = pair["our_shape"].eqNullSafe(pair["their_shape"]) | F.lower(pair["ours"]).eqNullSafe(F.lower(pair["theirs"]))
        slot = pair["their_shape"].startswith("<")
        return F.struct(pair["ours"].alias("ours"), pair["theirs"].alias("theirs"), same.alias("same"), slot.alias("slot"), at.alias("at"))

    pairs = sides.select("document", "item_id", F.transform(F.arrays_zip("ours", "theirs", "our_shape", "their_shape"), compared).alias("pairs"))
    breaks = F.concat(F.array(F.lit(-1)), F.transform(F.filter("pairs", lambda p: ~p["same"]), lambda p: p["at"]), F.array(F.size("pairs")))
    between = F.transform(
        F.sequence(F.lit(1), F.size("breaks") - 1),
        lambda i: F.slice("pairs", F.get("breaks", i - 1) + 2, F.get("breaks", i) - F.get("breaks", i - 1) - 1),
    )
    runs = pairs.withColumn("breaks", breaks).select("document", "item_id", F.explode(between).alias("run"))
    lengths = items.select("item_id", F.least(F.size("words"), F.lit(evidence)).alias("enough"))
    slots = F.filter("run", lambda p: p["slot"])
    reworded = (2 * F.size(slots) <= F.size("run")) & _consistent(slots)
    found = (
        runs.join(lengths, "item_id")
        .filter((F.size("run") >= F.col("enough")) & (reworded | (_identical(F.col("run")) >= F.col("enough"))))
        .select("document", "item_id", F.size("run").alias("n_tokens"), F.size(F.filter(slots, lambda p: F.lower(p["ours"]) != F.lower(p["theirs"]))).alias("n_changed"))
    )
    texts = docs.select(F.struct("doc_id", text_hash()).alias("document"), whole("text").alias("text"), tokens(whole("text")).alias("words"))
    short = _short_leaks(texts, questions.filter(F.size("words") < window), max_broadcast)
    if short is not None:
        found = found.unionByName(short)
    best = F.max(F.struct(F.col("n_tokens"), (-F.col("n_changed")).alias("unchanged")))
    return found.groupBy("document", "item_id").agg(best["n_tokens"].alias("n_tokens"), (-best["unchanged"]).alias("n_changed"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 8, evidence: int = 13, max_broadcast: int = 1_000_000) -> DataFrame:
    """Find documents that hold benchmark questions, also with other numbers, names or units.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``. One row comes back per document and question found in it:
    ``doc_id``, ``item_id``, ``n_tokens`` (tokens in a row that agree as
    templates) and ``n_changed`` (slots among them with another value).

    A question is found where at least ``evidence`` tokens in a row, or the whole
    question if it is shorter, are the same words, in upper or lower case. It is also found where so many
    only agree as templates, if at least half of them are plain words and the
    slots are consistent: a value that the question repeats is repeated in the
    document too. Questions of fewer than ``window`` tokens are found where all
    their words stand in a row, unchanged, and those of one or two tokens only
    where they are a sentence or line of their own. Null texts hold and match
    nothing.
    """
    return _leaks(docs, benchmark, window, evidence, max_broadcast).select("document.doc_id", "item_id", "n_tokens", "n_changed")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with all its columns, without the documents that hold a benchmark question.

    Rows are told apart by ``doc_id`` and text: of rows with the same id, or
    none, only those go whose own text holds a question.
    """
    return without_documents(docs, _leaks(docs, benchmark).select("document.*"))
