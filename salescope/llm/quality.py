"""Quality rules for documents: repetition, and distance from the language's usual text.

A document's characters and its language's common words are counted as histograms. The same
histograms over all documents of that language, but for those that fail the plain rules, are
the reference. Jensen-Shannon distance compares the two; texts too short for a steady histogram
are not judged by it. The common words are those that stand in most documents of a language,
so any language of the corpus has its own.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.tables import corpus_table, saved

MIN_WORDS = 50
# A text fails with more than this percentage of words in repeated three-word windows.
MAX_REPEAT_PERCENT = 50
# Texts with fewer words are not compared by characters, or by common words.
MIN_WORDS_CHARACTERS = 50
MIN_WORDS_COMMON = 200
# Largest Jensen-Shannon distance (0 to 1) from the language's histogram.
MAX_CHARACTER_DISTANCE = 0.33
MAX_COMMON_DISTANCE = 0.65

# Words in each language's list, and the words tracked at once to find them.
COMMON_WORDS = 12
TRACKED_WORDS = 10_000
_SPACE = r"\x20\x09-\x0D"
# Classes counted among what is neither a lower-case ASCII letter nor white space.
_CHARACTER_CLASSES = {"upper": "A-Z", "digit": "0-9", "symbol": "#*$%&|<>", "mark": ".,;:!?'\"()-"}
_DOCUMENT = ("row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeated_words(words: str) -> Column:
    """Words inside three-word windows that the text holds at least twice.

    Each window is one number: a hash above, its place in the low bits. Sorting brings equal
    windows together; their places, sorted, give the words they cover.
    """
    # The place needs this many bits; the rest, at least 40 in a text of 16 million words, is hash.
    bits = f"length(bin(size({words})))"
    windows = F.expr(
        f"if(size({words}) < 3, array(), sort_array(transform(sequence(0, size({words}) - 3), "
        f"i -> shiftleft(xxhash64({words}[i], {words}[i + 1], {words}[i + 2]), {bits}) | i)))"
    )
    return windows


def common_words(documents: DataFrame) -> DataFrame:
    """For each ``language``, null included, the words that most of its documents hold, as ``listed``.

    A word is written in letters alone and counts once a document, so long or repetitive texts
    weigh no more than others. The summary of a task has a fixed size, whatever the vocabulary.
    """
    words = F.filter(F.array_distinct(F.split(F.lower(F.col("text").cast("string")), f"[{_SPACE}]+")), lambda word: word.rlike(r"^\p{L}+\z"))
    held = documents.select(F.col("lang").cast("string").alias("language"), F.explode(words).alias("word"))
    top = F.call_function("approx_top_k", F.col("word"), F.lit(COMMON_WORDS), F.lit(TRACKED_WORDS))
    return held.groupBy("language").agg(top.alias("top")).select("language", F.sort_array("top.item").alias("listed"))


def measured(documents: DataFrame, listed: DataFrame) -> DataFrame:
    """Each row as ``row``, with the counts of its text; a null text has no words.

    ``listed`` is the result of :func:`common_words`.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = documents.select(F.struct("*").alias("row"), text.alias("text"))
    rows = rows.join(listed, F.col("row.lang").cast("string").eqNullSafe(F.col("language")), "left").drop("language")
    words = F.filter(F.split("text", f"[{_SPACE}]+"), lambda word: word != "")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))
    other = F.regexp_replace("text", f"[a-z{_SPACE}]+", "")
    rows = rows.select(
        "row", "listed", words.alias("words"), lines.alias("lines"), other.alias("other"),
        F.length(F.regexp_replace("text", f"[{_SPACE}]+", "")).alias("word_chars"),
    )
    count = {name: F.length(F.regexp_replace("other", f"[^{kind}]+", "")) for name, kind in _CHARACTER_CLASSES.items()}
    rows = rows.select(
        "row", "listed", "words", "word_chars",
        F.size("words").alias("n_words"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.length("other").alias("n_other"),
        F.expr("length(bin(size(words)))").alias("bits"),
        _repeated_words("words").alias("windows"),
        *(counted.alias(name) for name, counted in count.items()),
    )
    # Neighbours with equal hashes are repeated windows.
    places = F.expr(
        "sort_array(transform(filter(windows, (w, i) -> "
        "(i > 0 and shiftright(w, bits) = shiftright(windows[i - 1], bits)) or "
        "(i < size(windows) - 1 and shiftright(w, bits) = shiftright(windows[i + 1], bits))), "
        "w -> w - shiftleft(shiftright(w, bits), bits)))"
    )
    common = F.filter(F.transform("words", F.lower), lambda word: F.array_contains("listed", word))
    rows = rows.select(
        "row", "n_words", "word_chars", F.col("symbol").alias("n_symbols"), "n_dup_lines", places.alias("places"),
        F.array(
            F.col("word_chars") - F.col("n_other"),
            F.col("n_other") - reduce(add, map(F.col, _CHARACTER_CLASSES)),
            *_CHARACTER_CLASSES,
        ).alias("characters"),
        common.alias("common"),
        "listed",
    )
    covered = F.expr("aggregate(transform(places, (p, i) -> if(i = size(places) - 1, 3, least(3, places[i + 1] - p))), 0L, (a, b) -> a + b)")
    counts = F.expr("transform(listed, word -> size(filter(common, w -> w = word)))")
    return rows.select(
        "row",
        *(F.col(name).cast("long") for name in _DOCUMENT[1:5]),
        covered.alias("n_repeat_words"),
        F.col("characters").cast("array<long>").alias("characters"),
        counts.cast("array<long>").alias("common"),
    ).withColumn(
        "base_failed",
        (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_PERCENT),
    )


def shannon_distance(left: str, right: str) -> Column:
    """Jensen-Shannon distance of two histograms, 0 to 1; null if either is null or empty."""
    def shares(name: str) -> str:
        return f"transform({name}, x -> x / nullif(aggregate({name}, 0L, (a, b) -> a + b), 0))"

    part = "if({0} = 0, 0, {0} * log2(2 * {0} / (p + q)))"
    divergence = f"aggregate(zip_with({shares(left)}, {shares(right)}, (p, q) -> {part.format('p')} + {part.format('q')}), 0D, (a, b) -> a + b)"
    half = F.expr(divergence) / 2
    # Rounding may leave equal histograms just below zero.
    return F.sqrt(F.when(half < 0, F.lit(0.0)).otherwise(half))


def _references(rows: DataFrame) -> DataFrame:
    """The summed histograms of every language over the rows that pass the plain rules."""
    sizes = {"characters": 2 + len(_CHARACTER_CLASSES), "common": COMMON_WORDS}
    sums = [F.sum(F.get(name, F.lit(i))).alias(f"{name}_{i}") for name, size in sizes.items() for i in range(size)]
    summed = rows.where(~F.col("base_failed")).groupBy(F.col("row.lang").alias("language")).agg(*sums)
    arrays = [
        F.filter(F.array(*(f"{name}_{i}" for i in range(size))), lambda total: total.isNotNull()).alias(f"usual_{name}")
        for name, size in sizes.items()
    ]
    return summed.select("language", *arrays)


def judged(documents: DataFrame, columns: list[str]) -> DataFrame:
    """Each row's named columns as ``row``, its counts, ``base_failed`` and ``kept``.

    ``documents`` has ``text`` and ``lang``. Documents without a language are compared with each
    other. A language without a single word is compared by characters alone. Repeated rows are judged alike; columns named like a count do no harm.
    """
    rows = measured(documents, saved(common_words(documents), "common_words"))
    carried = F.struct(*(F.col("row")[name].alias(name) for name in dict.fromkeys([*columns, "lang"])))
    rows = saved(rows.withColumn("row", carried), "measured")
    usual = saved(_references(rows), "references")
    far_characters = shannon_distance("characters", "usual_characters") > MAX_CHARACTER_DISTANCE
    far_common = shannon_distance("common", "usual_common") > MAX_COMMON_DISTANCE
    diverged = ((F.col("n_words") >= MIN_WORDS_CHARACTERS) & F.coalesce(far_characters, F.lit(False))) | (
        (F.col("n_words") >= MIN_WORDS_COMMON) & F.coalesce(far_common, F.lit(False))
    )
    return rows.join(usual, F.col("row.lang").eqNullSafe(F.col("language")), "left").withColumn(
        "kept", ~F.col("base_failed") & ~diverged
    )


def good_documents(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that the rules keep, unchanged."""
    return judged(documents, documents.columns).where("kept").select("row.*").select(documents.columns)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counts and the verdict of every document of the corpus."""
    verdicts = judged(corpus_table(spark, data_dir, "documents"), ["doc_id"])
    return verdicts.select("row.doc_id", *_DOCUMENT[1:], "base_failed", "kept")
