"""Quality rules: length, repetition, and divergence from the language's usual text.

A document's share of each character class and of its language's commonest
words is compared with references by Jensen-Shannon distance.  The references
are medians over all documents of the language, so that junk below half of them
doesn't shift them.  Short texts stray by chance: none under ``MIN_WORDS`` words
is compared, and the allowed distance shrinks with the square root of the length.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.llm.staging import Stage
from editpulse.llm.text import SPACE, characters_left, let, split_words
from editpulse.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Allowed distance: the first number, plus the second over the square root of the words.
CHARACTER_DISTANCE = (0.08, 1.4)
WORD_DISTANCE = (0.1, 2.0)

# The nine commonest words of each language that has a reference.
COMMON_WORDS = {
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit"],
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "for"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du"],
}


def measure(docs: DataFrame, histograms_only: bool = False) -> DataFrame:
    """Add each row's counts and histograms, in columns whose names begin with ``_``.

    With ``histograms_only`` just what :func:`language_references` needs.
    """
    columns, text = docs.columns, F.coalesce("text", F.lit(""))
    docs = docs.withColumn("_words", split_words(F.col("text")))
    docs = docs.withColumn("_rest", F.regexp_replace(text, f"[\\p{{Ll}}{SPACE}]+", ""))
    hashes = F.transform("_words", lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2)))
    docs = docs.withColumns({
        "_n": F.size("_words").cast("long"),
        "_in_words": F.length(F.array_join("_words", "")).cast("long"),
        "_windows": F.slice(hashes, 1, F.greatest(F.size("_words") - 2, F.lit(0))),
        "_upper": characters_left(F.col("_rest"), "[^\\p{Lu}]+"),
        "_digits": characters_left(F.col("_rest"), "[^0-9]+"),
        "_symbols": characters_left(F.col("_rest"), "[^#*$%&|<>]+"),
        "_places": common_places(),
        "_lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]")),
    })
    rest = F.length("_rest")
    counts = [F.length(text) - F.col("_in_words"), F.col("_in_words") - rest, F.col("_upper"), F.col("_digits"), F.col("_symbols"), rest - F.col("_upper") - F.col("_digits") - F.col("_symbols")]
    share = lambda digit: F.try_divide(F.length("_places") - F.length(F.replace("_places", F.lit(digit), F.lit(""))), F.length("_places"))
    histograms = [
        F.col("_n"),
        F.array(*[F.try_divide(c, F.length(text)) for c in counts]).alias("_characters"),
        F.array(*[share(d) for d in "0123456789"]).alias("_common"),
    ]
    others = [
        F.col("_in_words"),
        F.col("_symbols"),
        repeated_words(F.col("_windows")).alias("_again"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("_dup_lines"),
    ]
    measures = F.struct(*histograms, *([] if histograms_only else others))
    # A generator's output is computed once: later filters aren't moved before it, which would repeat the work.
    return docs.select(*[F.col(f"`{c}`") for c in columns], F.inline(F.array(measures)))


def common_places() -> Column:
    """One digit for each word: its place among its language's common words, 0 for others."""
    common = F.create_map(*[x for lang, words in COMMON_WORDS.items() for x in (F.lit(lang), F.lit(words))])
    places = lambda words: F.transform("_words", lambda w: F.array_position(words, w).cast("string"))
    return F.array_join(let(F.element_at(common, F.coalesce("lang", F.lit(""))), places), "")


def repeated_words(windows: Column) -> Column:
    """Words inside a three-word window that is found twice or more, given the hash of each window.

    Each hash gives its low bits to the window's place, so that sorting plain
    numbers brings equal windows together.
    """
    room = F.pow(2.0, F.ceil(F.log2(F.size(windows) + 1.0))).cast("long")

    def count(room: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: h.bitwiseAND(-room).bitwiseOR(i.cast("long"))))
        same = lambda x, y: F.coalesce(x.bitwiseXOR(y) < room, F.lit(False)) & F.coalesce(x.bitwiseXOR(y) >= 0, F.lit(False))
        again = let(placed, lambda p: F.filter(p, lambda x, i: same(x, F.get(p, i + 1)) | same(x, F.get(p, i - 1))))
        words = F.transform(again, lambda x: let(x.bitwiseAND(room - 1), lambda at: F.array(at, at + 1, at + 2)))
        return F.size(F.array_distinct(F.flatten(words))).cast("long")

    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), let(room, count)).otherwise(F.lit(0).cast("long"))


def language_references(measured: DataFrame) -> DataFrame:
    """Per language of ``COMMON_WORDS`` the median share of each bin, over all documents long enough."""
    known = measured.where(F.col("lang").isin(*COMMON_WORDS) & (F.col("_n") >= MIN_WORDS))
    # Shares are rounded so that the exact median has a bounded number of values to count.
    median = lambda column, n: F.array(*[F.percentile(F.round(F.col(column)[i], 3), F.lit(0.5)) for i in range(n)])
    medians = known.groupBy("lang").agg(median("_characters", 6).alias("characters"), median("_common", 10).alias("common"))
    scaled = lambda c: F.transform(c, lambda x: F.try_divide(x, F.aggregate(c, F.lit(0.0), lambda a, b: a + b)))
    return medians.select(F.col("lang").alias("_lang"), scaled("characters").alias("_characters_ref"), scaled("common").alias("_common_ref"))


def jensen_shannon(p: str, q: str, bins: int) -> Column:
    """Jensen-Shannon distance (base 2, from 0 to 1) between two histograms."""
    def part(x: Column, m: Column) -> Column:
        return F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)

    terms = [part(F.col(a)[i], (F.col(p)[i] + F.col(q)[i]) / 2) for i in range(bins) for a in (p, q)]
    return F.sqrt(F.greatest(reduce(Column.__add__, terms) / 2, F.lit(0.0)))


def judge(measured: DataFrame, references: DataFrame) -> DataFrame:
    """Replace the columns of :func:`measure` by a struct ``_quality``: counts, distances and ``kept``."""
    columns = [c for c in measured.columns if c not in ("_n", "_in_words", "_symbols", "_characters", "_common", "_again", "_dup_lines")]
    docs = measured.join(F.broadcast(references), F.col("lang") == F.col("_lang"), "left")  # at most one row for each of COMMON_WORDS
    docs = docs.withColumn("_far", F.struct(jensen_shannon("_characters", "_characters_ref", 6).alias("characters"), jensen_shannon("_common", "_common_ref", 10).alias("words")))
    base_failed = (F.col("_n") < MIN_WORDS) | (100 * F.col("_again") > MAX_REPEATED_PERCENT * F.col("_n"))
    allowed = lambda limits: limits[0] + limits[1] / F.sqrt("_n")
    usual = (F.col("_far.characters") <= allowed(CHARACTER_DISTANCE)) & (F.col("_far.words") <= allowed(WORD_DISTANCE))
    quality = F.struct(
        F.col("_n").alias("n_words"),
        F.col("_in_words").alias("word_chars"),
        F.col("_symbols").alias("n_symbols"),
        F.col("_dup_lines").alias("n_dup_lines"),
        F.col("_again").alias("n_repeat_words"),
        base_failed.alias("base_failed"),
        (~base_failed & F.coalesce(usual, F.lit(True))).alias("kept"),
        F.col("_far.characters").alias("character_distance"),
        F.col("_far.words").alias("word_distance"),
    )
    return docs.select(*[F.col(f"`{c}`") for c in columns], quality.alias("_quality"))


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the quality rules, with all their columns.

    ``docs`` needs ``text`` and ``lang``.  A null text has no words and goes.
    Without a reference for its language (null, unknown, or no document long
    enough) only the length and repetition rules count.  Rows are judged one by
    one, so repeated rows and ids fare alike.  Other columns may have any name.
    """
    references = language_references(measure(docs.select("text", "lang"), histograms_only=True))
    measured = measure(docs.select(F.struct("*").alias("row"), "text", "lang"))
    return judge(measured, references).where("_quality.kept").select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, distances and verdict of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    measured = Stage(measure(docs).drop("text"), "quality").df
    return judge(measured, language_references(measured)).select("doc_id", "_quality.*")
