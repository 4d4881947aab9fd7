"""Benchmark items that documents hold, whole or with small changes.

Documents are read in windows of each item's size.  A window and an item whose
SimHash fingerprints are near are compared shingle by shingle, counting repeats.
Windows lie at every place where enough of an item's shingles are near each other,
in any order: elsewhere none can be similar enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from editpulse.llm.staging import Stage
from editpulse.llm.text import let, split_words
from editpulse.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Fingerprints up to RADIUS bits apart agree in one of BLOCKS bytes up to RADIUS // BLOCKS bits.
BLOCKS = 8
RADIUS = 23

WINDOW = ["doc_id", "version", "start", "size"]


def shingles(words: Column) -> Column:
    """Hash of each run of ``SHINGLE_WORDS`` words."""
    hashes = F.transform(words, lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, SHINGLE_WORDS)]))
    return F.slice(hashes, 1, F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.lit(0)))


def with_fingerprint(rows: DataFrame, key: list[str]) -> DataFrame:
    """``key`` and the SimHash ``print`` of the column ``shingles``, as eight bytes."""
    bits = rows.select(*key, F.explode("shingles").alias("hash"))
    majority = [F.when(2 * F.sum(F.shiftrightunsigned("hash", b).bitwiseAND(F.lit(1))) > F.count("*"), 1 << b % 8).otherwise(0).alias(f"b{b}") for b in range(64)]
    counted = bits.groupBy(*key).agg(*majority)
    return counted.select(*key, F.array(*[sum((F.col(f"b{b}") for b in range(k, k + 8)), F.lit(0)) for k in range(0, 64, 8)]).alias("print"))


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Size, shingles and fingerprint of each item with ``SHINGLE_WORDS`` words or more."""
    items = benchmark.select("item_id", split_words(F.lower("text")).alias("words")).where(F.size("words") >= SHINGLE_WORDS)
    items = items.select("item_id", F.size("words").alias("size"), shingles(F.col("words")).alias("shingles"))
    return items.join(with_fingerprint(items.dropDuplicates(["item_id"]), ["item_id"]), "item_id")


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Leaks of ``benchmark(item_id, text)`` in ``docs(doc_id, text)``.

    One row per document, item and place: ``doc_id, item_id, start`` (word),
    ``n_words, similarity``, from the most similar of overlapping windows.  Letter case and white space don't matter.  Items
    under five words, null texts and rows without id give no leak, repeated
    rows give theirs once, and other columns are ignored.
    """
    return versioned_leaks(docs, benchmark).drop("version").distinct()


def versioned_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Like ``find_leaks``, with a ``version`` (hash of the text), as one ``doc_id`` may come with several texts."""
    items = Stage(benchmark_items(benchmark.where("item_id IS NOT NULL")), "benchmark-items").df
    # The planner sees the size of this table and sends it to all tasks, or sorts both sides if it is large.
    wanted = Stage(items.select("item_id", "size", F.explode(F.array_distinct("shingles")).alias("hash")), "benchmark-shingles").df
    texts = docs.where("doc_id IS NOT NULL").select("doc_id", F.xxhash64("text").alias("version"), "text")
    windows = Stage(lay_windows(texts, wanted), "windows").df

    hashed = texts.join(windows.select("doc_id", "version").distinct(), ["doc_id", "version"], "left_semi").dropDuplicates(["doc_id", "version"])
    hashed = hashed.select("doc_id", "version", let(split_words(F.lower("text")), shingles).alias("all"))
    window = F.slice("all", F.col("start") + 1, F.col("size") - SHINGLE_WORDS + 1)
    windows = Stage(hashed.join(windows, ["doc_id", "version"]).select(*WINDOW, window.alias("shingles")), "window-shingles").df

    byte = lambda c: F.posexplode(c).alias("block", "byte")
    near = F.filter(F.sequence(F.lit(0), F.lit(255)), lambda x: F.bit_count(x) <= RADIUS // BLOCKS)
    keys = items.select("item_id", "size", F.col("print").alias("item_print"), byte("print")).withColumn("byte", F.explode(F.transform(near, lambda x: x.bitwiseXOR(F.col("byte")))))
    distance = F.aggregate(F.zip_with("print", "item_print", lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda a, b: a + b)
    met = with_fingerprint(windows, WINDOW).select(*WINDOW, "print", byte("print")).join(keys, ["size", "block", "byte"])
    pairs = met.where(distance <= RADIUS).select(*WINDOW, "item_id").distinct()

    count = lambda rows, key, name: rows.select(*key, F.explode("shingles").alias("hash")).groupBy(*key, "hash").agg(F.count("*").alias(name))
    both = pairs.join(count(windows, WINDOW, "ours"), WINDOW).join(count(items.dropDuplicates(["item_id"]), ["item_id"], "theirs"), ["item_id", "hash"])
    common = both.groupBy(*WINDOW, "item_id").agg(F.sum(F.least("ours", "theirs")).alias("common"))
    sizes = windows.select(*WINDOW, (F.size("shingles") + F.col("size") - SHINGLE_WORDS + 1).alias("sizes"))
    found = common.join(sizes, WINDOW).withColumn("similarity", F.col("common") / (F.col("sizes") - F.col("common")))
    found = found.where(F.col("similarity") >= SIMILARITY)

    millionths = F.floor(F.col("start").cast("long") * 1_000_000 / F.col("size"))  # of a window
    overlapping = Window.partitionBy("doc_id", "version", "item_id").orderBy(millionths).rangeBetween(-999_999, 999_999)
    rank = F.struct("similarity", -F.col("start"))
    best = found.withColumn("best", F.max(rank).over(overlapping) == rank).where("best")
    return best.select("doc_id", "version", "item_id", "start", F.col("size").alias("n_words"), "similarity")


def lay_windows(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Places of item-sized windows in which enough shingles are ones of an item to be similar, whatever their order.

    Moving a window on to the next shared shingle loses none, so windows start at those, or end with the text.
    """
    hashed = texts.select("doc_id", "version", let(split_words(F.lower("text")), shingles).alias("all"))
    counted = hashed.select("doc_id", "version", F.size("all").alias("n"), "all")  # once for each text, not for each shingle
    placed = counted.select("doc_id", "version", "n", F.posexplode("all").alias("place", "hash"))
    shared = placed.join(wanted, "hash").groupBy("doc_id", "version", "n", "item_id", "size").agg(F.array_sort(F.collect_set("place")).alias("places"))
    full = F.col("size") - SHINGLE_WORDS + 1
    # a / (full + window - a) >= SIMILARITY, for a shared shingles
    least = F.ceil(SIMILARITY / (1 + SIMILARITY) * (full + F.least(full, "n")) - 1e-9).cast("int")
    shared = shared.select("*", full.alias("full"), least.alias("least")).where(F.size("places") >= F.col("least"))
    near = F.filter("places", lambda p, i: F.get("places", i + F.col("least") - 1) - p < F.col("full"))
    start = F.greatest(F.least("place", F.col("n") - F.col("full")), F.lit(0)).alias("start")
    return shared.select("*", F.explode(near).alias("place")).select("doc_id", "version", start, "size").distinct()


def drop_leaking(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` without a benchmark item, with all their columns; rows without id stay."""
    leaking = versioned_leaks(docs, benchmark).select(F.col("doc_id").alias("_leaking"), F.col("version").alias("_version")).distinct()
    return docs.join(leaking, (F.col("doc_id") == F.col("_leaking")) & (F.xxhash64(docs["text"]) == F.col("_version")), "left_anti")


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place where a document holds an item of the benchmark."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
