"""How far each source's vocabulary lies from the other sources and from its language.

Every source's word counts are a column over the language's vocabulary.  The
vocabulary is reordered so that equal counts meet, each column is run-length
encoded, and two sources are compared over the intersections of their runs:
one term for each piece, times its length.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from editpulse.llm.staging import Stage
from editpulse.llm.terms import count_terms
from editpulse.sources.tables import read_table

# A term belongs to a language's vocabulary if this many of its documents hold it.
MIN_DOCS = 10
TOP_TERMS = 10
# Counts (terms times sources) that one task compares at once.
BLOCK_CELLS = 4_000_000

# Share of a term in parts of 10^9, two occurrences added to each; decimals keep it exact at any size.
SHARE = "1L + (1000000000BD * ({n} + 2)) div greatest({total} + 2 * terms, 1)"
DIVERGENCE = "((p - q) * (p - q)) div (p + q)"
PAIRS = "lang string, source string, item string, value bigint"


def vocabulary(docs: DataFrame, min_docs: int) -> DataFrame:
    """Per language its terms in ``min_docs`` documents or more, each with ``counts(source, n)``.

    A null term counts the documents of each source instead.  The rows of one
    term are as many as its sources.
    """
    named = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    # One shuffle serves both aggregations.
    counts = count_terms(named, ["lang", "source"]).repartition("lang", "term")
    counts = counts.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("counts"))
    return terms.where((F.col("docs") >= min_docs) | F.col("term").isNull()).select("lang", "term", "counts")


def compare_block(shares: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """Divergence of each pair of sources over one block of a language's vocabulary.

    ``shares(term, source, p)`` holds the terms that a source has, and
    ``sources(lang, source, rare)`` the share of those it lacks.
    """
    sources = sources.sort_values("source", ignore_index=True)
    term, terms = pd.factorize(shares["term"])
    table = np.tile(sources["rare"].to_numpy(np.int64)[:, None], len(terms))
    table[pd.Index(sources["source"]).get_indexer(shares["source"]), term] = shares["p"]

    # Few distinct values first: equal counts then lie together over the longest stretches.
    distinct = [len(np.unique(column)) for column in table]
    table = table[:, np.lexsort(table[np.argsort(distinct)[::-1]])]
    runs = []
    for column in table:
        starts = np.flatnonzero(np.diff(column, prepend=-1))
        runs.append((starts, column[starts]))

    lang, names, rows = sources["lang"].iloc[0], sources["source"].tolist(), []
    for i, j in combinations(range(len(runs)), 2):
        (a, p), (b, q) = runs[i], runs[j]
        starts = np.union1d(a, b)
        p, q = p[np.searchsorted(a, starts, "right") - 1], q[np.searchsorted(b, starts, "right") - 1]
        lengths = np.diff(starts, append=len(terms))
        rows.append((lang, names[i], names[j], int(((p - q) ** 2 // (p + q) * lengths).sum())))
    return pd.DataFrame(rows, columns=["lang", "source", "item", "value"], dtype=object)


def divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Compare the sources of ``docs(lang, source, text)`` within each language.

    Returns ``lang, source, part, item, value, rank``.  Part ``pair`` gives the
    divergence from every other source of the language, part ``term`` the
    ``top_terms`` terms that a source uses more than its language does, each
    ranked from 1 by value, then item.  Nulls count as empty strings, repeated rows count each
    time, other columns are ignored, and an empty table gives no rows.  A
    source without terms is compared like any other.
    """
    terms = Stage(vocabulary(docs, min_docs), "vocabulary").df
    rows = terms.select("lang", "term", F.inline("counts"))
    used = F.when(F.col("term").isNotNull(), F.col("n")).otherwise(0)
    sources = rows.groupBy("lang", "source").agg(F.sum(used).alias("source_total"))
    size = F.count("term").cast("decimal(20,0)").alias("terms")
    words = F.when(F.col("term").isNotNull(), F.aggregate("counts", F.lit(0).cast("long"), lambda a, c: a + c["n"])).otherwise(0)
    languages = terms.groupBy("lang").agg(size, F.sum(words).alias("lang_total"))
    sources = Stage(sources.join(languages, "lang").withColumn("rare", F.expr(SHARE.format(n=0, total="source_total"))), "sources").df

    shares = terms.where("term IS NOT NULL").select("lang", "term", words.alias("lang_n"), F.inline("counts")).join(sources, ["lang", "source"])
    shares = shares.withColumn("p", F.expr(SHARE.format(n="n", total="source_total"))).withColumn("q", F.expr(SHARE.format(n="lang_n", total="lang_total")))
    own = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr(DIVERGENCE).alias("value"))

    in_lang = Window.partitionBy("lang")
    blocks = F.greatest(F.ceil(F.col("terms") * F.count("*").over(in_lang) / BLOCK_CELLS), F.lit(1)).cast("int")
    sized = sources.withColumn("blocks", blocks)
    block = F.pmod(F.xxhash64("term"), F.col("blocks")).cast("int").alias("block")
    dealt = shares.join(sized.select("lang", "blocks").distinct(), "lang").select("lang", "term", "source", "p", block)
    everywhere = sized.select("lang", "source", "rare", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    compared = dealt.groupBy("lang", "block").cogroup(everywhere.groupBy("lang", "block")).applyInPandas(compare_block, PAIRS)
    both = compared.union(compared.select("lang", "item", "source", "value"))
    pairs = both.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", rank).union(own.select("*", rank).where(F.col("rank") <= top_terms))


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergence between the sources of all documents."""
    return divergence(read_table(spark, data_dir, "documents"))
