"""Toxicity scores from the nearest labelled examples.

Texts and examples are TF-IDF vectors over the terms that tell toxic examples
from others.  The nearest examples by cosine are found in an inverted index whose
postings are cut into blocks with their largest weight: blocks that can't hold one
of the nearest are never read, and the result is exact.  The neighbours' votes,
weighted by distance, are turned into the share of toxic texts that such votes mean.
"""

from __future__ import annotations

import math
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.llm.staging import Stage
from editpulse.llm.terms import count_terms, word_slices
from editpulse.llm.text import split_words
from editpulse.sources.tables import read_table

# Labelled texts of each kind that the index holds at most, and the terms it knows.
MOST_EXAMPLES = 10_000
MOST_TERMS = 2_000
# Log-likelihood ratio from which a term's tie to toxicity isn't chance, with a million terms to choose from.
SIGNIFICANT = 30.0
# How many times the odds of toxicity must change with the term; common words differ by less, if surely, in large samples.
TELLING_ODDS = 3.0
NEIGHBOURS = 15
# Examples whose largest weight of a term is kept together.
BLOCK = 64
# Added to every distance: no single neighbour outvotes all others.
SOFTNESS = 0.1
VOTE_LEVELS = 10

SCORES = "row string, vote double, n_terms int, evidence array<struct<doc_id:bigint,toxic:int,similarity:double>>"


def vectors(words: pa.Array, rows: np.ndarray, n_rows: int, terms: pa.Array, weights: np.ndarray) -> tuple[np.ndarray, ...]:
    """TF-IDF vectors of length one: where each row's entries start, their terms, and their values."""
    known = pc.index_in(words, value_set=terms)
    held = known.is_valid().to_numpy(zero_copy_only=False)
    pairs, n = np.unique(rows[held] * len(terms) + known.drop_null().to_numpy(), return_counts=True)
    row, term = np.divmod(pairs, max(1, len(terms)))
    value = (1 + np.log(n)) * weights[term]
    value /= np.sqrt(np.bincount(row, value**2, n_rows))[row]
    return np.searchsorted(row, np.arange(n_rows + 1)), term, value


class ExampleIndex:
    """Postings of each term by example number, with the largest weight of each block of examples."""

    def __init__(self, starts: np.ndarray, term: np.ndarray, value: np.ndarray, n_terms: int):
        self.size = len(starts) - 1
        self.blocks = -(-self.size // BLOCK)
        example = np.repeat(np.arange(self.size), np.diff(starts))
        order = np.lexsort((example, term))
        self.example, self.value = example[order], value[order]
        cell = term[order] * self.blocks + self.example // BLOCK
        self.cells = np.searchsorted(cell, np.arange(n_terms * self.blocks + 1))
        self.largest = np.zeros(n_terms * self.blocks)
        np.maximum.at(self.largest, cell, self.value)
        self.largest = self.largest.reshape(n_terms, self.blocks)

    def nearest(self, terms: np.ndarray, values: np.ndarray, k: int, leave: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples of largest cosine over zero, ties by number; example ``leave`` isn't considered."""
        bounds = values @ self.largest[terms]
        order = np.argsort(-bounds, kind="stable")
        order = order[bounds[order] > 0]
        examples, scores = np.zeros(0, np.int64), np.zeros(0)
        read, step = 0, max(1, k // 4)
        # A block whose bound lies under the k-th score so far can't change the result; rounding may cost the last digits.
        while read < len(order) and (len(scores) < k or bounds[order[read]] >= scores[-1] - 1e-9):
            found, similarity = self._score(terms, values, order[read : read + step])
            kept = found != leave
            examples, scores = np.concatenate([examples, found[kept]]), np.concatenate([scores, similarity[kept]])
            best = np.lexsort((examples, -scores.round(9)))[:k]
            examples, scores = examples[best], scores[best]
            read, step = read + step, step * 2
        return examples, scores

    def _score(self, terms: np.ndarray, values: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cells = (terms[:, None] * self.blocks + blocks).ravel()
        first, size = self.cells[cells], self.cells[cells + 1] - self.cells[cells]
        places = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
        found, which = np.unique(self.example[places], return_inverse=True)
        return found, np.bincount(which, self.value[places] * np.repeat(np.repeat(values, len(blocks)), size), len(found))


@dataclass
class Model:
    """What a task needs to score texts; its size is bounded by ``MOST_EXAMPLES`` and ``MOST_TERMS``."""

    terms: list[str]
    weights: np.ndarray
    index: ExampleIndex
    doc_ids: list[int]
    toxic: np.ndarray
    scale: np.ndarray
    # Share of toxic texts among all examples.
    usual: float
    # Share of toxic texts among those without any of the terms, and for each level of votes.
    unknown: float = 0.0
    shares: np.ndarray | None = None


def labelled_examples(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """At most ``most`` texts of each label: ``doc_id, toxic, scale, text``, each standing for ``scale`` labelled ones.

    A document labelled both ways counts as toxic, and one with several texts gives its first.
    Of texts that are copies of each other, or nearly, one is kept for each label: otherwise
    any word of a text that was copied often would seem to tell its label.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    known = Stage(known, "labels").df
    kinds = []
    for toxic in (0, 1):
        kind = known.where(F.col("toxic") == toxic)
        scale = max(1.0, kind.count() / most)
        kinds.append(kind.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).withColumn("scale", F.lit(scale)))
    chosen = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(kinds[0].union(kinds[1]), "doc_id")
    chosen = chosen.groupBy("doc_id", "toxic", "scale").agg(F.min("text").alias("text"))
    # Near copies share most runs of words, and so mostly the run with the smallest hash.
    words = F.col("words")
    runs = F.transform(words, lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)))
    runs = F.slice(runs, 1, F.greatest(F.size(words) - 2, F.lit(1)))
    chosen = chosen.select("*", F.inline(F.array(F.struct(split_words(F.lower("text")).alias("words")))))
    kept = chosen.groupBy("toxic", "scale", F.array_min(runs)).agg(F.min(F.struct("doc_id", "text")).alias("kept"))
    return kept.select("kept.doc_id", "toxic", "scale", "kept.text")


def telling_terms(examples: DataFrame, most: int) -> pd.DataFrame:
    """Terms whose share of documents differs between toxic and other examples by much and not by chance."""
    counts = count_terms(examples.select(F.col("toxic").cast("string").alias("toxic"), "text"), ["toxic"])
    in_toxic = F.coalesce(F.sum(F.when(F.col("toxic") == "1", F.col("docs"))), F.lit(0))
    by_term = counts.groupBy("term").agg(F.sum("docs").alias("docs"), in_toxic.alias("toxic"))
    total = by_term.where("term IS NULL").first()
    if total is None:
        return pd.DataFrame({"term": [], "idf": []})

    def surprise(seen, expected):
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    docs, toxic, share = F.col("docs"), F.col("toxic"), total.toxic / total.docs
    cells = [(toxic, share * docs), (docs - toxic, (1 - share) * docs)]
    cells += [(total.toxic - toxic, share * (total.docs - docs)), (total.docs - total.toxic - docs + toxic, (1 - share) * (total.docs - docs))]
    ratio = 2 * sum(surprise(seen, expected) for seen, expected in cells)
    odds = F.abs(F.log((toxic + 0.5) / (docs - toxic + 0.5) * ((total.docs - total.toxic + 0.5) / (total.toxic + 0.5))))
    telling = by_term.where("term IS NOT NULL").where(odds >= math.log(TELLING_ODDS))
    telling = telling.select("term", F.log(total.docs / docs).alias("idf"), ratio.alias("ratio"))
    return telling.where(F.col("ratio") >= SIGNIFICANT).orderBy(F.desc("ratio"), "term").limit(most).toPandas()


def neighbour_votes(texts: DataFrame, model: Model, leave_out: bool = False) -> DataFrame:
    """Score ``texts(row, text)`` by their nearest examples; ``leave_out`` skips the example that ``row`` numbers."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = pa.array(model.terms, pa.string())
        for batch in batches:
            for part, words, rows in word_slices(batch):
                starts, term, value = vectors(words, rows, len(part), terms, model.weights)
                names, votes, evidence = part.column("row").to_pylist(), [], []
                for name, start, end in zip(names, starts[:-1].tolist(), starts[1:].tolist()):
                    found, near = np.zeros(0, np.int64), np.zeros(0)
                    if start < end:
                        found, near = model.index.nearest(term[start:end], value[start:end], NEIGHBOURS, int(name) if leave_out else -1)
                    weight = model.scale[found] * near / (1 + SOFTNESS - near)
                    # One more vote for what is usual, so that a few far neighbours decide little.
                    votes.append(float((weight @ model.toxic[found] + model.usual) / (weight.sum() + 1)) if len(found) else None)
                    evidence.append([{"doc_id": model.doc_ids[i], "toxic": int(model.toxic[i]), "similarity": s} for i, s in zip(found[:3].tolist(), near[:3].tolist())])
                columns = [part.column("row"), pa.array(votes, pa.float64()), pa.array(np.diff(starts), pa.int32())]
                kind = pa.list_(pa.struct([("doc_id", pa.int64()), ("toxic", pa.int32()), ("similarity", pa.float64())]))
                yield pa.RecordBatch.from_arrays([*columns, pa.array(evidence, kind)], ["row", "vote", "n_terms", "evidence"])

    return texts.select("row", "text").mapInArrow(judge, SCORES)


def rising(shares: list[float], weights: list[float]) -> np.ndarray:
    """The nearest shares that never fall: neighbours out of order are averaged."""
    groups: list[list[float]] = []
    for share, weight in zip(shares, weights):
        groups.append([share, weight, 1])
        while len(groups) > 1 and groups[-2][0] > groups[-1][0]:
            (a, v, m), (b, w, n) = groups[-2:]
            groups[-2:] = [[(a * v + b * w) / (v + w), v + w, m + n]]
    return np.concatenate([np.full(n, share) for share, _, n in groups])


def train(docs: DataFrame, labels: DataFrame, most_examples: int = MOST_EXAMPLES, most_terms: int = MOST_TERMS) -> Model:
    """Build the example index from ``docs(doc_id, text)`` and ``labels(doc_id, toxic)``.

    ``most_examples`` bounds the examples of each label, chosen by a hash of
    their id.  Votes are calibrated on the examples themselves, each judged
    by the others.
    """
    examples = Stage(labelled_examples(docs, labels, most_examples), "examples").df
    telling = telling_terms(examples, most_terms)
    terms, weights = telling["term"].tolist(), telling["idf"].to_numpy(float)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, words, rows in word_slices(batch):
                starts, term, value = vectors(words, rows, len(part), pa.array(terms, pa.string()), weights)
                cut = lambda values: pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(values))
                columns = [part.column(name) for name in ("doc_id", "toxic", "scale")]
                yield pa.RecordBatch.from_arrays([*columns, cut(term), cut(value)], ["doc_id", "toxic", "scale", "terms", "weights"])

    rows = examples.mapInArrow(weigh, "doc_id bigint, toxic int, scale double, terms array<bigint>, weights array<double>").toPandas()
    # Examples with the same strongest term lie together, so that few blocks hold near ones.
    strongest = [int(t[np.argmax(w)]) if len(t) else -1 for t, w in zip(rows["terms"], rows["weights"])]
    rows = rows.assign(strongest=strongest).sort_values(["strongest", "doc_id"], ignore_index=True)
    joined = lambda column, kind: np.concatenate([np.zeros(0, kind), *rows[column]]).astype(kind)
    starts = np.cumsum([0, *map(len, rows["terms"])], dtype=np.int64)
    index = ExampleIndex(starts, joined("terms", np.int64), joined("weights", float), len(terms))
    toxic, scale = rows["toxic"].to_numpy(float), rows["scale"].to_numpy(float)
    model = Model(terms, weights, index, rows["doc_id"].tolist(), toxic, scale, float(toxic @ scale / max(1.0, scale.sum())))

    numbers = docs.sparkSession.createDataFrame([(d, str(i)) for i, d in enumerate(model.doc_ids)], "doc_id bigint, row string")
    judged = neighbour_votes(examples.join(numbers, "doc_id"), model, leave_out=True).join(numbers, "row").join(examples.drop("text"), "doc_id")
    level = F.when(F.col("vote") < 1, F.floor(F.col("vote") * VOTE_LEVELS)).when(F.col("vote") >= 1, VOTE_LEVELS - 1).cast("int").alias("level")
    counts = {r.level: (r.toxic, r.all) for r in judged.groupBy(level).agg(F.sum(F.col("scale") * F.col("toxic")).alias("toxic"), F.sum("scale").alias("all")).collect()}
    toxic, total = counts.get(None, (0.0, 0.0))
    model.unknown = toxic / total if total else 0.0
    # Each level starts from one text that is as often toxic as its votes say.
    middle = [(i + 0.5) / VOTE_LEVELS for i in range(VOTE_LEVELS)]
    seen = [counts.get(i, (0.0, 0.0)) for i in range(VOTE_LEVELS)]
    model.shares = rising([(t + m) / (n + 1) for (t, n), m in zip(seen, middle)], [n + 1 for _, n in seen])
    return model


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """Score each row of ``docs(doc_id, text)``: ``doc_id, score, evidence``.

    ``score`` is the chance that the text is toxic, from the text alone, and
    ``evidence`` lists the three nearest examples.  Texts without any telling
    term, null and empty ones among them, get the share of toxic texts among
    such examples and no evidence.  Other columns are ignored.
    """
    judged = neighbour_votes(docs.select(F.col("doc_id").cast("string").alias("row"), "text"), model)
    shares = [float(s) for s in model.shares]
    place = F.greatest(F.lit(0.0), F.least(F.col("vote") * VOTE_LEVELS - 0.5, F.lit(VOTE_LEVELS - 1.0)))
    below = F.floor(place).cast("int")
    low, high = F.get(F.lit(shares), below), F.get(F.lit(shares), F.least(below + 1, F.lit(VOTE_LEVELS - 1)))
    score = F.when(F.col("vote").isNull(), model.unknown).otherwise(low + (high - low) * (place - below))
    return judged.select(F.col("row").cast("bigint").alias("doc_id"), score.alias("score"), "evidence")


def held_out(doc_id) -> F.Column:
    """True for the fifth of all ids that is kept from training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; four fifths of the labels teach the model."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = train(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
