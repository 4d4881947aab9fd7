"""Near-duplicate documents by SimHash fingerprints within a few differing bits.

Every pair of fingerprints within the allowed distance is found.  Fingerprints
are cut into ``bits + 2`` blocks, of which two at least are equal in any such
pair, so pairs meet in the bucket of two equal blocks.  Inside a bucket they are
sorted by Gray rank, which puts fingerprints that share bits side by side.  Runs
of neighbours form the nodes of a hierarchical index; a node keeps the bits that
all its members share, and two nodes whose shared bits already differ too often
are dropped with all their members.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from editpulse.llm.encoding import slices_by_bytes
from editpulse.llm.staging import Stage
from editpulse.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
# Fingerprints of one bucket that a task compares; larger buckets are dealt out as pairs of tiles.
TILE = 4096
FAN_OUT = 8
NODE_PAIRS = 20_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the word shingles of a text, A-Z lower-cased; zero without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    last = min(shingle_words, len(words)) - 1
    counts, n = np.zeros(64, np.int64), len(words) - last
    for at in range(0, n, 1 << 16):
        spans = zip(starts[at : min(at + (1 << 16), n)].tolist(), ends[at + last :].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id``, ``version`` (a hash of the text) and ``print`` (the fingerprint as a signed number) of each row."""

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices_by_bytes(batch):
                prints = np.array([fingerprint(t.as_py(), shingle_words) for t in part.column("text")], np.uint64)
                yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), part.column("version"), pa.array(prints.view(np.int64))], ["doc_id", "version", "print"])

    return docs.select("doc_id", F.xxhash64("text").alias("version"), "text").mapInArrow(hash_texts, "doc_id bigint, version bigint, print bigint")


def gray_rank(value: Column) -> Column:
    """Place of a bit pattern in Gray order, as a signed number that sorts like it."""
    for shift in (1, 2, 4, 8, 16, 32):
        value = value.bitwiseXOR(F.shiftrightunsigned(value, shift))
    return value.bitwiseXOR(F.lit(-(2**63)))


def bucket_masks(bits: int) -> list[int]:
    """The bits of every two of ``bits + 2`` blocks, as signed numbers."""
    edges = [round(i * 64 / (bits + 2)) for i in range(bits + 3)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [(a | b) - ((a | b) >> 63 << 64) for a, b in combinations(blocks, 2)]


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after the members ``a[i]`` and ``b[i]`` are joined; each label is a member's smallest companion."""
    while (apart := labels[a] != labels[b]).any():
        a, b = a[apart], b[apart]
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        labels = labels.copy()
        np.minimum.at(labels, high, low)
        while (nearer := labels[labels] != labels).any():
            labels[nearer] = labels[labels[nearer]]
    return labels


def link_buckets(prints: np.ndarray, first: np.ndarray, bits: int) -> np.ndarray:
    """Label each fingerprint with the first member of its group within its bucket.

    ``prints`` are sorted by bucket and Gray rank; ``first`` holds where each bucket begins.
    """
    # Levels of the index from the fingerprints up: shared ones, shared zeros, and where each node's children begin.
    ones, zeros, children, roots = [prints], [~prints], [], first
    sizes = np.diff(np.append(first, len(prints)))
    while sizes.max(initial=0) > 1:
        groups = -(-sizes // FAN_OUT)
        offset = np.arange(groups.sum()) - np.repeat(np.cumsum(groups) - groups, groups)
        begin = np.repeat(roots, groups) + offset * FAN_OUT
        ones.append(np.bitwise_and.reduceat(ones[-1], begin))
        zeros.append(np.bitwise_and.reduceat(zeros[-1], begin))
        children.append(np.append(begin, len(ones[-2])))
        roots, sizes = np.cumsum(groups) - groups, groups
    labels = np.arange(len(prints))
    pending = [(len(children), roots, roots)]
    while pending:
        level, a, b = pending.pop()
        if len(a) > NODE_PAIRS:
            pending += [(level, a[:NODE_PAIRS], b[:NODE_PAIRS]), (level, a[NODE_PAIRS:], b[NODE_PAIRS:])][::-1]
            continue
        differing = (ones[level][a] & zeros[level][b]) | (zeros[level][a] & ones[level][b])
        near = np.bitwise_count(differing) <= bits
        a, b = a[near], b[near]
        if level == 0:
            labels = join_labels(labels, a, b)
        elif len(a):
            if level == 1:  # nodes that are linked as a whole already need no closer look
                low, high = np.minimum.reduceat(labels, children[0][:-1]), np.maximum.reduceat(labels, children[0][:-1])
                apart = (low[a] != high[a]) | (low[b] != high[b]) | (low[a] != low[b])
                a, b = a[apart], b[apart]
            edges = children[level - 1]
            i, j = np.divmod(np.arange(FAN_OUT * FAN_OUT), FAN_OUT)
            left, right = (edges[a][:, None] + i), (edges[b][:, None] + j)
            inside = (left < edges[a + 1][:, None]) & (right < edges[b + 1][:, None]) & (left <= right if level > 1 else left < right)
            pending.append((level - 1, left[inside], right[inside]))
    return labels


def near_links(distinct: DataFrame, bits: int, tile: int = TILE) -> DataFrame:
    """Links ``node, other`` that connect all fingerprints within ``bits`` differing bits.

    ``distinct`` has a ``node`` id for each ``print``.  Links of a bucket lead to
    its group's first member, so their number stays in proportion to the rows.
    """
    keys = F.explode(F.array(*[F.struct(F.lit(i).alias("blocks"), F.col("print").bitwiseAND(F.lit(m)).alias("value")) for i, m in enumerate(bucket_masks(bits))]))
    keyed = distinct.select("node", "print", keys.alias("key")).select("node", "print", "key.*")
    tiles = keyed.groupBy("blocks", "value").count().where(F.col("count") > tile).select("blocks", "value", F.ceil(F.col("count") / tile).alias("tiles"))
    # Every two tiles of a large bucket meet in a group of their own.
    own = F.pmod(F.xxhash64("print"), F.col("tiles"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1), lambda t: F.least(t, own) * F.col("tiles") + F.greatest(t, own))
    dealt = keyed.join(tiles, ["blocks", "value"], "left").withColumn("pair", F.explode(F.when(F.col("tiles").isNull(), F.array(F.lit(0).cast("long"))).otherwise(pairs)))

    def link_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def links(table: pa.Table) -> pa.RecordBatch:
            nodes, prints = table["node"].to_numpy(), table["print"].to_numpy().view(np.uint64)
            labels = link_buckets(prints, np.flatnonzero(starts(table)), bits)
            linked = labels != np.arange(len(labels))
            return pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(nodes[labels[linked]])], ["node", "other"])

        for batch in batches:
            held.append(batch)
            table = pa.Table.from_batches(held)
            begins = np.flatnonzero(starts(table))
            if len(begins) > 1:  # the last bucket may go on in the next batch
                yield links(table.slice(0, begins[-1]))
                held = table.slice(begins[-1]).combine_chunks().to_batches()
        if held:
            yield links(pa.Table.from_batches(held))

    def starts(table: pa.Table) -> np.ndarray:
        new = np.ones(table.num_rows, bool)
        new[1:] = False
        for column in ("blocks", "value", "pair"):
            values = table[column].to_numpy()
            new[1:] |= values[1:] != values[:-1]
        return new

    ordered = dealt.select("blocks", "value", "pair", "node", "print").repartition("blocks", "value", "pair").sortWithinPartitions("blocks", "value", "pair", gray_rank(F.col("print")))
    return ordered.mapInArrow(link_sorted, "node bigint, other bigint").distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: ``node, component``.

    Rounds of two steps move every link towards the smallest neighbour, until
    each component is a star around its smallest node.  Each round is a written
    table, so lineage stays short and lost executors cost little.
    """
    stage, before = Stage(links.where("node != other"), "links"), None
    while True:
        both = stage.df.union(stage.df.select("other", "node"))
        smallest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))
        large = both.join(smallest, "node").where("other > node").select(F.col("other").alias("node"), F.col("low").alias("other")).distinct()
        lowest = large.groupBy("node").agg(F.min("other").alias("low"))
        small = large.join(lowest, "node").select(F.col("other").alias("node"), F.col("low").alias("other")).where("node != other")
        following = Stage(small.union(lowest.select("node", "low")).distinct(), "links")
        stage.delete()
        stage = following
        state = stage.df.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            return stage.df.withColumnRenamed("other", "component")
        before = state


def print_groups(prints: DataFrame, bits: int) -> DataFrame:
    """``print, first, group`` for each distinct fingerprint of ``prints(doc_id, version, print)``.

    ``first`` is the smallest ``doc_id, version`` that has it, null if no row has
    an id.  Fingerprints are the nodes, as one ``doc_id`` may come with several texts.
    """
    distinct = prints.groupBy("print").agg(F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "version"))).alias("first"))
    found = components(near_links(distinct.where("first IS NOT NULL").select(F.col("print").alias("node"), "print"), bits))
    return distinct.join(found.withColumnRenamed("node", "print"), "print", "left").select("print", "first", F.coalesce("component", "print").alias("group"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for each row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over
    fingerprints at most ``bits`` bits apart.  Texts without words (null, empty)
    have fingerprint zero and link like others.  Repeated rows are returned as
    often as they come; rows without id take the smallest id of equal
    fingerprints, and null if there is none.  Other columns are ignored.
    """
    prints = Stage(fingerprints(docs, shingle_words), "fingerprints").df
    groups = print_groups(prints, bits)
    lowest = groups.groupBy("group").agg(F.min("first.doc_id").alias("component_id"))
    groups = groups.join(lowest, "group").select("print", "component_id")
    digits = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return prints.join(groups, "print").select("doc_id", digits.alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """One row of each group of near-duplicates, the one with the smallest ``doc_id``, with all columns.

    Of rows that repeat this ``doc_id`` and text one stays.  Rows without id are
    all kept, since nothing tells which of them a group could do without.  Other
    columns may have any name.
    """
    groups = print_groups(Stage(fingerprints(docs, shingle_words), "fingerprints").df, bits)
    first = groups.groupBy("group").agg(F.min("first").alias("first")).where("first IS NOT NULL").select("first.*", F.lit(True).alias("stays"))
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("version"))
    left = rows.join(first, ["doc_id", "version"], "left").where("doc_id IS NULL OR stays")
    turn = F.row_number().over(Window.partitionBy("doc_id", "version").orderBy("doc_id"))
    return left.withColumn("turn", turn).where("turn = 1 OR doc_id IS NULL").select("row.*")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
