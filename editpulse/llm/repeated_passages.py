"""Removal of passages that an earlier document holds already.

A passage is a window of ``length`` words; every word that such a window covers
goes.  Windows are compared by hash, and shuffling all of them would cost
several times the text, so documents first exchange two shorter summaries:

* chunks, cut where the words themselves say so.  A chunk that an earlier
  document has as well settles all its windows at once;
* anchors: of the short word groups inside a window, the one with the smallest
  hash.  Equal windows have equal anchors, so of the other windows only those
  whose anchor another document shares are exchanged.

Tasks compare what they hold at a time before they send anything.  However many
documents share a passage, each such slice sends it once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from editpulse.llm.encoding import slices_by_bytes
from editpulse.sources.tables import read_table

LENGTH = 13
ANCHOR_WORDS = 5
# Average number of windows in a chunk.
CHUNK_WINDOWS = 16


def group_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each ``size`` neighbouring words, given the hash of each word."""
    n = len(words) - size + 1
    mixed, factor = np.zeros(max(n, 0), np.uint64), 0x9E3779B97F4A7C15
    for i in range(size if n > 0 else 0):
        mixed = (mixed ^ words[i : i + n]) * np.uint64(factor)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def summaries(text: pa.StringScalar, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash and anchor of each window of ``length`` words, and the hash and size of each chunk of windows."""
    words = (text.as_py() or "").encode().split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    size = min(ANCHOR_WORDS, length)
    windows, groups = group_hashes(hashes, length), group_hashes(hashes, size)
    anchors = groups[: len(windows)]
    for i in range(1, length - size + 1):
        anchors = np.minimum(anchors, groups[i : i + len(windows)])
    cuts = 1 + np.flatnonzero((groups[1 : len(windows)] >> np.uint64(32)) % np.uint64(CHUNK_WINDOWS) == 0)
    edges = [0, *cuts.tolist(), len(windows)] if len(windows) else [0]
    raw = memoryview(windows.tobytes())
    chunks = np.array([xxhash.xxh64_intdigest(raw[8 * a : 8 * b]) for a, b in zip(edges, edges[1:])], np.uint64)
    return windows.view(np.int64), anchors.view(np.int64), chunks.view(np.int64), np.diff(edges)


def compare(hashes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row: whether a smaller document has its hash too, and the largest document that has it."""
    order = np.lexsort((docs, hashes))
    hashes, docs = hashes[order], docs[order]
    new = np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)]
    begin, group = np.flatnonzero(new), np.cumsum(new) - 1
    earlier, last = np.empty(len(docs), bool), np.empty(len(docs), np.int64)
    earlier[order] = docs > docs[begin][group]
    last[order] = docs[np.append(begin[1:], len(docs))[: len(begin)] - 1][group]
    return earlier, last


def batch_of(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], list(columns))


def remove_repeated(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` (the words left, joined by a space) for each row of ``docs(doc_id, text)``.

    A word goes if a window of ``length`` words over it also occurs in a
    document with a smaller ``doc_id``; repeats inside one document, and rows
    that repeat an id, don't count.  Null and empty texts have no words.  Rows
    without id keep all their words.  Other columns are ignored.
    """

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices_by_bytes(batch):
                found = []
                for text in part.column("text"):
                    _, anchors, chunks, _ = summaries(text, length)
                    found += [np.unique(anchors), np.unique(chunks)]
                sizes = [len(x) for x in found]
                ids = np.repeat(np.repeat(part.column("doc_id").to_numpy().astype(np.int64), 2), sizes)
                hashes = np.concatenate(found)
                known, last = compare(hashes, ids)
                yield batch_of(hash=hashes, doc_id=ids, chunk=np.repeat(np.arange(len(sizes)) % 2 == 1, sizes), known=known, last=last)

    def find_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices_by_bytes(batch):
                rows, starts, hashes, settled = [], [], [], []
                for row, (text, common) in enumerate(zip(part.column("text"), part.column("common"))):
                    windows, anchors, chunks, sizes = summaries(text, length)
                    common = common.values.to_numpy()
                    whole = np.repeat(np.isin(chunks, common), sizes)
                    start = np.flatnonzero(whole | np.isin(anchors, common))
                    rows.append(np.full(len(start), row))
                    starts.append(start)
                    hashes.append(windows[start])
                    settled.append(whole[start])
                row, start, hashes, known = map(np.concatenate, (rows, starts, hashes, settled))
                ids, versions = part.column("doc_id").to_numpy().astype(np.int64)[row], part.column("version").to_numpy()[row]
                known |= compare(hashes, ids)[0]
                # Neighbouring windows that are known to be repeated travel as one span.
                follows = np.append(False, known[1:] & known[:-1] & (row[1:] == row[:-1]) & (start[1:] == start[:-1] + 1))[: len(row)]
                begin = np.flatnonzero(~follows)
                end = start[np.append(begin[1:], len(row))[: len(begin)] - 1] + length
                yield batch_of(hash=hashes[begin], start=start[begin], end=end, doc_id=ids[begin], version=versions[begin], known=known[begin])

    def drop_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices_by_bytes(batch):
                rows = []
                for text, version, *spans in zip(*map(part.column, ("text", "version", "versions", "starts", "ends"))):
                    words = (text.as_py() or "").encode().split()
                    change = np.zeros(len(words) + 1, np.int64)
                    if spans[0].is_valid:
                        versions, starts, ends = (x.values.to_numpy() for x in spans)
                        own = versions == version.as_py()
                        np.add.at(change, starts[own], 1)
                        np.add.at(change, ends[own], -1)
                    kept = np.flatnonzero(np.cumsum(change)[:-1] == 0).tolist()
                    rows.append((len(words), len(words) - len(kept), b" ".join([words[i] for i in kept]).decode()))
                kinds = [pa.int64(), pa.int64(), pa.string()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))], ["doc_id", "n_words", "n_removed", "kept"])

    texts = docs.select("doc_id", "text", F.hash("text").alias("version"))
    with_id = texts.where("doc_id IS NOT NULL")
    # What a task knows already needs no company: spread by document, it can't crowd a partition.
    holders = Window.partitionBy("hash", F.when(F.col("known"), F.col("doc_id")))
    low = F.min("doc_id").over(holders)

    found = with_id.select("doc_id", "text").mapInArrow(summarize, "hash bigint, doc_id bigint, chunk boolean, known boolean, last bigint")
    common = found.withColumns({"low": low, "high": F.max("last").over(holders)}).where("known OR low < IF(chunk, doc_id, high)")
    marked = with_id.join(common.groupBy("doc_id").agg(F.collect_list("hash").alias("common")), "doc_id")

    windows = marked.mapInArrow(find_windows, "hash bigint, start bigint, end bigint, doc_id bigint, version int, known boolean")
    repeated = windows.withColumn("low", low).where("known OR low < doc_id")
    lists = [F.collect_list(column).alias(f"{column}s") for column in ("version", "start", "end")]
    # The same rows by the same key as in the join above, so Spark shuffles the texts once for both.
    joined = with_id.join(repeated.groupBy("doc_id").agg(*lists), "doc_id", "left")
    without_id = texts.where("doc_id IS NULL").selectExpr("*", "array(0) AS versions", "array(0L) AS starts", "array(0L) AS ends")
    return joined.union(without_id).mapInArrow(drop_words, "doc_id bigint, n_words bigint, n_removed bigint, kept string")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat earlier ones, and a digest of what is left."""
    left = remove_repeated(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
