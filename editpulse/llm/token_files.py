"""Token ids of a corpus in compact binary files.

Ids are replaced by their frequency rank, so the commonest need one byte.  Each
rank takes 1 to 4 bytes, little-endian; the byte counts are kept apart, four to
a control byte, two bits each, lowest bits first.  A folder of such files has

* ``documents``: Parquet rows of ``doc_id``, ``start`` (ids of all documents
  before this one), ``n_tokens``, ``control`` and ``data``, in ascending order
  of ``doc_id`` within each file and from shard to shard;
* ``ranks``: the token id of each rank.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.llm.encoding import load_encoder, slices_by_bytes, with_end
from editpulse.llm.staging import Stage
from editpulse.session import fresh_path
from editpulse.sources.tables import read_table

# The end id that closes each document.
END = 1
# Documents per output file, about 100 MB of coded ids.
FILE_DOCUMENTS = 100_000
MOST_FILES = 20_000

# Byte counts of the four numbers that each control byte describes.
WIDTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1).astype(np.uint8)
# Coded bytes that a task handles at once, a few million ids.
CODED_BYTES = 4 << 20


def encode_numbers(numbers: np.ndarray, sizes: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Control bytes and data bytes of each document's unsigned 32-bit numbers, which lie end to end."""
    numbers = numbers.astype("<u4")
    widths = 1 + (numbers > 0xFF) + (numbers > 0xFFFF).view(np.uint8) + (numbers > 0xFFFFFF).view(np.uint8)
    groups = -(-sizes // 4)  # control bytes describe four numbers of one document
    codes = np.zeros(4 * groups.sum(), np.uint8)
    codes[_places(groups, sizes)] = widths - 1
    control = codes.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8)
    data = numbers.view(np.uint8).reshape(-1, 4)[np.arange(4, dtype=np.uint8) < widths[:, None]]
    ends = np.concatenate([[0], np.cumsum(widths, dtype=np.int64)])[np.cumsum(sizes)]
    return _binary(control.astype(np.uint8), np.cumsum(groups)), _binary(data, ends)


def decode_numbers(control: pa.Array, data: pa.Array, sizes: np.ndarray) -> np.ndarray:
    """The numbers that :func:`encode_numbers` coded, those of all documents end to end."""
    widths = WIDTHS[_bytes(control)].reshape(-1)[_places(-(-sizes // 4), sizes)]
    starts = np.cumsum(widths, dtype=np.int64) - widths
    padded = np.concatenate([_bytes(data), np.zeros(3, np.uint8)])
    numbers = padded[starts].astype(np.uint32)
    for i in (1, 2, 3):
        longer = np.flatnonzero(widths > i)
        numbers[longer] |= padded[starts[longer] + i].astype(np.uint32) << np.uint32(8 * i)
    return numbers


def _places(groups: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Where each number lies if every document's numbers are padded to whole groups of four."""
    return np.repeat(4 * (np.cumsum(groups) - groups) - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _binary(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def _bytes(rows: pa.Array) -> np.ndarray:
    """The bytes of all rows of a binary column, end to end."""
    offsets = np.frombuffer(rows.buffers()[1], np.int32)[rows.offset : rows.offset + len(rows) + 1]
    return np.frombuffer(rows.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]


def coded_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of coded documents with all their numbers and how many each document has."""
    for batch in batches:
        for part in slices_by_bytes(batch, "data", CODED_BYTES):
            sizes = part.column("n_tokens").to_numpy()
            yield part, decode_numbers(part.column("control"), part.column("data"), sizes), sizes


def tokenized(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Coded token ids of each document, the end id last."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer_path)
        for batch in batches:
            for part in slices_by_bytes(batch):
                ids, sizes = with_end(*encoder.encode(part.column("text")), END)
                columns = [part.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()), *encode_numbers(ids, sizes)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "control", "data"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id bigint, n_tokens bigint, control binary, data binary")


def ids_by_frequency(coded: DataFrame) -> np.ndarray:
    """Token ids from the commonest to the rarest, counted over all documents.

    The result has at most as many entries as the vocabulary.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for _, ids, _ in coded_slices(batches):
            found = np.bincount(ids, minlength=len(total))
            found[: len(total)] += total
            total = found
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen], pa.int64())], ["id", "n"])

    counts = coded.select("n_tokens", "control", "data").mapInArrow(count, "id bigint, n bigint")
    ranked = counts.groupBy("id").agg(F.sum("n").alias("n")).toPandas().sort_values(["n", "id"], ascending=[False, True])
    return ranked["id"].to_numpy(np.uint32)


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str) -> None:
    """Write the ids of ``docs(doc_id, text)`` to the folder ``path``.

    A null or empty text has its end id alone.  Null ids come first, and
    documents of the same id keep one place each, next to each other.  Other
    columns are ignored.  An empty table gives empty files.
    """
    spark = docs.sparkSession
    stage = Stage(tokenized(docs, tokenizer_path), "token-ids")
    ids = ids_by_frequency(stage.df)
    spark.createDataFrame(list(enumerate(ids.tolist())), "rank bigint, id bigint").coalesce(1).write.parquet(f"{path}/ranks")
    rank_of = np.zeros(int(ids.max(initial=0)) + 1, np.uint32)
    rank_of[ids] = np.arange(len(ids), dtype=np.uint32)

    # Shards are ranges of doc_id; each becomes one file. Only their bounds and totals reach the driver.
    files = min(MOST_FILES, max(spark.sparkContext.defaultParallelism, -(-stage.df.count() // FILE_DOCUMENTS)))
    shares = [i / files for i in range(1, files)]
    bounds = sorted(set(stage.df.agg(F.percentile_approx("doc_id", shares, 100 * files)).first()[0] or [])) if shares else []
    shard = F.size(F.filter(F.lit(bounds), lambda b: b <= F.col("doc_id"))) if bounds else F.lit(0)
    sharded = stage.df.withColumn("shard", F.when(F.col("doc_id").isNull(), 0).otherwise(shard))
    totals = dict(sharded.groupBy("shard").agg(F.sum("n_tokens")).collect())
    first = np.cumsum([0, *(totals.get(i, 0) for i in range(len(bounds) + 1))]).tolist()

    def recode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = None
        for part, ids, sizes in coded_slices(batches):
            start = first[part.column("shard")[0].as_py()] if start is None else start
            starts = start + np.cumsum(sizes) - sizes
            start += int(sizes.sum())
            columns = [part.column("doc_id"), pa.array(starts, pa.int64()), part.column("n_tokens"), *encode_numbers(rank_of[ids], sizes)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "control", "data"])

    ordered = sharded.repartitionById(len(bounds) + 1, F.col("shard").cast("int")).sortWithinPartitions("doc_id", "n_tokens", "control", "data")
    coded = ordered.mapInArrow(recode, "doc_id bigint, start bigint, n_tokens bigint, control binary, data binary")
    coded.write.option("compression", "zstd").parquet(f"{path}/documents")
    stage.delete()


def read_ids(spark: SparkSession, path: str, summarize, schema: str) -> DataFrame:
    """Decode the files in ``path``; ``summarize(doc_id, start, ids)`` makes the row of a document."""
    ids = spark.read.parquet(f"{path}/ranks").toPandas().sort_values("rank")["id"].to_numpy(np.uint32)
    names = [field.split()[0] for field in schema.split(", ")]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, ranks, sizes in coded_slices(batches):
            texts = np.split(ids[ranks], np.cumsum(sizes)[:-1])
            rows = map(summarize, part.column("doc_id").to_pylist(), part.column("start").to_pylist(), texts)
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows])

    return spark.read.parquet(f"{path}/documents").mapInArrow(decode, schema)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The token ids of each document, as written: ``doc_id, start, ids``."""
    return read_ids(spark, path, lambda doc_id, start, ids: (doc_id, start, ids.tolist()), "doc_id bigint, start bigint, ids array<bigint>")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and describe each document's ids."""
    path = fresh_path(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), path)
    return read_ids(
        spark,
        path,
        lambda doc_id, start, ids: (doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())),
        "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    )
