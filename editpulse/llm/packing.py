"""Packing documents into fixed-length training sequences with little padding."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.llm.encoding import load_encoder, slices_by_bytes, with_end
from editpulse.llm.staging import Stage
from editpulse.sources.tables import read_table

# The end id that closes each document.
END = 1
# Pieces packed together: enough for a few tenths of a per cent of padding, small enough for any task.
GROUP_PIECES = 4096

PIECES = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
PACKED = f"{PIECES}, sequence_id bigint, offset bigint"


def cut_pieces(docs: DataFrame, tokenizer_path: str, capacity: int) -> DataFrame:
    """Encode ``docs(doc_id, text)`` and cut each document every ``capacity`` ids.

    ``lot`` numbers the pieces of a task.  It tells equal pieces apart when
    they are dealt to groups.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer_path)
        lot = TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in slices_by_bytes(batch):
                rows = []
                ids, sizes = with_end(*encoder.encode(part.column("text")), END)
                raw, at = memoryview(ids.astype("<u4").tobytes()), 0
                for doc_id, total in zip(part.column("doc_id").to_pylist(), sizes.tolist()):
                    for start in range(0, total, capacity):
                        length = min(capacity, total - start)
                        piece = raw[4 * (at + start) : 4 * (at + start + length)]
                        rows.append((doc_id, start, length, zlib.crc32(piece), total, lot))
                        lot += 1
                    at += total
                columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "lot"])

    return docs.select("doc_id", "text").mapInArrow(cut, f"{PIECES}, lot bigint")


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece: longest first, each into the first bin with room.

    A tournament tree holds the room of all bins at its leaves and the larger
    room of two children above them, so the first bin with room is found by
    walking down once.
    """
    leaves = 1 << max(0, int(len(lengths) - 1).bit_length())
    room = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        need, node = int(lengths[i]), 1
        while node < leaves:
            node *= 2
            if room[node] < need:
                node += 1
        bins[i], offsets[i] = node - leaves, capacity - room[node]
        room[node] -= need
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Place every id of ``docs(doc_id, text)`` in a sequence of at most ``capacity`` ids.

    Each document is its token ids and an end id; one row per piece says where
    the piece lies.  Pieces are dealt at random to groups of about
    ``group_pieces``, whose number follows the input, and each group is packed
    on its own by first-fit decreasing.  A null or empty text is its end id
    alone.  Repeated rows and null ids are packed like any other row, other
    columns are ignored, and an empty table gives no pieces.
    """
    pieces = Stage(cut_pieces(docs, tokenizer_path, capacity), "pieces").df
    groups = max(1, -(-pieces.count() // group_pieces))

    def fill(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("lot", ignore_index=True)
        bins, offsets = first_fit_decreasing(group["length"].to_numpy(), capacity)
        return group.drop(columns=["lot", "group"]).assign(sequence_id=(int(group["group"].iloc[0]) << 32) + bins, offset=offsets)

    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("lot"), F.lit(groups)))
    return dealt.groupBy("group").applyInPandas(fill, PACKED)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 ids of the lower-casing word BPE vocabulary."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(read_table(spark, data_dir, "documents"), path)
