"""Token counts of documents, to plan budgets and to find texts over a context length."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from editpulse.llm.encoding import load_encoder, slices_by_bytes
from editpulse.sources.tables import read_table

COUNTS = "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean"


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 2048) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: UTF-8 bytes, tokens, and whether they exceed ``limit``.

    Only lengths leave the Arrow function.  A null text counts as empty, and
    repeated rows and null ids are counted row by row.  Other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer_path)
        for batch in batches:
            for part in slices_by_bytes(batch):
                texts = part.column("text")
                n_tokens = pa.array(encoder.count(texts), pa.int64())
                n_bytes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
                columns = [part.column("doc_id").cast(pa.int64()), n_bytes, n_tokens, pc.greater(n_tokens, limit)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select("doc_id", "text").mapInArrow(count, COUNTS)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document with the lower-casing word BPE vocabulary."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(read_table(spark, data_dir, "documents"), path)
