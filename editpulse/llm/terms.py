"""Lower-cased words of letters, split and counted per Arrow batch inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from editpulse.llm.encoding import slices_by_bytes

# What each byte of a text becomes: A-Z are lower-cased, other ASCII but a-z separates words.
# UTF-8 writes characters beyond ASCII in bytes over 127 only, so they stay whole.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
# Rows that a task holds back to add them up before they are shuffled.
PENDING_ROWS = 500_000


def letters_only(texts: pa.Array) -> pa.Array:
    """The texts with their words lower-cased and all else replaced by spaces (null: empty)."""
    texts = pc.fill_null(texts, "")
    _, offsets, data = texts.buffers()
    cleaned = pa.py_buffer(data.to_pybytes().translate(LETTERS) if data else b"")
    return pa.Array.from_buffers(texts.type, len(texts), [None, offsets, cleaned], offset=texts.offset)


def word_slices(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, pa.Array, np.ndarray]]:
    """Slices of a batch with a ``text`` column: the slice, all its words (some empty), and the row of each word."""
    column = batch.schema.get_field_index("text")
    for part in slices_by_bytes(batch.set_column(column, "text", letters_only(batch.column(column)))):
        lists = pc.ascii_split_whitespace(part.column("text"))
        yield part, lists.flatten(), np.repeat(np.arange(len(part)), np.diff(lists.offsets.to_numpy()))


def count_terms(docs: DataFrame, by: list[str]) -> DataFrame:
    """Partial counts of the words of ``docs(text, *by)``: ``*by, term, n, docs``.

    ``n`` counts occurrences and ``docs`` the rows that hold the term; add them
    up over rows of equal key.  Each task adds up its own before they leave it.
    The columns ``by`` are strings without nulls.  Every group also has a row
    with a null term, which counts its documents, with words or without.
    """
    keys = [*by, "term"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            for part, words, rows in word_slices(batch):
                pending.append(_count_slice(part, words, rows, by))
                if sum(map(len, pending)) > PENDING_ROWS:
                    added = _add_up(pending, keys)
                    if len(added) > PENDING_ROWS // 2:
                        yield from added.to_batches(max_chunksize=64_000)
                        added = added.slice(0, 0)
                    pending = [added]
        if pending:
            yield from _add_up(pending, keys).to_batches(max_chunksize=64_000)

    schema = ", ".join(f"{key} string" for key in keys) + ", n bigint, docs bigint"
    return docs.select(*by, "text").mapInArrow(count, schema)


def _count_slice(part: pa.RecordBatch, words: pa.Array, rows: np.ndarray, by: list[str]) -> pa.Table:
    group = np.zeros(len(part), np.int64)
    for name in by:
        codes = part.column(name).dictionary_encode().indices.to_numpy(zero_copy_only=False)
        group = group * (codes.max(initial=0) + 1) + codes
    _, first, group, size = np.unique(group, return_index=True, return_inverse=True, return_counts=True)

    coded = words.dictionary_encode()
    terms, term = coded.dictionary, coded.indices.to_numpy()
    real = pc.not_equal(terms, "").to_numpy(zero_copy_only=False)[term] if len(terms) else np.zeros(0, bool)
    pairs, n = np.unique(rows[real] * max(1, len(terms)) + term[real], return_counts=True)
    row, term = np.divmod(pairs, max(1, len(terms)))
    pairs, which = np.unique(group[row] * max(1, len(terms)) + term, return_inverse=True)
    at, term = np.divmod(pairs, max(1, len(terms)))

    rows = pa.array(np.concatenate([first[at], first]))
    columns = [part.column(name).take(rows) for name in by]
    columns.append(pa.concat_arrays([terms.take(pa.array(term)), pa.nulls(len(first), pa.string())]))
    occurrences = np.bincount(which, n, len(pairs)).astype(np.int64)
    columns += [np.concatenate([occurrences, size]), np.concatenate([np.bincount(which, minlength=len(pairs)), size])]
    return pa.table(columns, [*by, "term", "n", "docs"])


def _add_up(tables: list[pa.Table], keys: list[str]) -> pa.Table:
    added = pa.concat_tables(tables).group_by(keys, use_threads=False).aggregate([("n", "sum"), ("docs", "sum")])
    return added.rename_columns({"n_sum": "n", "docs_sum": "docs"}).select([*keys, "n", "docs"])
