"""Fill-in-the-middle training texts: a document's middle moves to its end, marked.

Where words, lines or characters begin is looked up in a wavelet matrix over the
character classes of many texts at once: ranks count the units before a place, and
bisection on ranks finds the place before which a number of units lies.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.llm.encoding import slices_by_bytes
from editpulse.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKERS = f"{PREFIX}|{SUFFIX}|{MIDDLE}"
# Per cent of documents left plain, and per cent of the others whose suffix comes first.
PLAIN, SUFFIX_FIRST = 10, 20

# Classes of characters, and those that begin a unit: a word of ASCII letters or any other character, a line, a character.
INNER_LETTER, FIRST_LETTER, OTHER, AFTER_NEWLINE_LETTER, AFTER_NEWLINE_OTHER = range(5)
UNITS = {
    "token": (FIRST_LETTER, OTHER, AFTER_NEWLINE_LETTER, AFTER_NEWLINE_OTHER),
    "line": (AFTER_NEWLINE_LETTER, AFTER_NEWLINE_OTHER),
    "character": tuple(range(5)),
}
SPLIT = "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"


class BitRanks:
    """A bit sequence that tells how many ones lie before any place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little")
        self.words = packed.view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def ones(self, place: np.ndarray) -> np.ndarray:
        word, bit = place >> 6, (place & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << bit) - np.uint64(1)))


class WaveletMatrix:
    """Ranks of each symbol of a sequence: one bit sequence per binary digit, zeros sorted before ones."""

    def __init__(self, symbols: np.ndarray, digits: int):
        self.levels = []
        for digit in reversed(range(digits)):
            bits = (symbols >> digit) & 1
            self.levels.append((digit, BitRanks(bits), int(len(bits) - bits.sum())))
            symbols = np.concatenate([symbols[bits == 0], symbols[bits == 1]])

    def rank(self, symbol: int, place: np.ndarray) -> np.ndarray:
        """How often ``symbol`` occurs before each place."""
        start, end = np.zeros_like(place), place
        for digit, ranks, zeros in self.levels:
            if symbol >> digit & 1:
                start, end = zeros + ranks.ones(start), zeros + ranks.ones(end)
            else:
                start, end = start - ranks.ones(start), end - ranks.ones(end)
        return end - start


class Boundaries:
    """Unit boundaries of several texts that lie end to end in ``points`` (code points)."""

    def __init__(self, points: np.ndarray, starts: np.ndarray, unit: str):
        lower = points | 32
        letter = (lower >= 97) & (lower <= 122)
        inner, fresh = np.zeros(len(points), bool), np.zeros(len(points), bool)
        inner[1:] = letter[1:] & letter[:-1]
        fresh[1:] = points[:-1] == 10
        at = starts[starts < len(points)]
        inner[at], fresh[at] = False, True
        classes = np.where(letter, np.where(inner, INNER_LETTER, FIRST_LETTER), OTHER)
        classes[fresh] = np.where(letter[fresh], AFTER_NEWLINE_LETTER, AFTER_NEWLINE_OTHER)
        self.matrix, self.opening = WaveletMatrix(classes.astype(np.uint8), 3), UNITS[unit]

    def before(self, place: np.ndarray) -> np.ndarray:
        """How many units begin before each place."""
        return sum(self.matrix.rank(symbol, place) for symbol in self.opening)

    def locate(self, count: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Where unit ``count`` (from 0, over all texts) begins, at ``high`` if none does between the two places."""
        while (low < high).any():
            middle = (low + high) // 2
            beyond = self.before(np.minimum(middle + 1, high)) > count
            low, high = np.where(beyond | (low == high), low, middle + 1), np.where(beyond, middle, high)
        return low


def _draws(doc_id: int | None, seed: int) -> list[int]:
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def _split(part: pa.RecordBatch, unit: str, seed: int) -> pa.RecordBatch:
    texts = part.column("text").to_pylist()
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(lengths)
    starts = ends - lengths
    boundaries = Boundaries(np.frombuffer("".join(texts).encode("utf-32-le"), "<u4"), starts, unit)
    first = boundaries.before(starts)
    n = boundaries.before(ends) - first
    draws = np.array([_draws(doc_id, seed) for doc_id in part.column("doc_id").to_pylist()], np.int64).reshape(-1, 4)
    cuts = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
    one, two = (boundaries.locate(first + cut, starts, ends) - starts for cut in cuts.T)

    marked = pc.match_substring_regex(part.column("text"), MARKERS).to_numpy(zero_copy_only=False)
    plain = (lengths == 0) | marked.astype(bool) | (draws[:, 2] % 100 >= 100 - PLAIN)
    forms = np.where(plain, "plain", np.where(draws[:, 3] % 100 < SUFFIX_FIRST, "spm", "psm"))
    outputs = []
    for text, form, a, b in zip(texts, forms.tolist(), one.tolist(), two.tolist()):
        prefix, suffix = PREFIX + text[:a], SUFFIX + text[b:]
        outputs.append(text if form == "plain" else (suffix + prefix if form == "spm" else prefix + suffix) + MIDDLE + text[a:b])
    places = [pa.array(place, pa.int64(), mask=plain) for place in (one, two - one)]
    columns = [part.column("doc_id").cast(pa.int64()), pa.array(n, pa.int64()), pa.array(forms.tolist(), pa.string()), *places, pa.array(outputs, pa.string())]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(docs: DataFrame, unit: str = "token", seed: int = 1) -> DataFrame:
    """Rearrange each row of ``docs(doc_id, text)``: ``doc_id, n, form, prefix_chars, middle_chars, output``.

    A text of ``n`` units is cut at two of its unit boundaries, drawn from
    ``seed`` and its id, so repeated rows get equal cuts.  ``psm`` is ``<P>``prefix
    ``<S>``suffix ``<M>``middle, ``spm`` has the suffix first, and ``plain`` texts stay
    as they are: a share of all, empty ones, and those that hold a marker
    already.  A null text counts as empty and a null id draws like an empty
    one.  Units are tokens (a run of ASCII letters, or one other character),
    lines or characters.  Other columns are ignored.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices_by_bytes(batch):
                yield _split(part, unit, seed)

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(split, SPLIT)


def restore(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` rearranged."""
    parts = F.split(output, MARKERS, -1)
    part = lambda i: F.get(parts, F.lit(i))
    return F.when(form == "psm", F.concat(part(1), part(3), part(2))).when(form == "spm", F.concat(part(2), part(3), part(1))).otherwise(output)


def document_fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged, with digests of the result and of the text restored from it."""
    split = fill_in_middle(read_table(spark, data_dir, "documents"))
    restored = restore(F.col("output"), F.col("form"))
    return split.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))
