"""Token ids of whole texts, computed per Arrow batch inside tasks.

Most words of a corpus repeat, and a tokenizer that drops white space encodes
each white-space-separated word on its own.  Such texts are therefore split at
white space and every distinct word is encoded once, in batches; ids of a text
are the ids of its words in order.  Tokenizers that keep white space encode
texts whole, except that long texts are cut where no token can span the cut.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Distinct words remembered from slice to slice (about 60 MB).
CACHED_WORDS = 1_000_000
# Words that go through one encoding.
LINE_WORDS = 500
# Bytes of text handled at once inside a task.
SLICE_BYTES = 8 << 20
# A cut before a space between two ASCII letters never falls inside a token.
SAFE_CUT = re.compile(r"(?<=[A-Za-z])(?= [A-Za-z])")
LONG_TEXT = 1 << 16


def slices_by_bytes(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into consecutive slices of about ``size`` bytes of a column, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = (np.cumsum(sizes, dtype=np.int64) - sizes) // size
    edges = np.flatnonzero(np.diff(part, prepend=-1)) if len(part) else np.array([], int)
    for start, end in zip(edges, [*edges[1:], len(part)]):
        yield batch.slice(start, end - start)


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs ``values[start : start + size]``, end to end."""
    shift = np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
    return values[shift + np.arange(len(shift))]


class WordEncoder:
    """Encodes with a tokenizer that drops white space: each distinct word once."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
        # Plain ASCII needs no Unicode normalisation; where case doesn't matter, lower-casing is all that is left of it.
        self.plain = None
        if ids("Some WORDS, it's 12") == ids("some words, it's 12"):
            self.plain = type(tokenizer).from_str(tokenizer.to_str())
            self.plain.normalizer = None
        self.stops = all(ids(f"word{stop}") == ids("word") + ids(stop) for stop in ".,")
        # A separator word whose single token no other word can yield.
        self.mark = next((mark for mark in "|~^¤" if len(ids(mark)) == 1), None)
        self.mark_id = ids(self.mark)[0] if self.mark else None
        self._forget()

    def _forget(self) -> None:
        self.known = pa.array([], pa.string())
        self.ids, self.starts, self.sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and how many each has (null: none)."""
        parts, per_text = self._parts(texts)
        sizes = self.sizes[parts]
        return gather(self.ids, self.starts[parts], sizes), self._per_text(sizes, per_text)

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of ids of each text (null: none)."""
        parts, per_text = self._parts(texts)
        return self._per_text(self.sizes[parts], per_text)

    @staticmethod
    def _per_text(sizes: np.ndarray, per_text: np.ndarray) -> np.ndarray:
        total, ends = np.concatenate([[0], np.cumsum(sizes)]), np.cumsum(per_text)
        return total[ends] - total[ends - per_text]

    def _parts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The numbers in ``known`` of the parts of the texts, and how many parts each text has.

        A word is two parts: itself, and a full stop or comma after its last letter if the tokenizer splits there.
        """
        lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = lists.flatten().dictionary_encode()
        words, n = coded.dictionary, len(coded.dictionary)
        if self.plain:
            words = pc.if_else(pc.and_not(pc.string_is_ascii(words), pc.match_substring(words, "<")), pc.ascii_lower(words), words)
        if self.stops:
            stopped = pc.match_substring_regex(words, "[A-Za-z][.,]$")
            stops = pc.if_else(stopped, pc.utf8_slice_codeunits(words, -1), "")
            words = pa.concat_arrays([pc.if_else(stopped, pc.utf8_slice_codeunits(words, 0, -1), words), stops])
        numbers = self._numbers(words)
        parts = numbers.reshape(-1, n)[:, coded.indices.to_numpy()]
        return parts.ravel("F"), np.diff(lists.offsets.to_numpy()) * len(parts)

    def _numbers(self, words: pa.Array) -> np.ndarray:
        if len(self.known) > CACHED_WORDS:
            self._forget()
        coded = words.dictionary_encode()
        numbers = pc.index_in(coded.dictionary, value_set=self.known)
        new = numbers.is_null().to_numpy(zero_copy_only=False)
        numbers = pc.fill_null(numbers, 0).to_numpy().astype(np.int64)
        numbers[new] = self._learn(coded.dictionary.filter(pa.array(new)))
        return numbers[coded.indices.to_numpy()]

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Encode words and add them to ``known``; their numbers there."""
        alone = pc.equal(words, "")
        if self.mark:
            alone = pc.or_(alone, pc.match_substring(words, self.mark))
        else:
            alone = pc.or_(alone, True)
        # These are lower-cased already; special strings keep their case, so words that may hold one aren't.
        plain = pc.and_not(pc.and_(pc.string_is_ascii(words), bool(self.plain)), pc.or_(alone, pc.match_substring(words, "<")))
        numbers = np.zeros(len(words), np.int64)
        other = pc.invert(pc.or_(alone, plain))
        for mask, encode in ((alone, self._encode_alone), (plain, self._encode_plain), (other, self._encode_joined)):
            group = words.filter(mask)
            numbers[mask.to_numpy(zero_copy_only=False)] = len(self.known) + np.arange(len(group))
            ids, sizes = encode(group)
            self.known = pa.concat_arrays([self.known, group])
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
            self.ids, self.sizes = np.concatenate([self.ids, ids]), np.concatenate([self.sizes, sizes])
        return numbers

    def _encode_alone(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [x.ids for x in self.tokenizer.encode_batch_fast(words.to_pylist(), add_special_tokens=False)]
        return np.array([i for x in ids for i in x], np.uint32), np.array([len(x) for x in ids], np.int64)

    def _encode_plain(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return self._encode_joined(words, self.plain)

    def _encode_joined(self, words: pa.Array, tokenizer=None) -> tuple[np.ndarray, np.ndarray]:
        """Many words go through one encoding, between separators."""
        edges = pa.array([*range(0, len(words), LINE_WORDS), len(words)], pa.int32())
        lines = pc.binary_join(pa.ListArray.from_arrays(edges, words), f" {self.mark} ").to_pylist() if len(words) else []
        found = [np.zeros(0, np.uint32)]
        for at in range(0, len(lines), 128):
            for encoding in (tokenizer or self.tokenizer).encode_batch_fast(lines[at : at + 128], add_special_tokens=False):
                found += [np.array(encoding.ids, np.uint32), np.array([self.mark_id], np.uint32)]
        ids = np.concatenate(found)
        ends = np.flatnonzero(ids == self.mark_id)
        return ids[ids != self.mark_id], np.diff(ends, prepend=-1) - 1


class TextEncoder:
    """Encodes whole texts; ``cut`` allows long texts to be cut at safe boundaries."""

    def __init__(self, encode_batch, cut: bool):
        self.encode_batch = encode_batch
        self.cut = cut

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and how many each has (null: none)."""
        parts = [list(self._parts(text or "")) for text in texts.to_pylist()]
        ids = [np.array(x, np.uint32) for x in self.encode_batch([p for text in parts for p in text])]
        ends = np.cumsum([0, *map(len, ids)])[np.cumsum([0, *map(len, parts)])]
        return np.concatenate([np.zeros(0, np.uint32), *ids]), np.diff(ends)

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of ids of each text (null: none)."""
        return self.encode(texts)[1]

    def _parts(self, text: str) -> Iterator[str]:
        start = 0
        while self.cut and len(text) - start > LONG_TEXT and (found := SAFE_CUT.search(text, start + LONG_TEXT)):
            yield text[start : found.start()]
            start = found.start()
        yield text[start:]


def with_end(ids: np.ndarray, sizes: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Close each text's ids with ``end``."""
    longer = sizes + 1
    closed = np.full(longer.sum(), end, np.uint32)
    last = np.zeros(len(closed), bool)
    last[np.cumsum(longer) - 1] = True
    closed[~last] = ids
    return closed, longer


def load_encoder(path: str) -> WordEncoder | TextEncoder:
    """The encoder for a tokenizer file: ``.json`` of tokenizers, ``.model`` of sentencepiece.

    Nothing is truncated, padded or added; special strings inside texts are
    handled as each library does by default.
    """
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_file=path)
        return TextEncoder(lambda texts: processor.encode(texts, num_threads=1), cut=False)

    import os

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    if ids("some words, \t here") == ids("some") + ids("words,") + ids("here") and not ids(" \n"):
        return WordEncoder(tokenizer)
    return TextEncoder(lambda texts: [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)], cut=True)
