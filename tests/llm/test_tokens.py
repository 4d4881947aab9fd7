"""Token counts, packing and token files against direct encoding."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from editpulse.llm import encoding, packing, token_counts, token_files
from editpulse.session import fresh_path

FOLDER = os.environ["TOKENIZER_DIR"]
WORDS = os.path.join(FOLDER, "word_bpe_49k.json")

TEXTS = [
    "Hello there, it's a test.\nIt isn't long",
    None,
    "",
    " \t\n ",
    "A.B, c|d ~x <|ENDOFTEXT|> It'S",
    "a ¤ b ¤¤ c¤d <|endoftext|> x<|startoftext|>y",
    "é ́x É ß ΑΣ ΑΣ. 日本語 12 345",
    "word " * 5000 + "x" * 9000,
    "Hello there, it's a test.\nIt isn't long",
    "a. A, b.. ..c, é. é, 5. 5, It's. don't, x., <b. <B, . , <|endoftext|>. <|ENDOFTEXT|>, E\u0301a, ſ. K,",
]


@pytest.fixture()
def docs(spark):
    rows = [(i, t, "n", 7) for i, t in enumerate(TEXTS)] + [(3, "again", "n", 7), (None, "no id", None, None)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, start string, n_tokens int")


def direct(text):
    return Tokenizer.from_file(WORDS).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_encoders_equal_the_library(name):
    path = os.path.join(FOLDER, name)
    encoder = encoding.load_encoder(path)
    ids, sizes = encoder.encode(pa.array(TEXTS))
    ids = [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])]
    if name.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        want = [SentencePieceProcessor(model_file=path).encode(t or "") for t in TEXTS]
    else:
        want = [Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids for t in TEXTS]
    assert ids == want
    assert encoder.count(pa.array(TEXTS)).tolist() == [len(x) for x in want]


def test_long_texts_are_cut_without_effect():
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    text = "some words, and more: 12 of them \n" * 6000
    assert encoding.load_encoder(path).count(pa.array([text])).tolist() == [len(Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids)]


def test_word_cache_is_renewed(monkeypatch):
    monkeypatch.setattr(encoding, "CACHED_WORDS", 3)
    encoder = encoding.load_encoder(WORDS)
    for _ in range(3):
        assert encoder.count(pa.array(TEXTS)).tolist() == [len(direct(t)) for t in TEXTS]


def test_counts(docs):
    got = sorted(map(tuple, token_counts.count_tokens(docs, WORDS).collect()), key=str)
    want = [(r.doc_id, len((r.text or "").encode()), n := len(direct(r.text)), n > 2048) for r in docs.collect()]
    assert got == sorted(want, key=str)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert token_counts.count_tokens(none, WORDS).count() == packing.pack(none, WORDS).count() == 0
    token_files.write_token_files(none, WORDS, path := fresh_path(spark, "test"))
    assert token_files.read_token_files(spark, path).count() == 0


def test_packing_places_every_id_once(docs):
    rows = packing.pack(docs, WORDS, capacity=64, group_pieces=50).collect()
    left = {}
    for r in docs.collect():
        left.setdefault(r.doc_id, []).append(np.array([*direct(r.text), 1], "<u4"))
    found = {}
    for r in rows:
        found.setdefault(r.doc_id, []).append(r)
    for doc_id, texts in left.items():
        want = sorted((s, min(64, len(t) - s), zlib.crc32(t[s : s + 64].tobytes()), len(t)) for t in texts for s in range(0, len(t), 64))
        assert sorted((r.start, r.length, r.ids_crc32, r.doc_tokens) for r in found[doc_id]) == want
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64


def test_first_fit_decreasing_equals_a_plain_search():
    lengths = np.random.default_rng(0).integers(1, 100, 300)
    bins, offsets = packing.first_fit_decreasing(lengths, 100)
    room = []
    for i in np.argsort(-lengths, kind="stable"):
        b = next((b for b, r in enumerate(room) if r >= lengths[i]), len(room))
        room += [100] * (b == len(room))
        assert (bins[i], offsets[i]) == (b, 100 - room[b])
        room[b] -= lengths[i]


@pytest.mark.parametrize("sizes", [[], [0], [1], [4, 0, 5], [1000, 1, 2, 3, 4, 5]])
def test_number_coding_round_trip(sizes):
    n = sum(sizes)
    numbers = np.random.default_rng(n).integers(0, 2**32, n) >> np.random.default_rng(n + 1).integers(0, 32, n)
    control, data = token_files.encode_numbers(numbers, np.array(sizes, np.int64))
    assert [len(c) for c in control.to_pylist()] == [-(-size // 4) for size in sizes]
    assert token_files.decode_numbers(control, data, np.array(sizes, np.int64)).tolist() == numbers.tolist()
    if len(sizes) > 1:
        assert token_files.decode_numbers(control[1:], data[1:], np.array(sizes[1:])).tolist() == numbers[sizes[0] :].tolist()


def test_token_files_round_trip(spark, docs):
    token_files.write_token_files(docs, WORDS, path := fresh_path(spark, "test"))
    rows = token_files.read_token_files(spark, path).collect()
    want = [(r.doc_id, [*direct(r.text), 1]) for r in docs.collect()]
    assert sorted((str(r.doc_id), r.ids) for r in rows) == sorted((str(d), ids) for d, ids in want)
    rows.sort(key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 0, 1, 2, 3, 3, 4, 5, 6, 7, 8, 9]
    at = 0
    for r in rows:
        assert r.start == at
        at += len(r.ids)
