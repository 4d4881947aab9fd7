"""Personal data in made-up texts, against plain regular expressions."""

import random
import re

import numpy as np
from itertools import product

from editpulse.llm import personal_data as pd

PATTERNS = [
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(re.sub("[ -]", "", m)) <= 19 and pd.passes_luhn(re.sub("[ -]", "", m))),
    (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub("[^0-9]", "", m)) <= 15),
]


def plain(text):
    return sorted((m.start(), kind, m.end()) for kind, (p, holds) in enumerate(PATTERNS) for m in re.finditer(p, text) if holds(m[0]))


def test_known_formats():
    rng = random.Random(4)
    parts = ["a", "b.c", "@", "@x.y", ".", "-", " ", "+1", "(017) ", "555", "-7713", "1.2.3.4", "256", "4111111111111111", "4111 1111 1111 1111", "0", "\n", "é", "𝒳"]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        assert pd.known_formats(text) == plain(text), text
    for text in ("1" * 200_000, "a" * 200_000 + "@", "+1 " * 50_000, "a@b." * 50_000):  # long texts take no longer than their length asks for
        pd.known_formats(text)


def test_message_passing_is_exact_on_a_tree():
    rng = np.random.default_rng(0)
    own, pairs, weights = rng.normal(size=(4, 4)), np.array([[0, 1], [1, 2], [1, 3]]), np.array([0.5, 2.0, 1.0])
    exact = np.zeros((4, 4))
    for labels in product(range(4), repeat=4):
        score = sum(own[i, x] for i, x in enumerate(labels)) + sum(w for (a, b), w in zip(pairs, weights) if labels[a] == labels[b])
        for i, x in enumerate(labels):
            exact[i, x] += np.exp(score)
    assert np.allclose(pd.propagate(own, pairs, weights), exact / exact.sum(axis=1, keepdims=True), atol=1e-3)


TEXT = "Call +1 (217) 555-7713 or write to jo@mail.example.com. Once more: 217.555.7713, order 9807915762804491 of 2024."


def test_documents(spark):
    rows = [(1, TEXT, 0, "x"), (2, None, 5, "x"), (3, "", 0, "x"), (4, "clean text 12345678 12345678", 28, None), (None, TEXT, 0, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_chars bigint, spans string")
    got = {r.doc_id: r for r in pd.find_personal_data(docs, pd.train(docs)).collect()}
    assert [s.kind for s in got[1].known] == ["phone", "email"]
    assert [TEXT[s.start : s.end] for s in got[1].spans] == ["+1 (217) 555-7713", "jo@mail.example.com", "217.555.7713"]
    assert got[None].spans == got[1].spans and not got[2].spans and not got[3].spans and not got[4].spans
    masked = pd.mask_personal_data(docs)
    assert masked.columns == docs.columns
    want = "Call <phone> or write to <email>. Once more: <phone>, order 9807915762804491 of 2024."
    assert {r.doc_id: (r.text, r.n_chars) for r in masked.collect()} == {1: (want, len(want)), None: (want, len(want)), 2: (None, None), 3: ("", 0), 4: rows[3][1:3]}
    assert pd.mask_personal_data(docs.limit(0)).count() == 0


def test_other_spellings_in_a_large_corpus(spark):
    """Plain numbers in other documents, however many, do not hide another spelling of a known one.  All are made up."""
    many = TEXT + " Or 217.555.7713 again." * 40
    docs = spark.createDataFrame([(1, TEXT), (2, many)], "doc_id bigint, text string")
    plain = spark.range(10, 20_010).selectExpr("id AS doc_id", "concat('part ', 2000000000 + id * 7919, ' in stock') AS text")
    model = pd.train(docs.union(plain))
    for near in (model["near"], 0.0, 2.0):
        got = {r.doc_id: r.spans for r in pd.find_personal_data(docs, model | {"near": near}).collect()}
        assert [TEXT[s.start : s.end] for s in got[1]] == ["+1 (217) 555-7713", "jo@mail.example.com", "217.555.7713"]
        assert sum(many[s.start : s.end] == "217.555.7713" for s in got[2]) == 41
    between = "Parts 2000007919, 217.555.7713 and 2000015838. Call +1 (217) 555-7713."
    assert len(pd.personal_spans(between, model | {"near": 2.0})[1]) == 2


def test_neighbours_count_without_repeated_numbers():
    """A number between two phones has the same label whether or not unrelated numbers repeat.  All are made up."""
    lengths = np.zeros((21, 4))
    lengths[:, 1:3] = np.log(pd.RAREST)
    text = "+1 (217) 555-7713, 217 555 8824, +1 (217) 555-9935"
    for near, n in ((0.0, 2), (1.0, 2), (1.3, 3), (2.0, 3)):
        for rest in ("", " and words" * 30 + " 12345678" + " and words" * 30 + " 12345678"):
            spans = pd.personal_spans(text + rest, {"near": near, "lengths": lengths})[1]
            assert sum(end <= len(text) for _, _, end in spans) == n, (near, rest)


def test_addresses_spelled_out():
    """Other spellings of an address that the text has in full are personal too.  All are made up."""
    model = {"near": 0.0, "lengths": np.zeros((21, 4))}
    spellings = ["jo (at) mail.example.com", "Jo[AT]mail[dot]example[dot]com", "jo at mail dot example dot com", "jo @ mail.example.com", "jo@mail (dot) example.com"]
    for spelling in spellings:
        for text in (f"Write to {spelling}. Or jo@mail.example.com, now.", f"jo@mail.example.com at home, {spelling}"):
            known, spans = pd.personal_spans(text, model)
            assert len(known) == 1
            assert pd.mask(text, spans) == text.replace(spelling, "<email>").replace("jo@mail.example.com", "<email>")
        for text in (f"Write to {spelling}.", f"{spelling}, not al@mail.example.com or jo@example.com"):
            known, spans = pd.personal_spans(text, model)
            assert known == spans
    for part in (" ", "a", " at ", "a at a.", "(at)", "a dot ", "a@", "@ "):  # long texts take no longer than their length asks for
        pd.personal_spans("jo@mail.example.com " + part * 50_000, model)
