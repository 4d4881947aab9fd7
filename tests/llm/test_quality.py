"""Quality counts against plain Python, and the verdict on made-up prose and junk."""

import random
import re
from collections import Counter

import pytest

from editpulse.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(zip(words, words[1:], words[2:]))
    inside = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside), failed


def prose(seed, n=300):
    rng = random.Random(seed)
    common = quality.COMMON_WORDS["en"]
    words = [rng.choice(common) if rng.random() < 0.4 else "".join(rng.choices("etaoinshr", k=rng.randint(3, 9))) for _ in range(n)]
    return " ".join(words).capitalize() + "."


TEXTS = [
    None,
    "",
    " \t\n\n ",
    "a b a b a b a b",
    "x y z x y z",
    "é 𝒳 <b> #tag\r\n  x\n same\n same\n\nsame",
    "to be or not to be that is to be or not " * 40,
    "long " * 30_000,
    " ".join(str(i % 997) for i in range(20_000)),
    *[prose(i) for i in range(12)],
    prose(50).upper(),
    " | ".join(prose(51).split()),
]


@pytest.fixture(scope="module")
def judged(spark):
    rows = [(i, t, "en", i, "mine") for i, t in enumerate(TEXTS)] + [(100, prose(60), None, 0, None), (100, prose(60), "xx", 0, None), (None, prose(61), "en", 0, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, n_words int, kept string")
    measured = quality.measure(docs)
    return docs, quality.judge(measured, quality.language_references(measured)).collect()


def test_counts(judged):
    for row in judged[1]:
        q = row._quality
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words, q.base_failed) == counts(row.text)


def test_verdict(judged):
    kept = {row.text: row._quality.kept for row in judged[1]}
    assert all(kept[prose(i)] for i in [*range(12), 60, 61])
    assert not kept[TEXTS[-1]] and not kept[TEXTS[-2]] and not kept[None]


def test_rows_stay_as_they_are(judged):
    docs, rows = judged
    left = quality.drop_low_quality(docs)
    assert left.columns == docs.columns
    assert sorted(map(str, left.collect())) == sorted(str(r) for r in docs.collect() if {x.text: x._quality.kept for x in rows}[r.text])
    assert quality.drop_low_quality(docs.limit(0)).count() == 0


def test_columns_of_any_name(spark):
    """Input columns named like the measures neither clash nor get lost."""
    names = ["_n", "_quality", "_words", "_lang", "row", "a.b"]
    docs = spark.createDataFrame([(prose(1), "en", *names), ("short", "en", *names)], ["text", "lang", *names])
    assert [tuple(r) for r in quality.drop_low_quality(docs).collect()] == [(prose(1), "en", *names)]
