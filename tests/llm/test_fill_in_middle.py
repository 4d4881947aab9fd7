"""Fill-in-the-middle: boundaries against a regular expression, and exact round trips."""

import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from editpulse.llm import fill_in_middle as FM

PATTERNS = {"token": r"[A-Za-z]+|[^A-Za-z]", "line": r"(?s)[^\n]*\n|[^\n]+", "character": r"(?s)."}
# Made-up texts, some odd: markers, wide characters, newlines at the ends, one very long.
TEXTS = [None, "", "a", "Hello, wörld! 😀x", "\n\nab\ncd\n", "has <S> inside", "<", "<P", "x" * 70, "ab 1\n" * 40_000] + [f"word{i} and\tmore <b>{i}" for i in range(60)]


@given(symbols=st.lists(st.integers(0, 7), max_size=200))
def test_ranks_count_symbols(symbols):
    matrix = FM.WaveletMatrix(np.array(symbols, np.uint8), 3)
    places = np.arange(len(symbols) + 1)
    for symbol in range(8):
        assert matrix.rank(symbol, places).tolist() == [symbols[:i].count(symbol) for i in places]


@pytest.mark.parametrize("unit", PATTERNS)
def test_cuts_and_restores(spark, unit):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "no id", "x"), (3, TEXTS[3], "x")], "doc_id long, text string, output string").coalesce(2)
    split = FM.fill_in_middle(docs, unit)
    rows = split.select("*", FM.restore(split.output, split.form).alias("restored")).collect()
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        text = "no id" if row.doc_id is None else TEXTS[row.doc_id] or ""
        units = re.findall(PATTERNS[unit], text)
        digest = sha256(f"1:{'' if row.doc_id is None else row.doc_id}".encode()).hexdigest()
        h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
        a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
        prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
        assert (row.n, row.restored) == (len(units), text)
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
            assert (row.form, row.output, row.prefix_chars, row.middle_chars) == ("plain", text, None, None)
        else:
            forms = {"spm": f"<S>{suffix}<P>{prefix}<M>{middle}", "psm": f"<P>{prefix}<S>{suffix}<M>{middle}"}
            assert row.form == ("spm" if h[3] % 100 < 20 else "psm") and row.output == forms[row.form]
            assert (row.prefix_chars, row.middle_chars) == (len(prefix), len(middle))


def test_empty_table(spark):
    assert FM.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).collect() == []
