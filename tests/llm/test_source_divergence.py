"""Source divergence against exact arithmetic in plain Python."""

import re
from collections import Counter

from editpulse.llm import source_divergence as SD
from editpulse.llm.terms import count_terms

WORDS = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
# Made-up texts with odd letters, hot words, an empty source and one without text.
DOCS = [("en", f"s{i % 4}", f"The thé-THE x{'yz'[i % 2]} É{i % 3} w" + " the" * (i % 5)) for i in range(40)]
DOCS += [("en", "big", "alpha beta " * 300)] * 3 + [("en", None, None), ("en", "s9", "123 456"), (None, "s1", "only one"), ("fr", "a", ""), ("fr", "b", "mot")]


def plain(docs, min_docs, top):
    docs = [tuple(x or "" for x in doc) for doc in docs]
    words = [[w.translate(LOWER) for w in WORDS.findall(text)] for _, _, text in docs]
    rows = set()
    for lang in {lang for lang, _, _ in docs}:
        mine = [(source, w) for (l, source, _), w in zip(docs, words) if l == lang]
        held = Counter(term for _, w in mine for term in set(w))
        terms = [term for term, n in held.items() if n >= min_docs]
        counts = {source: Counter() for source, _ in mine}
        for source, w in mine:
            counts[source].update(w)

        def shares(count):
            total = sum(count[t] for t in terms) + 2 * len(terms)
            return {t: 1 + 10**9 * (count[t] + 2) // total for t in terms}

        f = lambda p, q: (p - q) ** 2 // (p + q)
        whole, own = shares(sum(counts.values(), Counter())), {source: shares(c) for source, c in counts.items()}
        for source, p in own.items():
            pairs = [(-sum(f(p[t], q[t]) for t in terms), other.encode()) for other, q in own.items() if other != source]
            more = [(-f(p[t], whole[t]), t.encode()) for t in terms if counts[source][t] and p[t] > whole[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(more)[:top])):
                rows |= {(lang, source, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(ranked)}
    return rows


def test_equals_exact_arithmetic(spark):
    docs = spark.createDataFrame(DOCS, "lang string, source string, text string").withColumn("_n", SD.F.lit(1)).repartition(3)
    for min_docs, top in ((2, 3), (1, 10), (1000, 10)):
        got = list(map(tuple, SD.divergence(docs, min_docs, top).collect()))
        assert len(got) == len(set(got)) and set(got) == plain(DOCS, min_docs, top)


def test_vocabulary_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(SD, "BLOCK_CELLS", 12)
    docs = spark.createDataFrame(DOCS, "lang string, source string, text string")
    assert set(map(tuple, SD.divergence(docs, 1, 5).collect())) == plain(DOCS, 1, 5)


def test_empty_table(spark):
    assert SD.divergence(spark.createDataFrame([], "lang string, source string, text string")).collect() == []


def test_counts_added_up_while_pending(spark, monkeypatch):
    docs = spark.createDataFrame([("a", "x Y"), ("b", "y y"), ("a", None), ("a", "x")], "kind string, text string").coalesce(1)
    rows = {(r.kind, r.term): (r.n, r.docs) for r in count_terms(docs, ["kind"]).collect()}
    assert rows == {("a", "x"): (2, 2), ("a", "y"): (1, 1), ("b", "y"): (2, 1), ("a", None): (3, 3), ("b", None): (1, 1)}
