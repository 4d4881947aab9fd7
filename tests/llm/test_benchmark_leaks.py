"""Benchmark leaks in made-up documents, and against a plain search."""

import random
from collections import Counter

from editpulse.llm.benchmark_leaks import drop_leaking, find_leaks


def shingled(words):
    return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))


def similarity(a, b):
    return (a & b).total() / max(1, (a | b).total())


def test_leaks(spark):
    rng = random.Random(5)
    text = lambda n: [rng.choice("bcdfghklmnprst") + rng.choice("aeiou") + rng.choice("bcdfghklmnprst") for _ in range(n)]
    items = {i: text(n) for i, n in enumerate([5, 15, 25, 60, 300])} | {9: text(4), 10: ["la"] * 20}
    docs, changed = {}, items[3][:30] + ["other"] + items[3][31:]
    for i in range(40):
        docs[i] = text(200)
    for i, item in enumerate([0, 1, 2, 3, 4, 10]):
        docs[100 + i] = text(7 * i) + items[item] + text(50)
    docs[200] = [w.upper() for w in items[2]]
    docs[201] = text(20) + changed + text(20)
    docs[202] = text(20) + items[4][:100] + text(20)
    docs[203] = text(9) + items[4][:290] + text(20)
    rows = [(i, " \n".join(words), "x", 1) for i, words in docs.items()] + [(300, None, "x", 1), (None, " ".join(items[1]), "x", 1), (301, "", "x", 1)]
    table = spark.createDataFrame(rows + rows[-8:-6], "doc_id bigint, text string, start string, similarity int")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()] + [(20, None), (None, "a b c d e f")], "item_id bigint, text string")
    got = {}
    for r in find_leaks(table, benchmark).collect():
        words = [w.lower() for w in docs[r.doc_id]][r.start : r.start + r.n_words]
        assert abs(r.similarity - similarity(shingled(words), shingled(items[r.item_id]))) < 1e-9
        got.setdefault((r.doc_id, r.item_id), []).append(r.start)
    want = {(100, 0), (101, 1), (102, 2), (103, 3), (104, 4), (105, 10), (200, 2), (201, 3), (203, 4)}
    assert set(got) == want
    kept = drop_leaking(table, benchmark)
    assert kept.columns == table.columns
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in rows} - {d for d, _ in want}
    assert find_leaks(table.limit(0), benchmark).count() == find_leaks(table, benchmark.limit(0)).count() == 0


def test_one_id_with_several_texts(spark):
    """Each text of an id is searched, and only those with an item are dropped."""
    items = [[f"{w}{i}" for i in range(20)] for w in "abc"]
    texts = [" ".join(["x"] * i + item + ["y"] * 9) for i, item in enumerate(items)] + ["a0 a1 a2 a3 a4 nothing else"]
    docs = spark.createDataFrame([(1, t) for t in texts], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id bigint, text string")
    assert {(r.doc_id, r.item_id, r.start) for r in find_leaks(docs, benchmark).where("similarity = 1").collect()} == {(1, 0, 0), (1, 1, 1), (1, 2, 2)}
    assert [r.text for r in drop_leaking(docs, benchmark).collect()] == texts[3:]


def test_changed_items_anywhere_equal_a_search_of_all_windows(spark):
    """Items with swapped, inserted, deleted and replaced parts: every similar window's document is found."""
    rng = random.Random(8)
    text = lambda n: [rng.choice("bcdfghklmnprst") + rng.choice("aeiou") + rng.choice("bcdfghklmnprst") for _ in range(n)]
    items = {i: text(n) for i, n in enumerate([30, 60, 60, 120])}
    docs = {}
    for i in range(120):
        item = list(items[i % 4])
        for _ in range(i % 3 + 1):
            at, n = rng.randrange(len(item)), rng.randrange(1, 4)
            match rng.choice(["swap", "insert", "delete", "replace"]):
                case "swap":
                    item = item[at:] + item[:at]
                case "insert":
                    item[at:at] = text(n)
                case "delete":
                    del item[at : at + n]
                case "replace":
                    item[at : at + n] = text(n)
        docs[i] = text(rng.randrange(0, 40)) + item + text(rng.randrange(0, 40))
    docs[500] = text(12) + items[1][30:] + items[1][:30] + text(70)
    want = {}
    for i, words in docs.items():
        for j, item in items.items():
            starts = range(max(1, len(words) - len(item) + 1))
            best = max(similarity(shingled(words[s : s + len(item)]), shingled(item)) for s in starts)
            if best >= 0.8:
                want[i, j] = best
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in docs.items()], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id bigint, text string")
    got = {}
    for r in find_leaks(table, benchmark).collect():
        got[r.doc_id, r.item_id] = max(r.similarity, got.get((r.doc_id, r.item_id), 0))
    assert (500, 1) in want and 30 < len(want) < 120
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-9 for k in want)
