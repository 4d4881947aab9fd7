"""Toxicity: the index against brute force, and held-out accuracy on made-up labelled texts."""

import random

import numpy as np
import pytest

from editpulse.llm import toxicity as TX

# Stand-ins for insults, so that the made-up texts offend nobody.
BAD = "grobble snark blurgh zonk frump".split()
GOOD = [f"{a}{b}" for a in "ba de fi go lu".split() for b in "ran tel mis vok sun".split()]


def made_up_texts(n, seed):
    rng = random.Random(seed)
    for i in range(n):
        words, toxic = rng.choices(GOOD, k=rng.randint(5, 60)), int(rng.random() < 0.2)
        words[:0] = rng.choices(BAD, k=rng.randint(1, 4)) if toxic else []
        rng.shuffle(words)
        yield i, " ".join(words).title(), toxic


@pytest.mark.parametrize("k", [1, 7, 500])
def test_nearest_examples_equal_brute_force(k):
    rng = np.random.default_rng(k)
    dense = rng.random((700, 30)) * (rng.random((700, 30)) < 0.1)
    dense[50:120] = dense[50]  # many equal examples
    dense /= np.maximum(np.sqrt((dense**2).sum(1)), 1e-12)[:, None]
    row, term = np.nonzero(dense)
    index = TX.ExampleIndex(np.searchsorted(row, np.arange(701)), term, dense[row, term], 30)
    for i in range(0, 700, 9):
        terms = np.flatnonzero(dense[i])
        if not len(terms):
            continue
        for leave in (-1, i):
            cosine = (dense @ dense[i]).round(9)
            want = [j for j in np.lexsort((np.arange(700), -cosine)) if cosine[j] > 0 and j != leave][:k]
            found, near = index.nearest(terms, dense[i][terms], k, leave)
            assert found.tolist() == want and np.allclose(near, cosine[want])


def test_held_out_texts(spark):
    rows = list(made_up_texts(900, 1))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, x) for i, _, x in rows[:600]] + [(5, None), (None, 1), (10**6, 1)], "doc_id long, toxic int")
    model = TX.train(docs, labels)
    assert set(model.terms) == {w for w in BAD}
    scores = {r.doc_id: r for r in TX.score_toxicity(docs, model).collect()}
    truth = {i: x for i, _, x in rows[600:]}
    right = sum((scores[i].score >= 0.5) == (x == 1) for i, x in truth.items())
    assert right >= 0.98 * len(truth)
    toxic = next(i for i, x in truth.items() if x)
    assert [e.toxic for e in scores[toxic].evidence] == [1, 1, 1]


def test_bounded_examples_and_odd_texts(spark):
    rows = list(made_up_texts(600, 2))
    docs = spark.createDataFrame([(i, t, 0) for i, t, _ in rows], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, x) for i, _, x in rows], "doc_id long, toxic int")
    model = TX.train(docs, labels, most_examples=80)
    assert all(0 < n <= 80 for n in np.bincount(model.toxic.astype(int)))
    odd = spark.createDataFrame([(1, None, 1), (None, "", 2), (2, "GROBBLE! zonk", 3), (2, "GROBBLE! zonk", 3), (3, "plain " * 99_999, 4)], "doc_id long, text string, score int")
    scored = TX.score_toxicity(odd, model).collect()
    assert [r.score >= 0.5 for r in sorted(scored, key=lambda r: r.score)] == [False, False, False, True, True]
    assert TX.score_toxicity(odd.limit(0), model).collect() == []


def test_no_labels(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    model = TX.train(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r.score for r in TX.score_toxicity(docs, model).collect()] == [0.0, 0.0]
