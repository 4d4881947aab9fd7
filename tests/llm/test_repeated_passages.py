"""Removal of repeated passages against brute force."""

import random

from editpulse.llm.repeated_passages import remove_repeated


def brute_force(docs, length):
    held = {}
    for doc_id, text in docs:
        words = (text or "").split()
        for i in range(len(words) - length + 1):
            window = tuple(words[i : i + length])
            if doc_id is not None:
                held[window] = min(held.get(window, doc_id), doc_id)
    out = []
    for doc_id, text in docs:
        words = (text or "").split()
        gone = {i + k for i in range(len(words) - length + 1) if doc_id is not None and held[tuple(words[i : i + length])] < doc_id for k in range(length)}
        out.append((str(doc_id), len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(out)


def test_against_brute_force(spark):
    rng = random.Random(3)
    word = lambda: rng.choice("abcdefgh") * rng.randint(1, 3)
    passages = [" ".join(word() for _ in range(n)) for n in (12, 13, 14, 30, 80)]
    docs = [(i, " \n".join(rng.choice(passages) if rng.random() < 0.4 else word() for _ in range(12))) for i in rng.sample(range(1000), 80)]
    docs += [(2000, None), (2001, ""), (None, passages[4]), (2002, "same " * 50_000), (2003, "same " * 20), docs[0], (docs[1][0], "another text " * 9)]
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id bigint, text string, kept string")
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept) for r in remove_repeated(table).collect()) == brute_force(docs, 13)
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept) for r in remove_repeated(table, 3).collect()) == brute_force(docs, 3)
    assert remove_repeated(table.limit(0)).count() == 0
