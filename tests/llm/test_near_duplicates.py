"""Near-duplicate groups against brute force."""

import numpy as np
import pytest
import xxhash

from editpulse.llm import near_duplicates as nd


def group_of(prints, bits):
    """Smallest index reachable over pairs at most ``bits`` bits apart."""
    group = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= bits and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


TEXTS = [None, "", " \n\t", "One", "one two Three", "One two three four five", "É a b c d e f É", "x " * 70_000, "a b c d " * 3]


@pytest.mark.parametrize("text", TEXTS)
def test_fingerprint(text):
    assert nd.fingerprint(text) == plain_fingerprint(text)


def clustered(seed, n):
    """Random fingerprints, many of them a few bits from another one."""
    rng = np.random.default_rng(seed)
    prints = [int(x) for x in rng.integers(0, 2**64, n // 4, dtype=np.uint64)]
    while len(prints) < n:
        changed = prints[rng.integers(len(prints))]
        for bit in rng.integers(0, 64, rng.integers(1, 7)):
            changed ^= 1 << int(bit)
        prints.append(changed)
    return list(dict.fromkeys(prints))


@pytest.mark.parametrize("tile", [5, 4096])
def test_links_find_every_near_pair(spark, tile):
    prints = clustered(tile, 300)
    rows = [(i, p - (p >> 63 << 64)) for i, p in enumerate(prints)]
    distinct = spark.createDataFrame(rows, "node bigint, print bigint")
    found = {r.node: r.component for r in nd.components(nd.near_links(distinct, 4, tile)).collect()}
    assert [found.get(i, i) for i in range(len(prints))] == group_of(prints, 4)


def test_one_large_bucket():
    prints = np.array(sorted(clustered(9, 700)), np.uint64)
    labels = nd.link_buckets(prints, np.array([0]), 4)
    assert labels.tolist() == group_of([int(p) for p in prints], 4)


def test_long_chain_of_links(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(100)] + [(300, 200)], "node bigint, other bigint")
    found = {r.node: r.component for r in nd.components(links).collect()}
    assert found == {**{i: 0 for i in range(1, 101)}, 300: 200}


def test_documents(spark):
    base = " ".join(f"w{i}" for i in range(400))
    texts = {5: base, 3: base + " end", 9: base.upper(), 7: "something else", 8: None, 2: "", 11: "something else"}
    rows = [(i, t, "x", "y") for i, t in texts.items()] + [(3, base + " end", "x", "z"), (None, "something else", None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, component_id string, print string")
    got = sorted((str(r.doc_id), r.fingerprint, r.component_id) for r in nd.near_duplicates(docs).collect())
    groups = {5: 3, 3: 3, 9: 3, 7: 7, 8: 2, 2: 2, 11: 7, None: 7}
    assert got == sorted((str(r[0]), f"{plain_fingerprint(r[1]):016x}", groups[r[0]]) for r in rows)
    kept = nd.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["2", "3", "7", "None"]
    assert nd.near_duplicates(docs.limit(0)).count() == nd.drop_near_duplicates(docs.limit(0)).count() == 0


def test_one_id_with_two_texts(spark):
    """Texts that share an id stay in groups of their own, and one row of each group is kept."""
    one, two = (" ".join(f"{w}{i}" for i in range(400)) for w in "ab")
    docs = spark.createDataFrame([(1, one), (1, two), (2, one + " end"), (3, two + " end"), (3, two + " end"), (4, "c d")], "doc_id bigint, text string")
    prints = {r.fingerprint for r in nd.near_duplicates(docs).where("component_id = 1").collect()}
    assert {f"{plain_fingerprint(t):016x}" for t in (one, two)} <= prints
    assert sorted(map(tuple, nd.drop_near_duplicates(docs).collect())) == [(1, one), (1, two), (4, "c d")]
    apart = docs.where("doc_id != 1").union(spark.createDataFrame([(9, one), (9, two)], docs.schema))
    assert {(r.doc_id, r.component_id) for r in nd.near_duplicates(apart).collect()} == {(2, 2), (3, 3), (4, 4), (9, 2), (9, 3)}


def test_columns_of_any_name(spark):
    """Input columns named like the operator's own stay in the result."""
    names = ["_version", "_turn", "version", "turn", "row", "first", "stays", "a.b"]
    docs = spark.createDataFrame([(2, "a b c d e", *names), (1, "a b c d e", *names), (3, "v w x y z", *names)], ["doc_id", "text", *names])
    assert sorted(tuple(r) for r in nd.drop_near_duplicates(docs).collect()) == [(1, "a b c d e", *names), (3, "v w x y z", *names)]
