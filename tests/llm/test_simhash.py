import random
import re

import numpy as np
import pytest
import xxhash

from logferry.llm import simhash
from logferry.llm.components import connected_components, spanning_links


def plain_fingerprint(text, k=4):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, budget=4):
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(prints)
    for i in ids:
        for j in ids:
            if i < j and (prints[i] ^ prints[j]).bit_count() <= budget:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in ids}


TEXTS = [None, "", " \t\n", "One", "one TWO three", "a b c d e f g", "A B  C\nD E F G", "É é x y z w", "x " * 5000]


@pytest.mark.parametrize("text", TEXTS)
def test_fingerprint_by_definition(text):
    assert simhash.fingerprint(text) == plain_fingerprint(text)


def test_trie_pairs_match_all_pairs():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**64, 40, dtype=np.uint64)
    near = [b ^ np.uint64(sum(1 << int(k) for k in rng.choice(64, rng.integers(0, 7), replace=False))) for b in base for _ in range(12)]
    values = np.unique(np.array([*base, *near], np.uint64))
    got = {(min(i, j), max(i, j)) for a, b in simhash.trie_pairs(values, np.array([0, len(values)]), 0, 4) for i, j in zip(a.tolist(), b.tolist())}
    want = {(i, j) for i in range(len(values)) for j in range(i + 1, len(values)) if int(values[i] ^ values[j]).bit_count() <= 4}
    assert got == want


def test_groups_match_brute_force(spark):
    rng = random.Random(5)
    docs = {}
    for g in range(12):
        words = [f"w{rng.randrange(900)}" for _ in range(rng.choice([6, 60, 400]))]
        for _ in range(rng.choice([1, 2, 9])):
            copy = list(words)
            copy[rng.randrange(len(copy))] = "changed"
            docs[len(docs)] = " ".join(copy if rng.random() < 0.7 else words)
    docs |= {len(docs) + i: t for i, t in enumerate(TEXTS)}
    rows = [(i, t, "made up for the test") for i, t in docs.items()]
    df = spark.createDataFrame(rows, "doc_id long, text string, component string")
    prints = {i: plain_fingerprint(t) for i, t in docs.items()}
    want = plain_components(prints)
    got = {r.id: (r.fingerprint % 2**64, r.component) for r in simhash.near_duplicates(df).collect()}
    assert got == {i: (prints[i], want[i]) for i in docs}
    kept = simhash.drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert {r.doc_id for r in kept.collect()} == set(want.values())


def test_null_ids_and_empty_table(spark):
    df = spark.createDataFrame([(None, "a b c d e"), (7, "a b c d e"), (None, "other words here")], "doc_id long, text string")
    got = {(r.id, r.component) for r in simhash.near_duplicates(df).collect()}
    assert got == {(None, 7), (7, 7), (None, None)}
    assert simhash.near_duplicates(df.where("false")).collect() == []
    assert simhash.drop_near_duplicates(df).count() == 3


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, 200), (200, 100), (300, 300)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 61)} | {200: 100}
    node, root = spanning_links(6, [(np.array([5, 3]), np.array([3, 1]))])
    assert dict(zip(node.tolist(), root.tolist())) == {3: 1, 5: 1}
