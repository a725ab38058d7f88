import random

import numpy as np
import pytest

from logferry.llm import periodic


def plain_runs(words, min_words, min_repeats):
    """Every period tried at every place, word by word."""
    found, n = {}, len(words)
    for q in range(1, n // min_repeats + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(min_words, min_repeats * q):
                found.setdefault((i, j + q - i), q)  # the smallest period comes first
            i = j + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def random_words(rng):
    """Made-up texts: few different words, with some stretches repeated."""
    words = []
    while len(words) < rng.randrange(1, 120):
        part = [rng.choice("abc"[: rng.randrange(1, 4)]) for _ in range(rng.randrange(1, 9))]
        words += part * rng.choice([1, 1, 2, 3, 4, 5, 9]) + part[: rng.randrange(len(part))]
    return words


def test_matches_a_search_of_every_period():
    rng = random.Random(5)
    texts = [random_words(rng) for _ in range(400)]
    for min_words, min_repeats in ((6, 4), (3, 3)):
        words = np.array([ord(w) - 97 for t in texts for w in t])
        owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        got = periodic.find_runs(words, owner, min_words, min_repeats)
        begins = np.concatenate(([0], np.cumsum([len(t) for t in texts])))
        want = [(begins[k] + s, length, q) for k, t in enumerate(texts) for s, length, q in plain_runs(t, min_words, min_repeats)]
        assert list(zip(*got.tolist())) == sorted(want, key=lambda r: (r[0], r[2]))
    with pytest.raises(ValueError):
        periodic.find_runs(np.zeros(3, int), np.zeros(3, int), 2, 2)


def test_odd_rows(spark):
    rows = [
        (1, None), (2, ""), (3, " \t\n "), (4, "one"), (4, "one"), (None, "ha " * 7), (5, "so a b a b a b a b\ta end"),
        (6, "word " * 300_000), (7, "a\u00a0b " * 6), (8, "x x x x x"),
    ]
    df = spark.createDataFrame([(*r, 0, "made up") for r in rows], "doc_id long, text string, runs int, id string")
    got = {(r.id, r.n_words, tuple(map(tuple, r.runs)), r.text) for r in periodic.collapse_runs(df).collect()}
    assert got == {
        (1, 0, (), ""), (2, 0, (), ""), (3, 0, (), ""), (4, 1, (), "one"), (None, 7, ((0, 7, 1),), "ha"),
        (5, 11, ((1, 9, 2),), "so a b end"), (6, 300_000, ((0, 300_000, 1),), "word"), (7, 6, ((0, 6, 1),), "a\u00a0b"), (8, 5, (), "x x x x x"),
    }
    assert periodic.collapse_runs(df).count() == len(rows)
    assert periodic.collapse_runs(df.limit(0)).collect() == []
