import hashlib
import random
import re

import numpy as np

from logferry.llm import substrings
from logferry.llm.fm_index import FMIndex, repeats


def plain(rows, window=20):
    """(id, words, removed, digest) straight from the definition."""
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    first = {}
    for i in sorted(split):
        for a in range(len(split[i]) - window + 1):
            first.setdefault(tuple(split[i][a : a + window]), (i, a))
    out = set()
    for i, words in split.items():
        gone = {a + k for a in range(len(words) - window + 1) if first[tuple(words[a : a + window])] != (i, a) for k in range(window)}
        kept = [w for k, w in enumerate(words) if k not in gone]
        out.add((i, len(words), len(gone), hashlib.sha256(" ".join(kept).encode()).hexdigest()))
    return out


def made_up(seed):
    rng = random.Random(seed)
    word = lambda: rng.choice("the of and in to".split()) if rng.random() < 0.5 else f"w{rng.randrange(3000)}"
    passages = [[word() for _ in range(rng.choice([15, 19, 20, 21, 45, 90]))] for _ in range(12)]
    docs = []
    for _ in range(90):
        text = []
        for _ in range(rng.randint(0, 5)):
            text += rng.choice(passages) if rng.random() < 0.6 else [word() for _ in range(rng.randint(1, 60))]
        docs.append(" ".join(text))
    docs += docs[:15] + ["x " * 300, "a b c " * 40, "a b c " * 9, None, "", " \n", "É x  y\tz " * 30, " ".join(passages[5] * 3)]
    rng.shuffle(docs)
    return [(3 * i, t) for i, t in enumerate(docs)]


def test_matches_definition(spark):
    for seed in (1, 2):
        rows = made_up(seed)
        df = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, start int").repartition(3)
        for common in (substrings.COMMON_ANCHOR, 6, 0):
            got = {tuple(r) for r in substrings.remove_repeats(df, common_anchor=common).collect()}
            assert got == plain(rows)


def test_shards_get_few_copies_of_a_common_passage(spark, monkeypatch):
    passage, dealt, search = " ".join(f"p{k}" for k in range(60)), [], substrings._repeated_ranges
    rows = [(i, " ".join([*(f"a{i}_{k}" for k in range(25)), passage, *(f"b{i}_{k}" for k in range(25))])) for i in range(300)]
    monkeypatch.setattr(substrings, "_repeated_ranges", lambda segments, window: dealt.append(segments) or search(segments, window))
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert {tuple(r) for r in substrings.remove_repeats(df, common_anchor=0).collect()} == plain(rows)
    assert dealt[0].groupBy("anchor").count().agg({"count": "max"}).first()[0] < 30  # a few from each task


def test_null_ids_and_empty_table(spark):
    text = " ".join(map(str, range(40)))
    df = spark.createDataFrame([(None, text), (1, text), (2, text)], "doc_id long, text string")
    assert {(r.id, r.n_removed, r.text) for r in substrings.remove_repeats(df, with_text=True).collect()} == {(None, 0, text), (1, 0, text), (2, 40, "")}
    assert substrings.remove_repeats(df.where("false")).collect() == []


def test_backward_search_finds_the_indexed_windows_only():
    rng = np.random.default_rng(1)
    segments = [rng.integers(0, 4, n).astype(np.uint64) for n in (30, 5, 4, 90, 4)]
    index = FMIndex(np.concatenate(segments), np.array([len(s) for s in segments]), 4)
    known = {tuple(s[k : k + 4]) for s in segments for k in range(len(s) - 3)}
    streamed = rng.integers(0, 5, 3000).astype(np.uint64)  # word 4 is not in the index
    got = index.holds(streamed, np.arange(len(streamed) - 3))
    assert got.tolist() == [tuple(streamed[k : k + 4]) in known for k in range(len(streamed) - 3)] and 0 < got.sum() < len(got)


def test_first_places_within_a_shard():
    rng = np.random.default_rng(2)
    for _ in range(200):
        lengths = rng.integers(3, 12, 9)
        words = rng.integers(0, 2, lengths.sum()).astype(np.uint64)
        ids, starts = rng.integers(0, 4, 9), rng.permutation(9) * 20
        got, seen, want = repeats(words, lengths, ids, starts, 3), {}, set()
        places = [(ids[i], starts[i] + k, begin + k) for i, begin in enumerate(np.cumsum(lengths) - lengths) for k in range(lengths[i] - 2)]
        for doc, word, at in sorted(places):
            if seen.setdefault(tuple(words[at : at + 3]), at) != at:
                want.add(at)
        assert set(np.flatnonzero(got)) == want
