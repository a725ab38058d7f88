import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from logferry.llm import packing

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def check_plan(counts, size):
    bins = packing.plan_bins(counts, size)
    placed = Counter()
    for b in bins:
        assert b.count > 0 and b.room == size - sum(n * k for n, k in b.items) >= 0
        for n, k in b.items:
            placed[n] += b.count * k
    assert placed == Counter({n: c for n, c in counts.items() if c})
    return sum(b.count for b in bins)


@pytest.mark.parametrize("seed", range(30))
def test_every_piece_has_one_place_and_little_is_wasted(seed):
    rng = random.Random(seed)
    size = rng.choice([16, 100, 4096])
    top = rng.choice([size, size // 2, size // 8])
    counts = {rng.randint(1, top): rng.choice([1, 3, 1000, 10**7]) for _ in range(rng.randint(1, 200))}
    used = check_plan(counts, size)
    least = -(-sum(n * c for n, c in counts.items()) // size)
    alone = sum(c for n, c in counts.items() if 2 * n > size)  # no two of these share a sequence
    assert used <= 1.25 * max(least, alone) + 3


def test_halves_and_thirds_fill_exactly():
    assert check_plan({2048: 10}, 4096) == 5
    assert check_plan({1366: 300, 1365: 600}, 4096) == 300
    assert check_plan({3000: 50, 1096: 50}, 4096) == 50
    assert packing.plan_bins({}, 4096) == []


def test_documents_round_trip(spark):
    rng = random.Random(1)
    texts = [None, "", "  ", "word " * 900, "Ünïcode 数据 it's 12,3\tTab"] + [" ".join(rng.choices("alpha beta gamma, Delta.".split(), k=rng.randint(1, 90))) for _ in range(120)]
    rows = [(i, t, "made up") for i, t in enumerate(texts)] + [(None, "no id", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(3)
    got = packing.pack_documents(df, VOCABULARY, size=64).collect()
    tokenizer = Tokenizer.from_file(VOCABULARY)
    pieces = defaultdict(list)
    for r in got:
        pieces[r.id].append(r)
    for i, t, _ in rows:
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4")
        own = sorted(pieces[i], key=lambda r: r.piece)
        assert [r.start for r in own] == list(range(0, len(ids), 64))
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in own)
        assert sum(r.length for r in own) == len(ids)
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for own in sequences.values():
        own.sort()
        assert [a for a, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]
        assert own[-1][0] + own[-1][1] <= 64
    assert len(sequences) <= 1.05 * sum(r.length for r in got) / 64 + 2


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(df, VOCABULARY).collect() == []
