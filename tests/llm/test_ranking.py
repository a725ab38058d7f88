import math
import random
import re
from collections import Counter

from logferry.llm.ranking import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), " ".join(TERM.findall(text or ""))).split(" ") if TERM.search(text or "") else []


def plain(docs, items, k):
    """Every document scored for every item."""
    bags = [(i, Counter(terms(t))) for i, t in docs]
    filled = [b for _, b in bags if b]
    total, df, out = sum(b.total() for b in filled), Counter(w for b in filled for w in b), []
    for item, text in items:
        scores = []
        for i, bag in bags:
            m = 25 + (75 * bag.total() * len(filled)) // total if total else 0
            score = sum(
                math.floor(1000 * math.log((2 * len(filled) + 2) / (2 * df[w] + 1))) * (10**9 * bag[w] // (1000 * bag[w] + 8 * m))
                for w in terms(text) if bag[w]
            )
            if i is not None and score > 0:
                scores.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_matches_plain_scores(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(60)]
    text = lambda n: " ".join(rng.choice(words[: rng.randrange(1, 60)]) for _ in range(n))
    docs = [(i, text(rng.randrange(1, 40))) for i in range(300)]
    docs += [(1000 - i, "W1, w2; w3 no-item word") for i in range(50)]  # one class, more members than places
    docs += [(2000 + i, f"w1 w2 w3 no item word{i}") for i in range(50)]  # equal after leaving out other words
    docs += [(None, "w1"), (5000, None), (5001, ""), (5002, "!?"), (5003, "w9 " * 100_000), (5003, "w1"), (5003, "w1")]
    items = [(i, text(12)) for i in range(25)] + [(30, "w1 w2 w3"), (30, "w1 w2 w3"), (31, None), (32, "unseen"), (33, "w1 w1 Ünseen")]
    rng.shuffle(docs)
    d = spark.createDataFrame([(*r, 0, "made up") for r in docs], "doc_id long, text string, score int, item string").repartition(5)
    q = spark.createDataFrame(items, "item_id long, text string")
    want = plain(docs, items, 7)
    for block_chars in (100_000, 200):
        got = rank_documents(d, q, k=7, block_chars=block_chars).collect()
        assert sorted(tuple(r) for r in got) == want
    assert rank_documents(d.limit(0), q).collect() == [] == rank_documents(d, q.limit(0)).collect()
