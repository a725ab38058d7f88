import math

import numpy as np
import pytest

from logferry.llm import neighbours


def plain(rows, queries, k):
    good = {i: np.array(v, float) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    out = set()
    for q in queries:
        if q not in good:
            continue
        a = good[q]
        scores = [(-float(a @ b) / math.sqrt(float(a @ a)) / math.sqrt(float(b @ b)), i) for i, b in good.items() if i != q and len(b) == len(a)]
        out |= {(q, r, i, round(-s, 9)) for r, (s, i) in enumerate(sorted((round(s, 12), i) for s, i in scores)[:k], 1)}
    return out


@pytest.mark.parametrize("shard_values", [4_000_000, 900])
def test_exact_with_factor_one(spark, shard_values):
    rng = np.random.default_rng(2)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(400, 6)).astype(np.float32))]
    rows += [(1000 + i, rows[7][1]) for i in range(40)]  # many copies of one vector
    rows += [(2000, None), (2001, []), (2002, [0.0] * 6), (2003, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (2004, [math.nan] * 6), (2005, [math.inf] + [1.0] * 5), (2006, [1.0, 2.0]), (None, [1.0] * 6), (2020, [1e-30] * 6)]
    df = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<float>, rank int")
    asked = df.where("vec_id % 20 = 0 or vec_id = 2006")
    got = neighbours.nearest(asked, df, k=5, shard_values=shard_values).collect()
    want = plain([(i, v if v is None else [None if x is None else float(np.float32(x)) for x in v]) for i, v in rows], [i for i, _ in rows if i is not None and (i % 20 == 0 or i == 2006)], 5)
    assert {(r.query_id, r.rank, r.vec_id, round(r.score, 9)) for r in got} == want and len(got) == len(want)
    assert neighbours.nearest(asked.where("false"), df).collect() == []


def test_recall_falls_slowly_as_pruning_is_relaxed():
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(30, 16))
    points = centres[rng.integers(0, 30, 6000)] + 0.4 * rng.normal(size=(6000, 16))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    asked = points[:200]
    tree = neighbours.Tree.of(points)

    def nearest_of(tree, asked, relax):
        query, place = tree.search(asked, 10, relax)
        return [place[query == q] for q in range(len(asked))]

    true = np.argsort(-asked @ points.T, axis=1)[:, :10]
    recall = [np.mean([len(set(a) & set(b)) / 10 for a, b in zip(nearest_of(tree, asked, f), true)]) for f in (1.0, 0.5)]
    assert recall[0] == 1 and recall[1] > 0.9


@pytest.mark.parametrize("shard_values", [4_000_000, 1500])
def test_equal_scores_go_to_the_smallest_ids(spark, shard_values):
    rng = np.random.default_rng(4)
    base = rng.integers(1, 9, 8).astype(float)
    rows = [(i, (base * 2.0 ** (i % 7 - 3)).tolist()) for i in range(300)]  # scaled by powers of two: exactly the same cosine
    rows += [(1000 + i, v.tolist()) for i, v in enumerate(rng.normal(size=(600, 8)))]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    got = neighbours.nearest(df.where("vec_id in (0, 3, 250)"), df, k=5, shard_values=shard_values).collect()
    found = {q: [r.vec_id for r in sorted(got, key=lambda r: r.rank) if r.query_id == q] for q in (0, 3, 250)}
    assert found == {0: [1, 2, 3, 4, 5], 3: [0, 1, 2, 4, 5], 250: [0, 1, 2, 3, 4]}


def test_queries_skip_the_cells_of_other_clusters(spark, monkeypatch):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 10))
    vectors = [(i, (centres[i % 12] + 0.05 * rng.normal(size=10)).tolist()) for i in range(2400)]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    seen = spark.sparkContext.accumulator(0)
    search = neighbours._best_of_shard
    monkeypatch.setattr(neighbours, "_best_of_shard", lambda asked, known, *rest: (seen.add(len(asked)), search(asked, known, *rest))[1])
    got = neighbours.nearest(df.where("vec_id % 20 = 0"), df, shard_values=800).collect()  # 31 pivots
    asked = [i for i in range(0, 2400, 20)]
    assert {(r.query_id, r.rank, r.vec_id, round(r.score, 9)) for r in got} == plain(vectors, asked, 5)
    assert seen.value < 31 * len(asked) / 2
