"""Nearest vectors by cosine, with a vantage-point tree per shard.

Vectors are dealt to the cell of their nearest pivot, and a cell is one shard or several.  A query
first searches its own cell.  That bounds how far its neighbours can be, and by the triangle
inequality rules out every cell that lies further away, so only the others are searched as well.

A node of the tree keeps one vector (the vantage point) and splits the others at their median
distance from it.  By the triangle inequality a half can be left out when the query lies
further from the dividing sphere than its k-th best distance so far.  ``relax`` scales that
distance down, for cells as for nodes: values below one visit less, and one gives exact results.
On unit vectors Euclidean order is cosine order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LEAF = 64
_SLACK = 1e-6
_QUERIES_AT_ONCE = 512


@dataclass
class Tree:
    """Nodes in arrays; ``order`` lists the vectors so that each node's are consecutive."""

    units: np.ndarray
    order: np.ndarray
    nodes: list[tuple]

    @classmethod
    def of(cls, units: np.ndarray, seed: int = 7) -> Tree:
        order, nodes, rng = np.arange(len(units)), [], np.random.default_rng(seed)
        stack = [(0, len(units), -1, 0)]
        while stack:
            start, end, parent, side = stack.pop()
            at = len(nodes)
            if parent >= 0:
                nodes[parent][4 + side] = at
            if end - start <= _LEAF:
                nodes.append([start, end, -1, 0.0, -1, -1])
                continue
            vantage = int(rng.integers(start, end))
            order[start], order[vantage] = order[vantage], order[start]
            rest = order[start + 1 : end]
            distance = np.linalg.norm(units[rest] - units[order[start]], axis=1)
            half = len(rest) // 2
            by = np.argpartition(distance, half)
            order[start + 1 : end] = rest[by]
            nodes.append([start, end, int(order[start]), float(distance[by[half]]), -1, -1])
            stack += [(start + 1, start + 1 + half, at, 0), (start + 1 + half, end, at, 1)]
        return cls(units[order], order, [tuple(n) for n in nodes])

    def search(self, queries: np.ndarray, k: int, relax: float) -> tuple[np.ndarray, np.ndarray]:
        """Query and place of every vector that may be among a query's ``k`` nearest.

        Each query has at least its ``k`` nearest, and all that are as near as the last of them up
        to rounding.  Every query first goes straight down to the leaf on its side, which bounds its
        k-th best distance.  Then all queries walk the tree together, each as far as its bound lets it.
        """
        best = np.full((len(queries), k), np.inf)
        bound = np.full(len(queries), np.inf)
        everyone = np.arange(len(queries))
        stack = [(0, everyone)] if len(self.order) else []
        while stack:
            node, rows = stack.pop()
            start, end, vantage, radius, inner, outer = self.nodes[node]
            if vantage < 0:
                if end - start >= k:
                    bound[rows] = np.partition(self._distances(queries[rows], start, end), k - 1, axis=1)[:, k - 1]
                continue
            inside = self._distances(queries[rows], start, start + 1)[:, 0] < radius
            stack += [(child, some) for child, some in ((inner, rows[inside]), (outer, rows[~inside])) if len(some)]

        near = [(everyone[:0], everyone[:0], best[:0, 0])]
        stack = [(0, everyone, np.zeros(len(queries)))] if len(self.order) else []
        while stack:
            node, rows, gap = stack.pop()
            rows = rows[gap <= bound[rows] * relax + _SLACK]
            if not len(rows):
                continue
            start, end, vantage, radius, inner, outer = self.nodes[node]
            distance = self._distances(queries[rows], start, end if vantage < 0 else start + 1)
            row, column = np.nonzero(distance <= bound[rows, None] + _SLACK)
            if len(row):
                near.append((rows[row], self.order[start + column], distance[row, column]))
                some = np.unique(row)
                best[rows[some]] = np.partition(np.concatenate([best[rows[some]], distance[some]], axis=1), k - 1, axis=1)[:, :k]
                bound[rows[some]] = np.minimum(bound[rows[some]], best[rows[some]].max(axis=1))
            if vantage >= 0:
                away = np.abs(distance[:, 0] - radius)
                inside = distance[:, 0] < radius
                stack += [(outer, rows, np.where(inside, away, 0)), (inner, rows, np.where(inside, 0, away))]
        query, place, distance = (np.concatenate(x) for x in zip(*near))
        kept = distance <= bound[query] + _SLACK
        return query[kept], place[kept]

    def _distances(self, queries: np.ndarray, start: int, end: int) -> np.ndarray:
        return np.sqrt(np.maximum(2 - 2 * queries @ self.units[start:end].T, 0))


def usable(vector: Column) -> Column:
    """Whether a vector is not NULL or empty, all its components are finite, and one is not zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(vectors: pd.Series) -> np.ndarray:
    data = np.stack(vectors.to_numpy()).astype(np.float64)
    data /= np.abs(data).max(axis=1, keepdims=True)
    return data / np.linalg.norm(data, axis=1, keepdims=True)


def cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row by row, in double precision and in an order of summation that depends on the rows alone."""
    return (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))


def _pivots(vectors: DataFrame, shard_values: int) -> dict[int, np.ndarray]:
    """Per vector length, some of the vectors as unit rows: one for every ``shard_values`` components
    of the table, chosen by a hash of their ids."""
    sizes = vectors.groupBy("n").agg(F.count("*").alias("size")).collect()
    chosen = {n: vectors.where(F.col("n") == n).orderBy(F.xxhash64("id"), "id").limit(size * n // shard_values + 1) for n, size in sizes}
    return {n: np.unique(unit_rows(rows.select("v").toPandas()["v"]), axis=0) for n, rows in chosen.items()}


def _apart(units: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * units @ pivots.T, 0))


def _best_of_shard(asked: pd.DataFrame, known: pd.DataFrame, k: int, relax: float) -> pd.DataFrame:
    """The ``k`` best vectors of a shard for each query that visits it."""
    found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
    if asked.empty or known.empty:
        return found[0]
    known = known.sort_values("id", ignore_index=True)
    values = np.stack(known["v"].to_numpy())
    # equal vectors are one point of the tree; only their k + 1 smallest ids can matter
    _, first, group = np.unique(values.view(np.dtype((np.void, values.shape[1] * 8))).ravel(), return_index=True, return_inverse=True)
    by_group = np.argsort(group, kind="stable")
    begins = np.searchsorted(group[by_group], np.arange(len(first) + 1))
    tree = Tree.of(unit_rows(known["v"].iloc[first]))
    for at in range(0, len(asked), _QUERIES_AT_ONCE):
        some = asked.iloc[at : at + _QUERIES_AT_ONCE]
        query, point = tree.search(unit_rows(some["v"]), k + 1, relax)
        copies = np.minimum(begins[point + 1] - begins[point], k + 1)
        nth = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
        query, row = np.repeat(query, copies), by_group[np.repeat(begins[point], copies) + nth]
        score = cosine(np.stack(some["v"].to_numpy())[query], values[row])
        out = pd.DataFrame({"query_id": some["id"].to_numpy()[query], "vec_id": known["id"].to_numpy()[row], "score": score})
        out = out[out["query_id"] != out["vec_id"]].sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        found.append(out.drop_duplicates(["query_id", "vec_id"]).groupby("query_id").head(k))
    return pd.concat(found)


def nearest(
    queries: DataFrame, vectors: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 5,
    relax: float = 1.0, shard_values: int = 4_000_000,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors of highest cosine for each query.

    A query is no candidate for itself; ties go to the smaller id.  Vectors that are NULL, empty,
    zero or not finite take no part, nor do rows with a NULL id; vectors meet only those of their
    own length.  ``shard_values`` bounds the components that a task holds of either side.

    Each query goes to the cells that it cannot rule out.  Those are few where vectors form clusters.
    Where they are spread evenly over many dimensions everything is about equally far away, and
    only ``relax`` below one saves work.
    """

    def clean(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
        return rows.where(F.col("id").isNotNull() & usable(F.col("v"))).withColumn("n", F.size("v"))

    spark, asked, known = vectors.sparkSession, clean(queries), clean(vectors)
    pivots = _pivots(known, shard_values)

    def place(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for n, rows in part.groupby("n"):
                if n in pivots:
                    apart = _apart(unit_rows(rows["v"]), pivots[n])
                    yield rows.assign(cell=apart.argmin(axis=1), away=apart.min(axis=1))

    asked, known = (rows.mapInPandas(place, "id long, v array<double>, n int, cell long, away double") for rows in (asked, known))
    cells = known.groupBy("n", "cell").agg(F.count("*").alias("size"), F.max("away").alias("radius")).collect()  # as many as pivots
    radius = {(c.n, c.cell): c.radius for c in cells}
    shards = {(c.n, c.cell): c.size * c.n // shard_values + 1 for c in cells}

    def searched(visits: DataFrame) -> DataFrame:
        """What ``visits`` (queries with a cell to search) find there."""
        crowd = visits.groupBy("n", "cell").agg(F.count("*").alias("size")).collect()
        layout = [(c.n, c.cell, shards[c.n, c.cell], c.size * c.n // shard_values + 1) for c in crowd if (c.n, c.cell) in shards]
        layout = F.broadcast(spark.createDataFrame(layout, "n int, cell long, shards int, blocks int"))

        def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
            """Each row in one of its own parts, once for every part of the other side."""
            rows = rows.select("id", "v", "n", "cell").join(layout, ["n", "cell"])
            rows = rows.withColumn(own, F.pmod(F.xxhash64("id"), F.col(f"{own}s")))
            each = F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1).cast("array<long>"))
            return rows.select("*", each.alias(other)).select("id", "v", *keys)

        keys = ("n", "cell", "shard", "block")
        left, right = dealt(visits, "block", "shard").groupBy(*keys), dealt(known, "shard", "block").groupBy(*keys)
        search = lambda some, shard: _best_of_shard(some, shard, k, relax)
        return left.cogroup(right).applyInPandas(search, "query_id long, vec_id long, score double")

    def others(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The queries once more for each other cell that may hold something nearer."""
        for part in parts:
            for n, rows in part.groupby("n"):
                apart = _apart(unit_rows(rows["v"]), pivots[n])
                reach = np.array([radius.get((n, c), -np.inf) for c in range(len(pivots[n]))])
                # a vector lies within its cell's radius, and no further from its own pivot than from another
                least = np.maximum(apart - reach, (apart - rows["away"].to_numpy()[:, None]) / 2)
                bound = np.sqrt(np.maximum(2 - 2 * rows["kth"].fillna(-1.0).to_numpy(), 0))
                least[np.arange(len(rows)), rows["cell"]] = np.inf
                query, cell = np.nonzero(least <= bound[:, None] * relax + _SLACK)
                yield rows[["id", "v", "n"]].iloc[query].assign(cell=cell)

    found = searched(asked)
    if any(len(p) > 1 for p in pivots.values()):
        found = found.checkpoint()
        kth = F.get(F.sort_array(F.collect_list("score"), asc=False), F.lit(k - 1)).alias("kth")
        bounded = asked.join(found.groupBy(F.col("query_id").alias("id")).agg(kth), "id", "left")
        found = found.union(searched(bounded.mapInPandas(others, "id long, v array<double>, n int, cell long")))
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
