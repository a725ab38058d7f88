"""Connected components of a graph that is larger than any one task."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spanning_links(n: int, pairs: Iterable[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Links (node, root) that connect what ``pairs`` connect among ``n`` nodes: fewer than n."""
    root = np.arange(n)
    for i, j in pairs:
        while True:
            low, high = np.minimum(root[i], root[j]), np.maximum(root[i], root[j])
            open_ = low < high
            if not open_.any():
                break
            np.minimum.at(root, high[open_], low[open_])
            while (up := root[root] != root).any():
                root[up] = root[root[up]]
    linked = np.flatnonzero(root != np.arange(n))
    return linked, root[linked]


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node that reaches a
    smaller one; all others are their own component.

    Alternates two steps until nothing changes: every larger neighbour of a node moves to the
    node's smallest neighbour, then every smaller one does.  The number of steps grows with the
    logarithm of the longest chain.  Each step is a checkpoint in the shared folder, so a lost
    executor costs one step.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    before = None
    while (now := tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())) != before:
        before = now
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        links = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = links.groupBy("a").agg(F.min("b").alias("low"))
        moved = links.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = moved.union(low.select("a", F.col("low").alias("b"))).distinct().checkpoint()
    return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))


def with_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``nodes`` (with a column ``node``) and each one's ``component``, itself if it has no link."""
    found = connected_components(links)
    return nodes.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
