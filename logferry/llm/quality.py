"""Quality classifier: a document's own evidence together with what is known of its site.

A logistic regression on the words and the look of a text gives each document's evidence.
Hosts, and paths within hosts, have a mean over their other documents that is shrunk towards the
level above: the fewer documents a site has, and the less sites differ at all, the more it
follows the global mean (empirical Bayes, with the weights from an analysis of variance).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logferry.llm.rows import ROW_KEY, row_key, without
from logferry.operators.common import broadcast_if_bounded

_TOKEN = re.compile(r"[^\W\d_]+|[^\w\s]+")
_LETTERS = re.compile(r"[^\W\d_]")


def features(text: str | None) -> set[str]:
    """Distinct lower-cased words and runs of marks, word beginnings, and the text's look."""
    found = _TOKEN.findall(text or "")
    distinct = set(found)
    upper = sum(1 for t in found if t.isupper())
    words = {t.lower() for t in distinct}
    look = {f"<upper {4 * upper // max(len(found), 1)}>", f"<distinct {5 * len(distinct) // max(len(found), 1)}>", f"<length {min(len(found).bit_length(), 10)}>"}
    return words | {f"^{w[:4]}" for w in words if len(w) > 4} | {f"^{w[:5]}" for w in words if len(w) > 5} | look


@dataclass
class Model:
    """Weights of the features that tell good from bad documents."""

    weights: dict[str, float]
    bias: float

    def logit(self, text: str | None) -> float:
        return self.bias + sum(map(self.weights.get, features(text) & self.weights.keys()))


def fit(
    documents: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", max_labels: int = 12_000,
    max_features: int = 500, min_seen: int = 8, min_surprise: float = 5.0,
) -> Model:
    """Fits the model on at most ``max_labels`` labelled documents, taken in the order of a hash
    of their id.

    Of the features that ``min_seen`` or more of them have, the model uses those whose share of good
    documents lies over ``min_surprise`` standard errors from the overall one, the ``max_features``
    most telling at most.

    ``labels`` holds the id and a boolean ``good``; NULLs in either are ignored, and so are ids whose
    labels contradict each other.  With labels of
    one kind only, or none, the model has no weights and calls everything good or everything bad
    as the labels do (good without labels).
    """
    chosen = labels.select(F.col(id_col).cast("long").alias("id"), F.col("good")).dropna()
    chosen = chosen.groupBy("id").agg(F.min("good").alias("good"), F.max("good").alias("best")).where("good = best").drop("best")
    chosen = F.broadcast(chosen.orderBy(F.xxhash64("id"), "id").limit(max_labels))  # bounded by max_labels
    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).join(chosen, "id")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [list(features(t.as_py())) for t in batch.column("text")]
            yield pa.RecordBatch.from_pydict({"good": batch.column("good"), "features": pa.array(found, pa.list_(pa.string()))})

    rows = rows.select("text", "good").mapInArrow(extract, "good boolean, features array<string>").checkpoint()
    n, good = rows.agg(F.count("*"), F.sum(F.col("good").cast("int"))).first()
    if not n or good in (0, n):
        return Model({}, 6.0 if not n or good else -6.0)
    share = good / n
    seen = rows.select("good", F.explode("features").alias("feature")).groupBy("feature")
    seen = seen.agg(F.count("*").alias("n"), F.sum(F.col("good").cast("int")).alias("good")).where(F.col("n") >= min_seen)
    surprise = F.abs(F.col("good") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share))
    telling = seen.withColumn("z", surprise).where(F.col("z") > min_surprise).orderBy(F.desc("z"), "feature").limit(max_features)
    names = [r.feature for r in telling.select("feature").collect()]
    known = F.array(*map(F.lit, names)).cast("array<string>")
    sample = rows.select("good", F.array_intersect("features", known).alias("features")).collect()
    place = {f: i for i, f in enumerate(names)}
    x, y = np.zeros((n, len(names) + 1)), np.array([r.good for r in sample], float)
    x[:, -1] = 1
    for i, r in enumerate(sample):
        x[i, [place[f] for f in r.features]] = 1
    weights = _logistic(x, y)
    return Model(dict(zip(names, weights[:-1].tolist())), float(weights[-1]))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 15) -> np.ndarray:
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        step = np.linalg.solve(hessian, x.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def _prior_weight(groups: DataFrame) -> float:
    """How many documents the mean of the level above counts for, in the mean of a group: the
    variance within groups over that between them.

    ``groups`` has per group the count ``n``, the sum ``s`` and sum of squares ``q`` of its
    members, and the mean ``m0`` of the level above.
    """
    within, between, n, k, squares = groups.agg(
        F.sum(F.col("q") - F.col("s") * F.col("s") / F.col("n")),
        F.sum(F.col("n") * F.pow(F.col("s") / F.col("n") - F.col("m0"), 2)),
        F.sum("n"), F.count("*"), F.sum(F.col("n").cast("double") * F.col("n")),
    ).first()
    if k and k > 1 and n > k:
        spread = (between / (k - 1) - within / (n - k)) / ((n - squares / n) / (k - 1))
        if spread > 0:
            return within / (n - k) / spread + 1e-9
    return 1e12  # groups that do not differ say nothing


def score(
    documents: DataFrame, model: Model, *, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source", path_col: str = "lang",
) -> DataFrame:
    """``id``, ``evidence`` (log-odds of the text alone) and ``score``: the probability that the
    document is good, given its text and its site.

    A document does not count for its own site, so the only one of a site has the score of its text
    alone.  One row per input row.  Rows without a host, or without a path, form a site of their own.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits = np.array([shared.value.logit(t.as_py()) for t in batch.column("text")], float)
            yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in ("id", "host", "path")} | {"evidence": logits})

    rows = documents.select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
        F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host"), F.coalesce(F.col(path_col).cast("string"), F.lit("")).alias("path"),
    )
    scored = rows.mapInArrow(run, "id long, host string, path string, evidence double").checkpoint()
    scored = scored.withColumn("p", 1 / (1 + F.exp(-F.col("evidence"))))
    paths = scored.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("p").alias("s"), F.sum(F.col("p") * F.col("p")).alias("q")).checkpoint()
    overall = paths.agg(F.sum("s") / F.sum("n")).first()[0]
    prior = F.lit(float(overall if overall is not None else 0.5))
    hosts = paths.groupBy("host").agg(*(F.sum(c).alias(c) for c in "nsq")).withColumn("m0", prior)
    host_weight = _prior_weight(hosts)

    def mean(n: Column, s: Column, weight: float, above: Column) -> Column:
        return (s + weight * above) / (n + weight)

    hosts = hosts.select("host", F.col("n").alias("host_n"), F.col("s").alias("host_s"), mean(F.col("n"), F.col("s"), host_weight, prior).alias("m0"))
    sites = paths.join(hosts, "host").checkpoint()
    path_weight = _prior_weight(sites)
    others = mean(F.col("host_n") - 1, F.col("host_s") - F.col("p"), host_weight, prior)
    site = mean(F.col("n") - 1, F.col("s") - F.col("p"), path_weight, others)

    def logit(p: Column) -> Column:
        p = F.greatest(F.least(p, F.lit(1 - 1e-6)), F.lit(1e-6))
        return F.log(p / (1 - p))

    total = F.col("evidence") + logit(site) - logit(prior)
    return scored.join(broadcast_if_bounded(sites), ["host", "path"]).select("id", "evidence", (1 / (1 + F.exp(-total))).alias("score"))


def good_labels(labels: DataFrame) -> DataFrame:
    """Labels with ``good``: of high quality and not toxic."""
    return labels.select("doc_id", ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("good"))


def keep_good(
    documents: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.5, **options
) -> DataFrame:
    """The documents with a score of at least ``threshold``, with all their columns.

    Rows that share an id are each judged by their own text.  Rows with a NULL id stay.
    """
    model = fit(documents, labels, id_col=id_col, text_col=text_col)
    scores = score(documents.withColumn(ROW_KEY, row_key(id_col, text_col)), model, id_col=ROW_KEY, text_col=text_col, **options)
    return without(documents, scores.where(F.col("score") < threshold).select("id"), id_col, text_col)
