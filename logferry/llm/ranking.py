"""Ranked lexical search: the best documents for each of a stated set of items.

Only the items' own words can score.  A document is therefore reduced to its bag, the number of
times that it holds each of those words, and to one number for its length.  Documents equal in
both always score alike, so they form one class: classes are scored once, against all items at a
time, and only the best ones are expanded to their documents.

The items are held in every task, in blocks of bounded size, and each block is one search.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StructType
from pyspark.sql.window import Window

from logferry.llm.words import LETTERS_AND_DIGITS, split_words

#: A document's score is the sum, over an item's terms, of the term's weight and the document's
#: gain, both whole numbers; a share of 75 % of the length number depends on the length.
_LENGTH_SHARE = 75
_CLASSES_AT_ONCE = 1 << 11


def _bags(documents: DataFrame, vocabulary) -> DataFrame:
    """``id``, ``n`` (number of terms) and ``bag``: pairs of term number and count, as bytes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        for batch in batches:
            sizes, bags = [], []
            for text in batch.column("text"):
                words = split_words(text.as_py(), LETTERS_AND_DIGITS)
                numbers = np.fromiter(map(known.get, words, repeat(-1)), np.int64, len(words))
                terms, counts = np.unique(numbers[numbers >= 0], return_counts=True)
                sizes.append(len(words))
                bags.append(np.stack([terms, counts], axis=1).astype("<u4").tobytes())
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "n": pa.array(sizes, pa.int64()), "bag": pa.array(bags, pa.binary())})

    return documents.mapInArrow(count, "id long, n long, bag binary")


def _entries(bags: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bag number, term number and count of every entry of some bags."""
    sizes = np.fromiter((len(b.as_buffer()) // 8 for b in bags), np.int64, len(bags))
    pairs = np.frombuffer(b"".join(b.as_buffer() for b in bags), "<u4").reshape(-1, 2).astype(np.int64)
    return np.repeat(np.arange(len(bags)), sizes), pairs[:, 0], pairs[:, 1]


def _document_frequencies(bags: DataFrame, terms: int) -> np.ndarray:
    """In how many documents each term stands."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(terms, np.int64)
        for batch in batches:
            found += np.bincount(_entries(batch.column("bag"))[1], minlength=terms)
        yield pa.RecordBatch.from_pydict({"term": np.arange(terms), "n": found})

    out = np.zeros(terms, np.int64)
    for term, n in bags.select("bag").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        out[term] = n
    return out


def _best_classes(classes: DataFrame, weights, k: int) -> DataFrame:
    """For each item the ``k`` best classes of every batch, ties to the smaller first document."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = weights.value
        for whole in batches:
            for at in range(0, whole.num_rows, _CLASSES_AT_ONCE):
                batch = whole.slice(at, _CLASSES_AT_ONCE)
                first, length = (batch.column(c).to_numpy() for c in ("first_id", "length"))
                owner, term, count = _entries(batch.column("bag"))
                gains = np.zeros((batch.num_rows, len(table)), table.dtype)
                gains[owner, term] = 1_000_000_000 * count // (1000 * count + 8 * length[owner])
                item, best, scores = [], [], []
                for i, column in enumerate((gains @ table).T):
                    found = np.flatnonzero(column > 0)
                    if len(found) > k:  # all that reach the k-th score, then the smallest ids among equals
                        found = found[column[found] >= np.partition(column[found], -k)[-k]]
                        found = found[np.lexsort((first[found], -column[found]))[:k]]
                    item += [i] * len(found)
                    best.append(found)
                    scores.append(column[found])
                chosen = pa.array(np.concatenate(best))
                columns = {"item": pa.array(item, pa.int64()), "score": np.concatenate(scores).astype(np.int64)}
                yield pa.RecordBatch.from_pydict(columns | {c: batch.column(c).take(chosen) for c in ("first_id", "length", "bag")})

    return classes.mapInArrow(score, "item long, score long, first_id long, length long, bag binary")


def _search(documents: DataFrame, items: list[tuple[object, str | None]], item_type: DataType, k: int) -> DataFrame:
    spark = documents.sparkSession
    terms = [split_words(text, LETTERS_AND_DIGITS) for _, text in items]
    vocabulary = {word: i for i, word in enumerate(sorted({w for words in terms for w in words}))}
    bags = _bags(documents, spark.sparkContext.broadcast(vocabulary)).checkpoint()
    n_docs, n_terms = bags.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()

    found = _document_frequencies(bags, len(vocabulary))
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in found.tolist()], np.int64)
    weights = np.zeros((len(vocabulary), len(items)), np.int64)
    for i, words in enumerate(terms):
        np.add.at(weights[:, i], [vocabulary[w] for w in words], 1)
    weights *= weight[:, None]
    if weights.sum(axis=0).max(initial=0) < 2**53 // 1_000_000:  # doubles hold every sum exactly, and are faster
        weights = weights.astype(np.float64)

    # grouping hashes the bags and compares their bytes, so that only equal ones share a class
    length = F.expr(f"{100 - _LENGTH_SHARE} + ({_LENGTH_SHARE} * n * {n_docs}L) div {max(n_terms, 1)}L")
    members = bags.where("id is not null and length(bag) > 0").select("id", length.alias("length"), "bag")
    classes = members.groupBy("length", "bag").agg(F.min("id").alias("first_id"))
    best = _best_classes(classes, spark.sparkContext.broadcast(weights), k)
    # each of k better classes gives at least one document that ranks before this class
    ranked = Window.partitionBy("item").orderBy(F.desc("score"), "first_id")
    best = best.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).drop("rank", "first_id").checkpoint()

    # at most k classes for each item of a block, so small enough to send to every task
    expanded = members.join(F.broadcast(best.select("length", "bag").distinct()), ["length", "bag"])
    by_id = Window.partitionBy("length", "bag").orderBy("id")
    expanded = expanded.withColumn("rank", F.row_number().over(by_id)).where(F.col("rank") <= k).drop("rank")
    ranked = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    hits = best.join(expanded, ["length", "bag"]).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
    names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(items)], StructType().add("item", LongType()).add("name", item_type))
    return hits.join(F.broadcast(names), "item").select(F.col("name").alias("item"), "rank", "id", "score")


def rank_documents(
    documents: DataFrame, items: DataFrame, *, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", block_chars: int = 100_000,
) -> DataFrame:
    """The ``k`` best documents for every item: ``item``, ``rank`` from 1, ``id`` and ``score``.

    Terms are runs of letters, digits and other characters beyond ASCII, A-Z in lower case.  With N
    documents that have terms, a term in df of them weighs ``w = floor(1000 ln((2N + 2) / (2 df + 1)))``.
    A document that holds it tf times gains ``w * (10^9 tf div (1000 tf + 8m))`` for each time that the
    item does; m is 100 for a document of average length, 25 of it whatever the length.

    Only scores above 0 count, and equal ones rank by id.  NULL and empty texts have no terms, so
    they are neither found nor find anything.  Rows with a NULL id count for N, df and the average
    length but are not returned; rows that share an id each rank by themselves, and each row of
    ``items`` gets its own ranking.  ``block_chars`` bounds the item text of one search, and with it
    what a task holds: documents are read once for each such block.
    """
    chosen = items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text"))
    blocks = (chosen.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars + 1
    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    parts = [chosen.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == b).collect() for b in range(blocks)]
    return reduce(DataFrame.union, [_search(rows, [tuple(r) for r in part], chosen.schema["item"].dataType, k) for part in parts])
