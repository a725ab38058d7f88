"""Benchmark decontamination: find and remove test passages in training documents.

The normalised n-grams of the benchmark form a hash set that every task holds; document
windows are looked up in it and a hit is the exact word sequence.  The set covers a block of
benchmark items of bounded size.  A larger benchmark is split into several blocks, and the
documents pass through one scan per block, still without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logferry.llm.rows import ROW_KEY, row_key, without
from logferry.llm.words import LETTERS_AND_DIGITS, split_words

HIT_TYPE = "id long, n_words long, starts array<long>, ends array<long>, items array<string>"


class PassageIndex:
    """Windows of benchmark items, keyed by their word sequence.

    A window has ``n`` words; an item with fewer words is one window of its own length.
    """

    def __init__(self, items: list[tuple[str | None, str | None]], n: int):
        self.vocabulary: dict[bytes, int] = {}
        self.windows: dict[bytes, set[str]] = {}
        lengths = set()
        for item, text in items:
            words = split_words(text, LETTERS_AND_DIGITS)
            if not words:
                continue
            ids = np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words], "<u4")
            k = min(n, len(ids))
            lengths.add(k)
            for i in range(len(ids) - k + 1):
                self.windows.setdefault(ids[i : i + k].tobytes(), set()).add(item)
        self.lengths = sorted(lengths)

    def hits(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word ranges covered by benchmark windows (merged), and the items they come from."""
        ids = np.fromiter(map(self.vocabulary.get, words, repeat(0)), "<u4", len(words))
        known = np.concatenate(([0], np.cumsum(ids > 0)))
        found, items = [], set()
        for k in self.lengths:
            # only windows made of benchmark words alone can match
            for i in np.flatnonzero(known[k:] - known[:-k] == k).tolist():
                if (of := self.windows.get(ids[i : i + k].tobytes())) is not None:
                    found.append((i, i + k))
                    items |= of
        return merged(found), items - {None}


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out


def benchmark_hits(
    documents: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", n: int = 10, block_chars: int = 10_000_000,
) -> DataFrame:
    """Which words of each document lie inside a benchmark passage.

    Returns one row per input row: ``id``, ``n_words``, the covered word ranges
    (``starts``/``ends``, end exclusive, merged and ascending) and the distinct ``items`` found.
    NULL and empty texts have no words; items without words match nothing; an item with a NULL
    id still marks words but is not listed.  ``block_chars`` bounds the benchmark text that one
    scan holds in memory.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = total // block_chars + 1
    rows = documents.select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.lit(0).cast("long").alias("n_words"),
        *(F.array().cast(t).alias(c) for c, t in (("starts", "array<long>"), ("ends", "array<long>"), ("items", "array<string>"))),
    )
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block) if blocks > 1 else items
        index = documents.sparkSession.sparkContext.broadcast(PassageIndex([tuple(r) for r in part.collect()], n))
        last = block == blocks - 1
        rows = rows.mapInArrow(_scan(index, keep_text=not last), HIT_TYPE + ("" if last else ", text string"))
    return rows


def _scan(index, keep_text: bool):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = index.value
        for batch in batches:
            out: dict[str, list] = {c: [] for c in ("n_words", "starts", "ends", "items")}
            for text, starts, ends, items in zip(*(batch.column(c) for c in ("text", "starts", "ends", "items"))):
                words = split_words(text.as_py(), LETTERS_AND_DIGITS)
                ranges, found = known.hits(words)
                if len(starts):
                    ranges = merged(ranges + list(zip(starts.as_py(), ends.as_py())))
                out["n_words"].append(len(words))
                out["starts"].append([a for a, _ in ranges])
                out["ends"].append([b for _, b in ranges])
                out["items"].append(sorted(found | set(items.as_py())))
            arrays = {
                "id": batch.column("id"),
                "n_words": pa.array(out["n_words"], pa.int64()),
                "starts": pa.array(out["starts"], pa.list_(pa.int64())),
                "ends": pa.array(out["ends"], pa.list_(pa.int64())),
                "items": pa.array(out["items"], pa.list_(pa.string())),
            }
            yield pa.RecordBatch.from_pydict(arrays | ({"text": batch.column("text")} if keep_text else {}))

    return scan


def n_hit() -> Column:
    """Number of covered words, from the ``starts`` and ``ends`` of ``benchmark_hits``."""
    lengths = F.zip_with("starts", "ends", lambda a, b: b - a)
    return F.aggregate(lengths, F.lit(0).cast("long"), lambda total, x: total + x)


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents without any benchmark passage, with all their columns.

    Rows that share an id are each judged by their own text.  Rows with a NULL id cannot be told
    apart and stay.
    """
    keyed = documents.withColumn(ROW_KEY, row_key(id_col, text_col))
    hits = benchmark_hits(keyed, benchmark, id_col=ROW_KEY, text_col=text_col, **options)
    return without(documents, hits.where(F.size("starts") > 0).select("id"), id_col, text_col)


def cut_passages(text: str | None, starts: list[int] | None, ends: list[int] | None) -> str | None:
    """The text without the words in the given ranges and without what stands between them."""
    if not text or not starts:
        return text
    data = text.encode("utf-8", "surrogatepass")
    inside = np.frombuffer(b" " + data.translate(LETTERS_AND_DIGITS) + b" ", np.uint8) != 32
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    begins, stops = edges[::2], edges[1::2]
    kept, at = [], 0
    for a, b in zip(starts, ends):
        kept.append(data[at : begins[a]])
        at = stops[b - 1]
    return b"".join([*kept, data[at:]]).decode("utf-8", "surrogatepass")


def remove_passages(documents: DataFrame, benchmark: DataFrame, *, text_col: str = "text", id_col: str = "doc_id", **options) -> DataFrame:
    """The documents with their benchmark passages cut out of the text; all columns stay.

    Rows with a NULL id stay as they are.
    """
    hits = benchmark_hits(documents, benchmark, id_col=id_col, text_col=text_col, **options)
    hits = hits.where("size(starts) > 0 and id is not null").groupBy("id").agg(F.first(F.struct("starts", "ends")).alias("cut"))
    cut = F.udf(cut_passages, "string", useArrow=True)
    joined = documents.alias("d").join(hits.alias("h"), F.col(f"d.{id_col}") == F.col("h.id"), "left")
    cleaned = cut(f"d.{text_col}", "h.cut.starts", "h.cut.ends")
    return joined.select(*(cleaned.alias(c) if c == text_col else F.col(f"d.`{c}`") for c in documents.columns))
