"""Periodic run detection: stretches of a text in which the same words repeat over and over.

The dictionary of basic factors names every stretch of 1, 2, 4, 8, ... words, so that equal
stretches of one text have equal names.  Where a stretch occurs again within twice its length,
its occurrences form an arithmetic progression, and the distance between them is a period of the
words they cover.  Neighbouring occurrences with one distance extend each other to a whole run;
a run found from stretches of several lengths counts once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logferry.llm.words import split_words

RUN_TYPE = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

#: Words that one pass over the factors takes in; a longer text is one pass of its own.
_WORDS_AT_ONCE = 1 << 19


def find_runs(words: np.ndarray, text: np.ndarray, min_words: int, min_repeats: int) -> np.ndarray:
    """All periodic runs of some texts, as columns (start, length, period), ordered by start and period.

    ``words`` holds word numbers, one text after the other, and ``text`` the number of the text
    that each belongs to.  ``min_repeats`` is at least 3: progressions that nearer occurrences
    cut short cover less than three periods, and all others are whole runs.
    """
    if min_repeats < 3:
        raise ValueError("a run needs at least three repeats")
    found, at, length = [np.empty((3, 0), np.int64)], np.arange(len(words)), 1
    name = text * (words.max(initial=0) + 1) + words
    longest = np.bincount(text).max(initial=0)
    named = np.full(len(words), -1)
    # a period is seen by factors of its own length at the latest
    while len(at) and length < 2 * longest // min_repeats + 2:
        order = np.argsort(name, kind="stable")
        same = name[order[1:]] == name[order[:-1]]
        step = np.zeros(len(at), np.int64)
        step[order[:-1]] = np.where(same, at[order[1:]] - at[order[:-1]], 0)
        near = (step > 0) & (step <= 2 * length)
        place, period = at[near], step[near]
        first = np.flatnonzero(np.diff(place, prepend=-2) - 1 | np.diff(period, prepend=0))
        last = np.append(first[1:], len(place))[: len(first)] - 1
        start, period = place[first], period[first]
        size = place[last] + length - start + period
        keep = size >= np.maximum(min_words, min_repeats * period)
        found.append(np.stack([start, period, size])[:, keep])
        # only a factor whose halves both occur again can occur again itself
        again = np.zeros(len(at), bool)
        again[order[1:]] |= same
        again[order[:-1]] |= same
        at, name = at[again], name[again]
        name = np.unique(name, return_inverse=True)[1]
        named[:] = -1
        named[at] = name
        whole = at + length < len(words)
        at, name = at[whole], name[whole]
        second = named[at + length]
        both = (second >= 0) & (text[at] == text[np.minimum(at + length, len(words) - 1)])
        at, name = at[both], name[both] * len(words) + second[both]
        length *= 2
    return np.unique(np.concatenate(found, axis=1), axis=1)[[0, 2, 1]]


def _collapsed(texts: list[list[bytes]], min_words: int, min_repeats: int) -> pa.RecordBatch:
    sizes = np.array([len(words) for words in texts])
    begins = np.concatenate(([0], np.cumsum(sizes)))
    numbers: dict[bytes, int] = {}
    words = np.fromiter((numbers.setdefault(w, len(numbers)) for words in texts for w in words), np.int64, begins[-1])
    start, length, period = find_runs(words, np.repeat(np.arange(len(texts)), sizes), min_words, min_repeats)
    # a word is repeated if some run covers it after that run's first period
    covered = np.zeros(begins[-1] + 1, np.int64)
    np.add.at(covered, start + period, 1)
    np.add.at(covered, start + length, -1)
    repeated = np.cumsum(covered[:-1]) > 0
    kept = []
    for words, begin in zip(texts, begins):
        here = repeated[begin : begin + len(words)]
        kept.append(b" ".join([w for w, gone in zip(words, here.tolist()) if not gone] if here.any() else words))
    owner = np.searchsorted(begins, start, "right") - 1
    runs = pa.StructArray.from_arrays([pa.array(x) for x in (start - begins[owner], length, period)], fields=list(RUN_TYPE))
    edges = pa.array(np.searchsorted(start, begins), pa.int32())
    return pa.RecordBatch.from_pydict({
        "n_words": pa.array(sizes, pa.int64()),
        "runs": pa.ListArray.from_arrays(edges, runs),
        "text": pa.array(kept, pa.binary()).cast(pa.string()),
    })


def collapse_runs(
    documents: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", min_words: int = 6, min_repeats: int = 4
) -> DataFrame:
    """The periodic runs of every text, and the text with each run cut down to its first period.

    Returns one row per input row: ``id``, ``n_words``, ``runs`` (array of start, length and
    period in words, by start, then period) and ``text``, the words that stay joined by single
    spaces.  A run has at least ``min_words`` words and ``min_repeats`` times its smallest period,
    and no neighbouring word continues it.  Words are separated by ASCII white space.  A NULL or
    empty text has no words, no runs and an empty result; rows that repeat or share an id each
    keep a result of their own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begin, held, size = 0, [], 0
            for i, text in enumerate(batch.column("text"), 1):
                held.append(split_words(text.as_py()))
                size += len(held[-1])
                if size >= _WORDS_AT_ONCE or i == batch.num_rows:
                    part = _collapsed(held, min_words, min_repeats)
                    yield pa.RecordBatch.from_arrays([batch.column("id")[begin:i], *part.columns], ["id", *part.schema.names])
                    begin, held, size = i, [], 0

    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string")
