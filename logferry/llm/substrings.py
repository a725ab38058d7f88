"""Substring dedup: remove passages whose words already stand in an earlier place.

Every window of words has an anchor: the run of ``ANCHOR_WORDS`` words in it with the smallest
hash.  Equal windows have equal anchors, so passages are dealt out by anchor and only those that
share one are compared.  Each shard has an FM-index of the windows that stand there first, and all
others are streamed through it.  A passage that occurs many
times is indexed once, at its first place; all its later places are repeats.  An anchor that
is very common would make a shard too large, so its windows are dealt out one by one instead, by
all their words, and a task passes a window on only if it has met no earlier place of it.  However
many documents share a passage, a shard then gets a few copies of it; all places but the first are
repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logferry.llm.fm_index import repeats
from logferry.llm.words import split_words

ANCHOR_WORDS = 7
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_BLOCK = 1 << 18
_PLACE = np.uint64((1 << 20) - 1)
_INDEX_WORDS = 400_000
COMMON_ANCHOR = 10_000
_SEEN_WINDOWS = 200_000


def _powers(of: int) -> np.ndarray:
    steps = np.full(_BLOCK + 64, of, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


_POWERS, _INVERSES = _powers(_FACTOR), _powers(_INVERSE)


def word_ids(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def anchored_runs(ids: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Runs of consecutive windows with the same anchor place: anchor hash, hash of all words of
    the run, place of the first window, and number of windows."""
    found = [_block_runs(ids[at : at + _BLOCK + window - 1], window, at) for at in range(0, max(len(ids) - window + 1, 0), _BLOCK)]
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),) * 2


def _block_runs(ids: np.ndarray, window: int, at: int) -> tuple[np.ndarray, ...]:
    n = len(ids)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(ids * _POWERS[:n])))

    def hashed(start, end):
        x = (sums[end] - sums[start]) * _INVERSES[start]
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(29))

    grams = np.arange(n - ANCHOR_WORDS + 1)
    anchors = hashed(grams, grams + ANCHOR_WORDS)
    least, span, width = (anchors & ~_PLACE) | grams.astype(np.uint64), 1, window - ANCHOR_WORDS + 1
    while span < width:  # sliding minimum, doubling the span; the place breaks ties
        step = min(span, width - span)
        least, span = np.minimum(least[:-step], least[step:]), span + step
    place = (least & _PLACE).astype(np.int64)
    starts = np.concatenate(([0], np.flatnonzero(place[1:] != place[:-1]) + 1))
    counts = np.diff(np.append(starts, len(place)))
    return anchors[place[starts]], hashed(starts, starts + counts + window - 1), starts + at, counts


def _runs(documents: DataFrame, window: int, only_anchors: bool) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                anchor, whole, start, count = anchored_runs(word_ids(split_words(text.as_py())), window)
                if only_anchors:
                    yield pa.RecordBatch.from_pydict({"anchor": anchor.view(np.int64)})
                elif len(anchor):
                    yield pa.RecordBatch.from_pydict({
                        "anchor": anchor.view(np.int64), "whole": whole.view(np.int64), "id": np.full(len(start), doc),
                        "start": start.astype(np.int32), "windows": count.astype(np.int32),
                    })

    kind = "anchor long" if only_anchors else "anchor long, whole long, id long, start int, windows int"
    return documents.where("id is not null").mapInArrow(run, kind)


def _segments(wanted: DataFrame, window: int) -> DataFrame:
    """The word ids of each wanted run of a document, under the key that deals them out.

    That is the run's anchor, or for a ``common`` one the hash of a window, each window being a
    segment of its own.  A common window is left out where the task has met it at an earlier
    place.  ``runs`` is NULL where none is wanted.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[bytes, tuple[int, int]] = {}

        def segments(key: np.ndarray, doc: int, start: np.ndarray, words: Sequence[bytes], common: bool) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "anchor": key, "id": np.full(len(key), doc), "start": start, "words": pa.array(words, pa.binary()), "common": np.full(len(key), common),
            })

        def first_met(doc: int, ids: np.ndarray, places: np.ndarray) -> Iterator[tuple[int, bytes]]:
            for at in places.tolist():
                words = ids[at : at + window].tobytes()
                if (doc, at) <= seen.get(words, (doc, at)):
                    if len(seen) >= _SEEN_WINDOWS:  # starting afresh only passes on some more
                        seen.clear()
                    seen[words] = doc, at
                    yield at, words

        for batch in batches:
            for doc, text, runs in zip(batch.column("id").to_pylist(), batch.column("text"), batch.column("runs")):
                if not runs.is_valid:
                    continue
                ids, runs = word_ids(split_words(text.as_py())), runs.values.flatten()
                anchor, start, count, common = (x.to_numpy(zero_copy_only=False) for x in runs)
                if common.any():
                    places = np.concatenate([np.arange(a, a + n) for a, n in zip(start[common].tolist(), count[common].tolist())])
                    if met := list(first_met(doc, ids, places)):
                        places, words = zip(*met)
                        key = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)).view(np.int64)
                        yield segments(key, doc, np.array(places, np.int32), words, True)
                    anchor, start, count = anchor[~common], start[~common], count[~common]
                yield segments(anchor, doc, start, [ids[a : a + n + window - 1].tobytes() for a, n in zip(start.tolist(), count.tolist())], False)

    return wanted.select("id", "text", "runs").mapInArrow(run, "anchor long, id long, start int, words binary, common boolean")


def _repeated_ranges(segments: DataFrame, window: int) -> DataFrame:
    """Word ranges ``id, start, end, first`` of segments that an earlier place in their shard covers,
    and with ``first`` set the windows of common anchors that stand nowhere before."""

    def ranges(ids: np.ndarray, start: np.ndarray, end: np.ndarray, first: bool) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"id": ids, "start": start.astype(np.int32), "end": end.astype(np.int32), "first": np.full(len(ids), first)})

    def search(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(parts)
        words = np.frombuffer(b"".join(table["words"].to_pylist()), np.uint64)
        ids, starts = table["id"].to_numpy(), table["start"].to_numpy().astype(np.int64)
        lengths = np.array([len(w) // 8 for w in table["words"].to_pylist()], np.int64)
        begins = np.cumsum(lengths) - lengths
        common = table["common"].to_numpy()
        repeated = repeats(words, lengths, ids, starts, window)
        single = np.flatnonzero(common & ~repeated[begins])
        if len(single):
            yield ranges(ids[single], starts[single], starts[single] + window, True)
        at = np.flatnonzero(repeated)
        segment = np.searchsorted(begins, at, side="right") - 1
        at, segment = at[~common[segment]], segment[~common[segment]]
        if len(at):
            begin = starts[segment] + at - begins[segment]
            first = np.concatenate(([True], (np.diff(at) != 1) | (np.diff(segment) != 0)))
            last = np.append(first[1:], True)
            yield ranges(ids[segment[first]], begin[first], begin[last] + window, False)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            anchor = np.asarray(batch.column("anchor"))
            cut = 0
            changes = np.flatnonzero(np.diff(anchor)) + 1
            if held and len(anchor) and anchor[0] != held[-1].column("anchor")[-1].as_py():
                changes = np.concatenate(([0], changes))
            weight = np.concatenate(([0], np.cumsum([len(w.as_buffer()) // 8 for w in batch.column("words")])))
            for change in changes:  # an anchor's segments stay together
                if size + weight[change] - weight[cut] >= _INDEX_WORDS:
                    yield from search([*held, batch.slice(cut, change - cut)])
                    held, size, cut = [], 0, int(change)
            held.append(batch.slice(cut))
            size += int(weight[-1] - weight[cut])
        if size:
            yield from search(held)

    return segments.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, "id long, start int, end int, first boolean")


def remove_repeats(
    documents: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", window: int = 20, with_text: bool = False,
    common_anchor: int = COMMON_ANCHOR,
) -> DataFrame:
    """Removes each word inside a run of ``window`` words that also starts at an earlier place: in
    a document with a smaller id, or further up in the same one.

    Returns one row per input row: ``id``, ``n_words``, ``n_removed``, ``kept_sha256`` of the
    kept words joined by spaces and, if asked for, that ``text``.  NULL and empty texts have no
    words.  Rows with a NULL id are neither compared nor changed.  Windows whose anchor occurs more
    than ``common_anchor`` times are dealt out singly, which changes the work but not the result.
    """
    if window <= ANCHOR_WORDS:
        raise ValueError(f"a window needs more than {ANCHOR_WORDS} words")
    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    shared = _runs(rows, window, only_anchors=True).groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    # written first, so that Spark can split the join of a very common anchor
    shared = shared.select("anchor", (F.col("n") > common_anchor).alias("common")).checkpoint()
    runs = _runs(rows, window, only_anchors=False).join(shared, "anchor").checkpoint()
    first = runs.groupBy("anchor", "whole").agg(F.min(F.struct("id", "start")).alias("first"), F.first("windows").alias("windows"), F.first("common").alias("common")).checkpoint()

    later = runs.join(first.select("anchor", "whole", "first"), ["anchor", "whole"]).where("struct(id, start) <> first")
    # the windows of common anchors count as repeats too, until their first places are taken out
    common = first.where("common").select("first.id", "first.start", "windows")
    later = later.select("id", "start", "windows").union(common)
    later = later.select("id", "start", (F.col("start") + F.col("windows") + window - 1).alias("end"), F.lit(False).alias("first"))
    wanted = first.select(F.col("first.id").alias("id"), F.struct("anchor", F.col("first.start").alias("start"), "windows", "common").alias("run"))
    wanted = wanted.groupBy("id").agg(F.collect_list("run").alias("runs"))
    # a left join here as below, so that both use one shuffle of the texts
    ranges = later.union(_repeated_ranges(_segments(rows.join(wanted, "id", "left"), window), window))
    ranges = ranges.groupBy("id").agg(F.collect_list(F.struct("start", "end", "first")).alias("ranges"))

    def covered(start: np.ndarray, end: np.ndarray, total: int) -> np.ndarray:
        depth = np.bincount(start, minlength=total + 1) - np.bincount(end, minlength=total + 1)
        return np.cumsum(depth)[:total] > 0

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, ranges in zip(batch.column("text"), batch.column("ranges")):
                words = split_words(text.as_py())
                total = len(words)
                if ranges.is_valid:
                    start, end, first = (x.to_numpy(zero_copy_only=False) for x in ranges.values.flatten())
                    repeated = covered(start[~first], end[~first] - window + 1, total)
                    repeated[start[first]] = False
                    at = np.flatnonzero(repeated)
                    words = [words[i] for i in np.flatnonzero(~covered(at, at + window, total)).tolist()]
                kept = b" ".join(words)
                out.append((total, total - len(words), hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "surrogatepass") if with_text else ""))
            total, removed, digest, kept = zip(*out) if out else [[]] * 4
            columns = {"id": batch.column("id"), "n_words": pa.array(total, pa.int64()), "n_removed": pa.array(removed, pa.int64()), "kept_sha256": pa.array(digest, pa.string())}
            yield pa.RecordBatch.from_pydict(columns | ({"text": pa.array(kept, pa.string())} if with_text else {}))

    kind = "id long, n_words long, n_removed long, kept_sha256 string" + ", text string" * with_text
    return rows.join(ranges, "id", "left").select("id", "text", "ranges").mapInArrow(finish, kind)
