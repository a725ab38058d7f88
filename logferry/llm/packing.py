"""Best-fit packing of tokenised documents into sequences of a fixed length.

Only the number of pieces of each length matters for a packing, and there are at most
``size`` lengths, so the plan is made on that small histogram however many documents there are:

1. Large lengths are put into groups of equal cardinality and rounded up to the longest of
   their group, which leaves few sizes.
2. A linear program over the ways to fill a sequence with those few sizes (found one by one by
   a knapsack) tells how often to use each way.
3. The actual pieces take the places of their group, which frees the room that rounding took.
4. All other pieces go, longest first, to the fullest sequence that still has room.

Each piece then finds its place from its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logferry.llm.tokens import encoder

PIECE_TYPE = "id long, piece int, start long, length long, ids_crc32 long, part int, nth long"


@dataclass
class Bins:
    """``count`` sequences with the same content: ``items`` are (length, how many), in order."""

    count: int
    room: int
    items: list[tuple[int, int]] = field(default_factory=list)

    def with_item(self, count: int, length: int, times: int) -> Bins:
        return Bins(count, self.room - length * times, [*self.items, (length, times)])


def rounded_groups(counts: Counter, groups: int) -> list[list[tuple[int, int]]]:
    """The lengths (descending, with counts) in up to ``groups`` runs of about equal cardinality;
    lengths that few need no rounding."""
    if len(counts) <= groups:
        return [[x] for x in sorted(counts.items(), reverse=True)]
    share, out, held = max(1, -(-sum(counts.values()) // groups)), [[]], 0
    for length, count in sorted(counts.items(), reverse=True):
        while count:
            take = min(count, share - held)
            out[-1].append((length, take))
            count, held = count - take, held + take
            if held == share:
                out.append([])
                held = 0
    return [g for g in out if g]


def fill_patterns(sizes: list[int], need: list[int], size: int) -> list[tuple[np.ndarray, int]]:
    """Ways to fill a sequence (copies of each size) and how often to use each, by column
    generation on the linear relaxation, rounded down."""
    m, widths, demand = len(sizes), np.array(sizes), np.array(need, float)
    basis = np.diag([float(size // w) for w in sizes])
    amount = demand / np.diag(basis)
    for _ in range(60 * m):
        prices = np.linalg.solve(basis.T, np.ones(m))
        best, choice = np.zeros(size + 1), np.full(size + 1, -1)
        for room in range(min(sizes), size + 1):
            fits = np.flatnonzero(widths <= room)
            worth = best[room - widths[fits]] + prices[fits]
            k = int(worth.argmax())
            if worth[k] > best[room - 1] + 1e-12:
                best[room], choice[room] = worth[k], fits[k]
            else:
                best[room] = best[room - 1]
        if best[size] <= 1 + 1e-7:
            break
        column, room = np.zeros(m), size
        while room > 0:
            if choice[room] < 0:
                room -= 1
            else:
                column[choice[room]] += 1
                room -= sizes[choice[room]]
        change = np.linalg.solve(basis, column)
        ratios = np.where(change > 1e-9, amount / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratios.argmin())
        amount = amount - ratios[out] * change
        amount[out] = ratios[out]
        basis[:, out] = column
    return [(basis[:, i].astype(int), int(amount[i] + 1e-9)) for i in range(m) if amount[i] >= 1]


def plan_bins(counts: dict[int, int], size: int, *, large: float = 1 / 6, groups: int = 30) -> list[Bins]:
    """A packing of ``counts`` pieces per length into sequences of ``size``."""
    rest = Counter({n: c for n, c in counts.items() if c})
    bins = [Bins(rest.pop(size), 0, [(size, 1)])] if rest.get(size) else []
    big = Counter({n: c for n, c in rest.items() if n > size * large})
    if big:
        members = rounded_groups(big, groups)
        by_size: dict[int, list[tuple[int, int]]] = {}
        for group in members:
            by_size.setdefault(group[0][0], []).extend(group)
        sizes = list(by_size)
        need = [sum(c for _, c in by_size[s]) for s in sizes]
        for pattern, times in fill_patterns(sizes, need, size):
            bins += _substituted(pattern, times, [by_size[s] for s in sizes], size)
        placed = Counter()
        for b in bins:
            for n, k in b.items:
                placed[n] += n != size and b.count * k
        rest -= placed
    return best_fit(rest, bins, size)


def _substituted(pattern: np.ndarray, times: int, queues: list[list[tuple[int, int]]], size: int) -> Iterator[Bins]:
    """Sequences of one pattern with the actual lengths of each group in place of its size."""
    wanted = [g for g, k in enumerate(pattern.tolist()) for _ in range(k)]
    left = Counter({g: sum(c for _, c in queues[g]) for g in set(wanted)})
    times = min([times, *(left[g] // int(pattern[g]) for g in left)])
    slots = [_take(queues[g], times) for g in wanted]
    while times:
        count = min(slot[-1][1] for slot in slots)
        lengths = Counter(slot[-1][0] for slot in slots)
        yield Bins(count, size - sum(n * k for n, k in lengths.items()), sorted(lengths.items(), reverse=True))
        for slot in slots:
            length, c = slot.pop()
            if c > count:
                slot.append((length, c - count))
        times -= count


def _take(queue: list[tuple[int, int]], count: int) -> list[tuple[int, int]]:
    out = []
    while count:
        length, c = queue.pop()
        out.append((length, min(c, count)))
        if c > count:
            queue.append((length, c - count))
        count -= out[-1][1]
    return out[::-1]


def best_fit(counts: Counter, bins: list[Bins], size: int) -> list[Bins]:
    """Puts the pieces, longest first, where the least room is left; opens sequences as needed."""
    by_room: dict[int, list[Bins]] = {}
    rooms: list[int] = []

    def put(b: Bins) -> None:
        if b.room not in by_room:
            by_room[b.room] = []
            insort(rooms, b.room)
        by_room[b.room].append(b)

    for b in bins:
        put(b)
    for length, count in sorted(counts.items(), reverse=True):
        while count:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                b = Bins(-(-count // (size // length)), size)
            else:
                b = by_room[rooms[at]].pop()
                if not by_room[rooms[at]]:
                    del by_room[rooms.pop(at)]
            times = min(b.room // length, count)
            full = min(b.count, count // times)
            put(b.with_item(full, length, times))
            count -= full * times
            if b.count > full:
                if b.items:
                    put(Bins(b.count - full, b.room, b.items))
                elif count:  # the last new sequence takes fewer
                    put(b.with_item(1, length, count))
                    count = 0
    return [b for found in by_room.values() for b in found]


class Places:
    """Where the r-th piece of a length goes."""

    def __init__(self, bins: list[Bins]):
        runs, seen, sequence = [], Counter(), 0
        for b in bins:
            offset = 0
            for length, times in b.items:
                runs.append((length, seen[length], times, sequence, offset))
                seen[length] += b.count * times
                offset += length * times
            sequence += b.count
        self.sequences = sequence
        self.length, self.first, self.times, self.sequence, self.offset = np.array(sorted(runs), np.int64).reshape(-1, 5).T
        self._key = self._keys(self.length, self.first)

    @staticmethod
    def _keys(length: np.ndarray, rank: np.ndarray) -> np.ndarray:
        return (length << 48) | rank

    def of(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        run = np.searchsorted(self._key, self._keys(length, rank), side="right") - 1
        nth = rank - self.first[run]
        times = self.times[run]
        return self.sequence[run] + nth // times, self.offset[run] + nth % times * length


def token_pieces(documents: DataFrame, vocabulary: str, *, id_col: str = "doc_id", text_col: str = "text", size: int = 4096, end_id: int = 1) -> DataFrame:
    """The documents' token ids, closed by ``end_id``, in pieces of at most ``size``.

    Besides the piece itself a row says where in its task it was the how manieth of its length
    (``part``, ``nth``).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, seen = encoder(vocabulary), TaskContext.get().partitionId(), Counter()
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                ids = encode.ids(text.as_py()) + end
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    cut = ids[at : at + 4 * size]
                    length = len(cut) // 4
                    rows.append((doc, piece, at // 4, length, zlib.crc32(cut), part, seen[length]))
                    seen[length] += 1
            columns = zip(*rows) if rows else [[]] * 7
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            names = ["id", "piece", "start", "length", "ids_crc32", "part", "nth"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, PIECE_TYPE)


def pack(pieces: DataFrame, size: int = 4096) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to the rows of ``token_pieces``.

    The pieces are written once, so that ranks stay the same if a task runs again.
    """
    pieces = pieces.checkpoint()
    split = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    split = split.select("length", "part", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")).checkpoint()
    counts = {r.length: r.n for r in split.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = pieces.sparkSession.sparkContext.broadcast(Places(plan_bins(counts, size)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = places.value.of(np.asarray(batch.column("length")), np.asarray(batch.column("rank")))
            kept = {c: batch.column(c) for c in ("id", "piece", "start", "length", "ids_crc32")}
            yield pa.RecordBatch.from_pydict(kept | dict(zip(("sequence_id", "offset"), found)))

    ranked = pieces.join(split.drop("n"), ["length", "part"]).withColumn("rank", F.col("nth") + F.col("before"))
    kind = "id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return ranked.select("id", "piece", "start", "length", "ids_crc32", "rank").mapInArrow(run, kind)


def pack_documents(documents: DataFrame, vocabulary: str, *, size: int = 4096, **options) -> DataFrame:
    """Tokenises and packs whole documents: one row per piece with its sequence and offset.

    A NULL or empty text is a document of its end id alone; a NULL id stays NULL.  Only
    documents longer than ``size`` are cut.
    """
    return pack(token_pieces(documents, vocabulary, size=size, **options), size)
