"""SimHash near-duplicates: documents whose fingerprints differ in few bits.

The distinct fingerprints form a binary trie.  Two nodes are visited together with the number
of bits in which their paths differ, and a pair is left as soon as that number exceeds the
budget.  To spread the trie over many tasks, the 64 bits are cut into blocks: fingerprints
within the budget agree in at least two of ``budget + 2`` blocks, so for every pair of blocks
the trie that reads those two first falls apart into independent subtrees, and the two
fingerprints meet in one of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logferry.llm.components import spanning_links, with_components
from logferry.llm.rows import row_key, without
from logferry.llm.words import LOWER_ASCII, split_words

_BLOCK = 1 << 15
_PAIRS_AT_ONCE = 1 << 19


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """The 64-bit SimHash of a text: bit k is set if over half of its shingles' hashes have it.

    Shingles are runs of ``shingle_words`` lower-cased words, repeats included; a text with
    fewer words is one shingle, and one without words has fingerprint 0.
    """
    words = split_words(text, LOWER_ASCII)
    if not words:
        return 0
    data = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - k + 1], ends[k - 1 :]
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), _BLOCK):
        spans = zip(starts[at : at + _BLOCK].tolist(), ends[at : at + _BLOCK].tolist())
        hashes = np.array([digest(data[a:b], 42) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4) -> DataFrame:
    """``id``, ``fingerprint`` (the 64 bits as a signed long) and ``row`` (its row key) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle_words) for t in batch.column("text")]
            columns = {"id": batch.column("id"), "fingerprint": np.array(prints, np.uint64).view(np.int64), "row": batch.column("row")}
            yield pa.RecordBatch.from_pydict(columns)

    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), row_key(id_col, text_col).alias("row"))
    return rows.mapInArrow(run, "id long, fingerprint long, row long")


def block_bits(blocks: int) -> list[tuple[int, int]]:
    """(lowest bit, width) of each block; widths differ by at most one."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _arrangements(budget: int) -> list[tuple[list[tuple[int, int]], int]]:
    """Per pair of blocks: the block order with that pair first, and the pair's width."""
    blocks = block_bits(budget + 2)
    return [([a, b, *(x for x in blocks if x not in (a, b))], a[1] + b[1]) for a, b in combinations(blocks, 2)]


def trie_pairs(values: np.ndarray, bounds: np.ndarray, depth: int, budget: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of ``values`` at most ``budget`` bits apart, within each group.

    ``values`` are distinct sorted unsigned 64-bit integers in groups ``bounds[i]:bounds[i+1]``
    that share their first ``depth`` bits.  A node is a range of ``values``.
    """
    starts, ends = bounds[:-1].astype(np.int64), bounds[1:].astype(np.int64)
    many = ends - starts > 1
    zeros = np.zeros(many.sum(), np.int64)
    stack = [(depth, np.stack([starts[many], ends[many], starts[many], ends[many], zeros]))]
    while stack:
        depth, pairs = stack.pop()
        if pairs.shape[1] > _PAIRS_AT_ONCE:  # keep memory bounded: finish one part first
            half = pairs.shape[1] // 2
            stack.append((depth, pairs[:, half:]))
            pairs = pairs[:, :half]
        a, a_end, b, b_end, differ = pairs
        leaves = (a_end - a == 1) & (b_end - b == 1)
        if leaves.any():
            i, j = a[leaves], b[leaves]
            near = np.bitwise_count(values[i] ^ values[j]) <= budget
            yield i[near], j[near]
            a, a_end, b, b_end, differ = pairs[:, ~leaves]
        if not len(a):
            continue
        shift = np.uint64(63 - depth)

        def middle(node):
            return np.searchsorted(values, ((values[node] >> shift) | np.uint64(1)) << shift)

        a_mid, b_mid = middle(a), middle(b)
        a_mid, b_mid = np.clip(a_mid, a, a_end), np.clip(b_mid, b, b_end)
        same = a == b
        down = np.concatenate([
            np.stack([a, a_mid, b, b_mid, differ]),
            np.stack([a_mid, a_end, b_mid, b_end, differ]),
            np.stack([a, a_mid, b_mid, b_end, differ + 1]),
            np.stack([a_mid, a_end, b, b_mid, differ + 1])[:, ~same],
        ], axis=1)
        alone = (down[0] == down[2]) & (down[1] - down[0] < 2)
        keep = (down[1] > down[0]) & (down[3] > down[2]) & (down[4] <= budget) & ~alone
        if keep.any():
            stack.append((depth + 1, down[:, keep]))


def fingerprint_links(distinct: DataFrame, budget: int) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints at most ``budget`` bits apart.

    ``distinct`` holds ``fingerprint`` and ``node``, one row each.  Each task reports the links
    of a spanning forest of what it found, never all pairs of a group.
    """
    arrangements = _arrangements(budget)
    bits = F.col("fingerprint")

    def arranged(order):
        value, room = F.lit(0).cast("long"), 64
        for low, width in order:
            room -= width
            block = F.shiftrightunsigned(bits, low).bitwiseAND(F.lit((1 << width) - 1).cast("long"))
            value = value.bitwiseOR(F.shiftleft(block, room))
        return value

    tries = F.array(*(
        F.struct(F.lit(t).alias("trie"), F.lit(width).alias("depth"), arranged(order).alias("bits"))
        for t, (order, width) in enumerate(arrangements)
    ))
    rows = distinct.select("node", F.explode(tries).alias("x")).select("node", "x.*")
    rows = rows.withColumn("root", F.expr("shiftrightunsigned(bits, 64 - depth)"))
    # unsigned order of the bits within a subtree is the order of the bits after the root
    rows = rows.withColumn("below", F.expr("bits & (shiftleft(1L, 64 - depth) - 1)"))
    rows = rows.repartition("trie", "root").sortWithinPartitions("trie", "root", "below")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            now = np.stack([np.asarray(batch.column(c)).astype(np.int64) for c in ("trie", "depth", "root", "bits", "node")])
            held = now if held is None else np.concatenate([held, now], axis=1)
            change = np.flatnonzero((held[0, 1:] != held[0, :-1]) | (held[2, 1:] != held[2, :-1]))
            if len(change):  # the last group may go on in the next batch
                yield from links(held[:, : change[-1] + 1])
                held = held[:, change[-1] + 1 :]
        if held is not None:
            yield from links(held)

    def links(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        for trie in np.unique(rows[0]):
            _, depth, root, value, node = rows[:, rows[0] == trie]
            bounds = np.concatenate(([0], np.flatnonzero(root[1:] != root[:-1]) + 1, [len(root)]))
            pairs = trie_pairs(value.view(np.uint64), bounds, int(depth[0]), budget)
            a, b = spanning_links(len(node), pairs)
            if len(a):
                yield pa.RecordBatch.from_pydict({"a": node[a], "b": node[b]})

    return rows.select("trie", "depth", "root", "bits", "node").mapInArrow(run, "a long, b long")


def near_duplicates(
    documents: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """``id``, ``fingerprint``, ``row`` key and ``component``: the smallest id reachable over links.

    Two documents link if their fingerprints differ in at most ``max_bits`` bits.  One row per
    input row; a row with a NULL id gets the component of its fingerprint (NULL if no row of
    that fingerprint has an id).  Equal fingerprints are one node, so copies cost nothing.
    """
    prints = fingerprints(documents, id_col=id_col, text_col=text_col, shingle_words=shingle_words).checkpoint()
    nodes = prints.groupBy("fingerprint").agg(F.min("id").alias("node")).where("node is not null")
    components = with_components(nodes, fingerprint_links(nodes, max_bits))
    return prints.join(components.select("fingerprint", "component"), "fingerprint", "left").select("id", "fingerprint", "row", "component")


def drop_near_duplicates(documents: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id, with all
    its columns.

    Rows with a NULL id stay.  Rows that share id and text are one document, so they stay or go
    together; where only the id is shared, each is judged by its own text.
    """
    found = near_duplicates(documents, id_col=id_col, text_col=text_col, **options)
    return without(documents, found.where("id <> component").select("row"), id_col, text_col)
