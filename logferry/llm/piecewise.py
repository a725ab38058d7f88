"""Context-triggered piecewise hashing: fingerprints that stay alike when part of a text changes.

A rolling hash over the last seven bytes decides where one chunk ends and the next begins, so an
edit moves only the boundaries around it.  Each chunk becomes one character of a signature; of
more than three equal ones in a row three stay, as they say little about the text.

The block size sets how long chunks are on average.  It is the smallest power of two of which at
most ``CHUNKS`` cover the text.  The fingerprint also holds the signature at twice that size, so
that texts stay comparable while one is less than twice as long as the other.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

CHUNKS = 64

_WINDOW = 7
_ALPHABET = np.frombuffer((string.ascii_letters + string.digits + "+/").encode(), np.uint8)
#: Odd multipliers of the rolling hash and of the chunk hash, and the second one's inverse.
_ROLL, _CHUNK = np.uint32(0x01000193), np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_CHUNK), -1, 1 << 64))
_REPEATED = re.compile(r"(.)\1{3,}")
#: Bytes that are hashed together; a longer text is hashed alone.
_BYTES_AT_ONCE = 1 << 22


def _powers(base: np.uint64, n: int) -> np.ndarray:
    powers = np.full(n + 1, base)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _strengths(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Per byte, the number of trailing zero bits of the hash of the seven bytes that end there.

    The first bytes of a text have no full window and end no chunk above the smallest block size.
    """
    rolled = np.zeros(len(data), np.uint32)
    for _ in range(_WINDOW):
        rolled[1:] = rolled[:-1] * _ROLL
        rolled[:1] = 0
        rolled += data
    rolled ^= rolled >> np.uint32(15)
    rolled *= np.uint32(0x2C1B3C6D)
    rolled ^= rolled >> np.uint32(13)
    zeros = np.bitwise_count(~rolled & (rolled - np.uint32(1))).astype(np.uint8)
    early = (starts[:, None] + np.arange(_WINDOW - 1)).ravel()
    zeros[early[early < len(data)]] = 0
    return zeros


def _chunks(hits: np.ndarray, starts: np.ndarray, ends: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """First and end place of every chunk of the texts ``starts:ends`` (none empty), in order.

    A hit ends a chunk unless another one lies within a quarter block before it; a chunk that would
    be longer than four blocks is cut into pieces of that length.  Both rules look at nearby bytes
    only, and they keep the chunks of very uniform texts from getting too many or too few.
    """
    owner = np.searchsorted(starts, hits, "left") - 1
    inside = (owner >= 0) & (hits <= ends[owner])
    hits, owner = hits[inside], owner[inside]
    before = np.maximum(np.concatenate(([0], hits[:-1])), starts[owner])
    ends = np.union1d(hits[hits - before > block // 4], ends)
    owner = np.searchsorted(starts, ends, "left") - 1
    first = np.maximum(np.concatenate(([0], ends[:-1])), starts[owner])
    pieces = (ends - first - 1) // (4 * block) + 1
    rank = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    first = np.repeat(first, pieces) + 4 * block * rank
    return first, np.minimum(first + 4 * block, np.repeat(ends, pieces))


def piecewise_hashes(data: np.ndarray, edges: np.ndarray) -> list[str]:
    """Fingerprints ``block size:signature:signature at twice the size`` of the texts
    ``data[edges[i]:edges[i + 1]]``.  An empty text has ``1::``."""
    starts, ends = edges[:-1], edges[1:]
    strengths = _strengths(data, starts)
    # a chunk's hash depends on its bytes alone: the weight of its place is divided out again
    weighted = (data + np.uint64(1)) * _powers(_CHUNK, len(data))[:-1]
    sums, back = np.concatenate(([np.uint64(0)], np.cumsum(weighted, dtype=np.uint64))), _powers(_INVERSE, len(data))
    levels = np.ceil(np.log2(np.maximum((ends - starts) / CHUNKS, 1))).astype(int)
    signatures, hits = [["", ""] for _ in levels], np.arange(1, len(data) + 1)
    for level in range(levels.max(initial=0) + 2):
        hits = hits[strengths[hits - 1] >= level]
        wanted = np.flatnonzero(((levels == level) | (levels == level - 1)) & (ends > starts))
        if not len(wanted):
            continue
        first, stop = _chunks(hits, starts[wanted], ends[wanted], 1 << level)
        digest = (sums[stop] - sums[first]) * back[first]
        digest = (digest ^ (digest >> np.uint64(32))) * _CHUNK
        letters = _ALPHABET[digest >> np.uint64(58)].tobytes().decode()
        bounds = np.append(np.searchsorted(first, starts[wanted]), len(first)).tolist()
        for i, a, b in zip(wanted.tolist(), bounds, bounds[1:]):
            signatures[i][level - levels[i]] = _REPEATED.sub(r"\1\1\1", letters[a:b])
    return [f"{1 << int(level)}:{fine}:{coarse}" for level, (fine, coarse) in zip(levels, signatures)]


def _hash_strings(texts: pa.Array) -> Iterator[str]:
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    edges = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    at = 0
    while at < len(texts):
        end = max(int(np.searchsorted(edges, edges[at] + _BYTES_AT_ONCE, "right")) - 1, at + 1)
        yield from piecewise_hashes(data[edges[at] : edges[end]], edges[at : end + 1] - edges[at])
        at = end


@F.arrow_udf(StringType())
def _fingerprint(texts: pa.Array) -> pa.Array:
    return pa.array(_hash_strings(texts), pa.string())


def fingerprint(text: str | Column) -> Column:
    """The piecewise fingerprint of a text column; NULL counts as empty, and equal texts have equal
    fingerprints, wherever they stand."""
    return _fingerprint(text)


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1.

    One minus the edit distance of the signatures, as a share of the longer one, at the smallest
    block size that both fingerprints hold; 0 if they have none in common.  Equal fingerprints are
    fully alike, and NULL gives NULL.
    """

    def part(fingerprint: Column, i: int) -> Column:
        return F.split_part(fingerprint, F.lit(":"), F.lit(i))

    def near(x: Column, y: Column) -> Column:
        return 1 - F.levenshtein(x, y) / F.greatest(F.length(x), F.length(y), F.lit(1))

    size_a, size_b = part(a, 1).cast("long"), part(b, 1).cast("long")
    return (
        F.when(a == b, 1.0)
        .when(size_a == size_b, near(part(a, 2), part(b, 2)))
        .when(size_a == 2 * size_b, near(part(a, 2), part(b, 3)))
        .when(size_b == 2 * size_a, near(part(a, 3), part(b, 2)))
        .when(a.isNotNull() & b.isNotNull(), 0.0)
    )
