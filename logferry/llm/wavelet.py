"""A wavelet matrix: an integer sequence as succinct bit-planes with rank and select.

Plane by plane, from the highest bit down, the sequence's bits are stored and its elements are
dealt out by that bit, zeros first, in a stable way.  One structure then answers which value
stands at a position, how often a value occurs before it, and where its k-th occurrence is.
"""

from __future__ import annotations

import struct

import numpy as np
import zstandard

_MAGIC = b"WVM1"
_WORD = 64


class WaveletMatrix:
    def __init__(self, length: int, planes: list[np.ndarray], zeros: list[int]):
        """``planes``: packed bits, highest bit first, eight to a byte (little-endian)."""
        self.length, self.planes, self.zeros = length, planes, zeros
        self._ranks: list[np.ndarray] = []

    @classmethod
    def of(cls, values: np.ndarray) -> WaveletMatrix:
        bits = max(1, int(values.max(initial=0)).bit_length())
        planes, zeros = [], []
        for shift in range(bits - 1, -1, -1):
            ones = (values >> shift) & 1 == 1
            planes.append(np.packbits(ones, bitorder="little"))
            low = values[~ones]
            zeros.append(len(low))
            values = np.concatenate([low, values[ones]])
        return cls(len(values), planes, zeros)

    def _bits(self, plane: int) -> np.ndarray:
        return np.unpackbits(self.planes[plane], count=self.length, bitorder="little").view(bool)

    def values(self, dtype=np.uint32) -> np.ndarray:
        """The whole sequence, rebuilt from the lowest plane up."""
        out = np.zeros(self.length, dtype)
        for plane in range(len(self.planes) - 1, -1, -1):
            ones, zeros = self._bits(plane), self.zeros[plane]
            above = np.empty_like(out)
            above[~ones] = out[:zeros]
            above[ones] = out[zeros:] | dtype(1 << (len(self.planes) - 1 - plane))
            out = above
        return out

    # -- rank and select, each for many positions at once ---------------------------------

    def _directory(self, plane: int) -> tuple[np.ndarray, np.ndarray]:
        """The plane as 64-bit words, and the ones before each word."""
        if not self._ranks:
            for packed in self.planes:
                words = np.zeros(self.length // _WORD + 1, np.uint64)
                words.view(np.uint8)[: len(packed)] = packed
                before = np.concatenate(([0], np.cumsum(np.bitwise_count(words), dtype=np.int64)))
                self._ranks.append((words, before))
        return self._ranks[plane]

    def _ones_before(self, plane: int, at: np.ndarray) -> np.ndarray:
        words, before = self._directory(plane)
        word = at // _WORD
        mask = (np.uint64(1) << (at % _WORD).astype(np.uint64)) - np.uint64(1)
        return before[word] + np.bitwise_count(words[word] & mask)

    def access(self, at) -> np.ndarray:
        """The values at the positions ``at``."""
        at, out = np.asarray(at, np.int64), np.zeros(np.shape(at), np.int64)
        for plane, zeros in enumerate(self.zeros):
            words, _ = self._directory(plane)
            one = (words[at // _WORD] >> (at % _WORD).astype(np.uint64)) & np.uint64(1) == 1
            before = self._ones_before(plane, at)
            at = np.where(one, zeros + before, at - before)
            out = out * 2 + one
        return out

    def rank(self, value, at) -> np.ndarray:
        """How often ``value`` occurs before the positions ``at``."""
        start, end = self.narrowed(value, 0, at)
        return end - start

    def narrowed(self, value, start, at) -> tuple[np.ndarray, np.ndarray]:
        """The range ``start:at`` after all planes, where only occurrences of ``value`` are left.

        Its length is their number; its ends count from the first occurrence of all.
        """
        value, start, at = np.broadcast_arrays(*(np.asarray(x, np.int64) for x in (value, start, at)))
        known = value >> len(self.planes) == 0
        for plane, zeros in enumerate(self.zeros):
            one = value >> (len(self.planes) - 1 - plane) & 1 == 1
            first, last = self._ones_before(plane, start), self._ones_before(plane, at)
            start, at = np.where(one, zeros + first, start - first), np.where(one, zeros + last, at - last)
        return start, np.where(known, at, start)

    def count(self, value: int) -> int:
        return int(self.rank(value, self.length))

    def select(self, value: int, k) -> np.ndarray:
        """The position of the k-th occurrence (from 0) of ``value``; k may be an array."""
        start, _ = self.narrowed(value, 0, self.length)
        at = np.asarray(k, np.int64) + start
        for plane in range(len(self.planes) - 1, -1, -1):
            _, before = self._directory(plane)
            zeros = self.zeros[plane]
            bits = self._bits(plane)
            if value >> (len(self.planes) - 1 - plane) & 1:
                at = np.flatnonzero(bits)[at - zeros]
            else:
                at = np.flatnonzero(~bits)[at]
        return at

    def occurrences(self, value: int) -> np.ndarray:
        """All positions of ``value``, ascending."""
        return self.select(value, np.arange(self.count(value)))

    # -- the file form --------------------------------------------------------------------

    def dumps(self) -> bytes:
        """Header, the number of zeros and stored bytes of each plane, then the compressed planes."""
        packer = zstandard.ZstdCompressor(level=1)
        stored = [packer.compress(p.tobytes()) for p in self.planes]
        sizes = [x for pair in zip(self.zeros, map(len, stored)) for x in pair]
        return _MAGIC + struct.pack(f"<QI{len(sizes)}Q", self.length, len(stored), *sizes) + b"".join(stored)

    @classmethod
    def loads(cls, data: bytes) -> WaveletMatrix:
        if data[:4] != _MAGIC:
            raise ValueError("not a wavelet matrix")
        length, planes = struct.unpack_from("<QI", data, 4)
        sizes = struct.unpack_from(f"<{2 * planes}Q", data, 16)
        at, stored, reader = 16 + 16 * planes, [], zstandard.ZstdDecompressor()
        for size in sizes[1::2]:
            stored.append(np.frombuffer(reader.decompress(data[at : at + size]), np.uint8))
            at += size
        return cls(length, stored, list(sizes[::2]))
