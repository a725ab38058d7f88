"""An FM-index over word sequences: which windows of words occur, by backward search."""

from __future__ import annotations

import numpy as np

from logferry.llm.wavelet import WaveletMatrix


class FMIndex:
    """Indexes segments (arrays of word ids, concatenated) for patterns of ``window`` words.

    Suffixes need only be in the order of their first ``window`` words, which a few sorts give.
    The words before them in that order (the Burrows-Wheeler transform) form a wavelet matrix, and
    that matrix and the number of smaller words are all that is kept.
    """

    def __init__(self, words: np.ndarray, lengths: np.ndarray, window: int):
        self.window = window
        self.alphabet, symbols = np.unique(words, return_inverse=True)
        ends = np.cumsum(lengths + 1)
        text = np.zeros(ends[-1], np.int64)  # zero closes each segment
        inside = np.ones(len(text), bool)
        inside[ends - 1] = False
        text[inside] = symbols + 1
        self.matrix = WaveletMatrix.of(text[self._sorted(text) - 1])
        self.before = np.concatenate(([0], np.cumsum(np.bincount(text))))
        self.base, _ = self.matrix.narrowed(np.arange(len(self.before) - 1), 0, 0)

    def _sorted(self, text: np.ndarray) -> np.ndarray:
        """All suffixes, ordered by their first ``window`` words."""
        ranks, known = text, 1
        while known < self.window:
            step = min(known, self.window - known)
            later = np.zeros_like(ranks)
            later[: max(len(ranks) - step, 0)] = ranks[step:]
            ranks, known = np.unique(ranks * (int(ranks.max()) + 1) + later, return_inverse=True)[1], known + step
        return np.argsort(ranks, kind="stable")

    def extended(self, word: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backward search: the rows of matches with ``word`` put before them."""
        low, high = self.matrix.narrowed(word, start, end)
        return self.before[word] + low - self.base[word], self.before[word] + high - self.base[word]

    def holds(self, passages: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Whether the windows of ``passages`` (word ids) that begin at ``places`` occur in the index.

        All windows are searched at a time, last word first; those that match nothing drop out.
        """
        symbols = np.minimum(np.searchsorted(self.alphabet, passages), len(self.alphabet) - 1)
        symbols = np.where(self.alphabet[symbols] == passages, symbols + 1, 0)
        alive = np.arange(len(places))
        start, end = np.zeros(len(places), np.int64), np.full(len(places), self.before[-1])
        for step in range(self.window - 1, -1, -1):
            word = symbols[places[alive] + step]
            alive, word, start, end = (x[word > 0] for x in (alive, word, start, end))
            start, end = self.extended(word, start, end)
            alive, start, end = (x[end > start] for x in (alive, start, end))
        found = np.zeros(len(places), bool)
        found[alive] = True
        return found


def stretches(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First place and end of every run of True."""
    edges = np.flatnonzero(np.diff(chosen.astype(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2]


def repeats(words: np.ndarray, lengths: np.ndarray, ids: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """Which places of some passages begin a window that also stands at an earlier place.

    Passage i has ``lengths[i]`` words and comes from document ``ids[i]`` at word ``starts[i]``;
    places are ordered by both.  A hash proposes the first place of every window.  Those places are
    indexed, and all later ones are searched there.  What two windows with one hash leave open goes
    through the same steps again.
    """
    passage = np.repeat(np.arange(len(ids)), lengths)
    begins = np.cumsum(lengths) - lengths
    offset = np.arange(len(words)) - begins[passage]
    open_places = np.flatnonzero(offset <= lengths[passage] - window)
    found = np.zeros(len(words), bool)
    hashes = np.zeros(max(len(words) - window + 1, 0), np.uint64)
    for k in range(window):
        hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + words[k : k + len(hashes)]
    while len(open_places):
        doc, word, key = ids[passage[open_places]], starts[passage[open_places]] + offset[open_places], hashes[open_places]
        order = np.lexsort((word, doc, key))
        doc, word, key, places = doc[order], word[order], key[order], open_places[order]
        head = np.concatenate(([True], key[1:] != key[:-1]))
        first = np.flatnonzero(head)[np.cumsum(head) - 1]
        later = (doc != doc[first]) | (word != word[first])
        if not later.any():
            break
        indexed = np.zeros(len(words), bool)
        indexed[places[np.unique(first[later])]] = True
        start, end = stretches(indexed)  # windows that follow each other are one stretch of text
        text = np.concatenate([words[a : b + window - 1] for a, b in zip(start.tolist(), end.tolist())])
        asked = places[later]
        hit = FMIndex(text, end - start + window - 1, window).holds(words, asked)
        found[asked[hit]] = True
        open_places = asked[~hit]
    return found
