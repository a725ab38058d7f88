"""Exact token ids at a fraction of the usual cost.

A BPE vocabulary encodes each word on its own, so the ids of a word are computed once and
reused.  Texts are cut only where the tokenizer itself always cuts: around a run of Latin
letters that ends before white space or plain punctuation.  Whatever has another form goes
through the tokenizer as it is, and so does a text that holds an added token of the vocabulary,
such as ``<|endoftext|>``, which is one id wherever it stands.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from struct import pack

import numpy as np
from tokenizers import Tokenizer

_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_MARKS = ".,!|$%&#*"
_PIECE = re.compile(
    rf"\n(?=[{_LETTERS}])| ?[{_LETTERS}]+(?=[ \n{_MARKS}]|\Z)| ?[{_MARKS}]+(?=[ \n]|\Z)|[ \n]*[^ \n]+|[ \n]+"
)
_WORD = re.compile(rf" ?[{_LETTERS}]+|[{_MARKS}]+")
_OTHER_SPACE = re.compile(r"[^\S \n]")
_BLOCK_CHARS = 1 << 20


def _byte_letters() -> dict[int, int]:
    """The printable stand-in of each byte in a byte-level vocabulary, by the public rule:
    printable Latin-1 characters stand for themselves, the others count up from U+0100."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: 256 + i for i, b in enumerate(others)}


_STAND_IN = _byte_letters()
_SPACE = chr(_STAND_IN[32])


class CachedEncoder:
    """Encodes texts with a byte-level BPE file of the tokenizers library.

    ``ids(text)`` gives the ids of the whole text as little-endian unsigned 32-bit integers.
    The cache holds at most ``cache_size`` pieces and starts afresh when it is full.
    """

    def __init__(self, path: str, cache_size: int = 700_000):
        self._tokenizer = Tokenizer.from_file(path)
        self._added = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._model = self._tokenizer.model
        self._folds = self._tokenizer.normalizer is not None  # lower case, white space dropped
        self._cache: dict[str, bytes] = {}
        self._cache_size = cache_size

    def _encode(self, piece: str) -> bytes:
        if _WORD.fullmatch(piece):
            word = piece.lstrip(" ").lower() if self._folds else piece
            if word.isascii():
                letters = word.replace(" ", _SPACE)
            else:
                letters = word.encode().decode("latin-1").translate(_STAND_IN)
            ids = [t.id for t in self._model.tokenize(letters)]
        else:
            ids = self._tokenizer.encode(piece, add_special_tokens=False).ids
        return pack(f"<{len(ids)}I", *ids)

    def ids(self, text: str | None) -> bytes:
        if not text:
            return b""
        if _OTHER_SPACE.search(text) or any(token in text for token in self._added):
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join(self._known(_PIECE.findall(block)) for block in _blocks(text))

    def _known(self, pieces: list[str]) -> bytes:
        cache = self._cache
        try:
            return b"".join(map(cache.__getitem__, pieces))
        except KeyError:
            if len(cache) > self._cache_size:
                cache.clear()
            for piece in pieces:
                if piece not in cache:
                    cache[piece] = self._encode(piece)
        return b"".join(map(cache.__getitem__, pieces))


def _blocks(text: str) -> Iterator[str]:
    """The text in blocks of about a million characters, cut before a space that follows a word."""
    start = 0
    while len(text) - start > _BLOCK_CHARS:
        cut = start + _BLOCK_CHARS
        while (cut := text.find(" ", cut)) > 0 and text[cut - 1] in " \n":
            cut += 1
        if cut < 0:
            break
        yield text[start:cut]
        start = cut
    yield text[start:]


_encoders: dict[str, CachedEncoder] = {}


def encoder(path: str) -> CachedEncoder:
    """One encoder per vocabulary file and worker process."""
    if path not in _encoders:
        _encoders[path] = CachedEncoder(path)
    return _encoders[path]
