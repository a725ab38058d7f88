"""Words of a text as UTF-8 bytes.

Splitting bytes keeps the definition of white space exact (the six ASCII characters and no
others) and is several times faster than splitting decoded text.
"""

from __future__ import annotations

_UPPER, _LOWER = bytes(range(65, 91)), bytes(range(97, 123))

#: Lower-cases A-Z and leaves every other byte alone.
LOWER_ASCII = bytes.maketrans(_UPPER, _LOWER)

_KEPT = set(b"0123456789") | set(_LOWER) | set(range(0x80, 0x100))

#: Lower-cases A-Z and turns every ASCII byte that is no letter or digit into a space.
LETTERS_AND_DIGITS = bytes(b if b in _KEPT else 32 for b in LOWER_ASCII)


def split_words(text: str | None, table: bytes | None = None) -> list[bytes]:
    """The words of ``text`` after translating its bytes; NULL has none."""
    if not text:
        return []
    data = text.encode("utf-8", "surrogatepass")
    return (data.translate(table) if table else data).split()
