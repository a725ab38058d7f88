"""Parsing rules for payloads and log lines, as built-in column expressions.

A payload is zero or more log lines joined by LF.  A line holds fields separated by ``$``
or by the three characters ``[|]``.  Splitting follows the JVM ``String.split`` convention:
trailing empty fields vanish, leading and inner ones stay, and nothing is trimmed, so a CR
from a CRLF payload stays in the last field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LF = "\n"
BRACKET_DELIMITER = "[|]"
DOLLAR = "$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(c: Column | str) -> Column:
    """Decode bytes as UTF-8; each maximal invalid subsequence becomes U+FFFD. NULL stays NULL."""
    return F.make_valid_utf8(_col(c).cast("string"))


def bad_utf8_sequences(c: Column | str) -> Column:
    """Number of maximal invalid UTF-8 subsequences in the bytes, 0 for valid bytes.

    Decoding replaces each of them with one U+FFFD, so the count is the U+FFFD characters
    after decoding less those already encoded in the bytes (EF BF BD at a byte boundary).
    NULL bytes give NULL.
    """
    raw = _col(c).cast("string")
    repaired = F.make_valid_utf8(raw)
    replaced = F.char_length(repaired) - F.char_length(F.replace(repaired, F.lit("\ufffd"), F.lit("")))
    encoded = F.regexp_count(F.hex(_col(c)), F.lit(r"\G(?:..)*?EFBFBD"))
    return F.when(raw.isNull(), F.lit(None).cast("long")).when(
        F.is_valid_utf8(raw), F.lit(0).cast("long")
    ).otherwise((replaced - encoded).cast("long"))


def payload_lines(text: Column | str) -> Column:
    """Lines of a decoded payload as an array; NULL when the payload has no lines.

    Trailing LFs are dropped and the rest is split on LF.  A NULL payload or one made only
    of LFs has no lines; an empty payload is one empty line.  CR stays in its line.
    """
    t = _col(text)
    body = F.rtrim(t, F.lit(LF))
    no_lines = t.isNull() | ((t != F.lit("")) & (body == F.lit("")))
    return F.when(~no_lines, F.split(body, LF, -1))


def split_fields(line: Column | str) -> Column:
    """Fields of a log line: ``[|]`` becomes ``$``, trailing ``$`` are dropped, split on ``$``.

    A bare ``|`` is data and ``$`` is always a delimiter.  An empty or all-``$`` line gives one
    empty field.
    """
    normalized = F.replace(_col(line), F.lit(BRACKET_DELIMITER), F.lit(DOLLAR))
    return F.split(F.rtrim(normalized, F.lit(DOLLAR)), r"\$", -1)


def split_repaired_fields(line: Column | str) -> Column:
    """Fields of a line whose producer also wrote a bare ``|`` where a delimiter belongs."""
    marked = F.replace(_col(line), F.lit(BRACKET_DELIMITER), F.lit(DOLLAR))
    return split_fields(F.replace(marked, F.lit("|"), F.lit(DOLLAR)))


def is_valid_record(fields: Column | str, arity: int = 7) -> Column:
    """True for a line with exactly ``arity`` fields."""
    return F.size(_col(fields)) == F.lit(arity)


def row_key(fields: Column | str, prefix: str = "row") -> Column:
    """Content row key: the prefix and every field joined by ``-``.

    Fields holding ``-`` can make two records share a key; such collisions are kept.
    """
    return F.concat(F.lit(prefix + "-"), F.array_join(_col(fields), "-"))


def utc_hour(ts: Column | str) -> Column:
    """Start of the UTC hour of a timestamp, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / F.lit(3600)) * F.lit(3600))


def is_log_time(text: Column) -> Column:
    """True for a text that is wholly of the form ``yyyy-MM-dd HH:mm:ss``, with a time of day that exists."""
    return text.rlike(r"\A\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z")


def log_time(text: Column) -> Column:
    """The UTC time in such a text; NULL for any other text or a date that does not exist."""
    return F.when(is_log_time(text), F.concat(text, F.lit("+00:00"))).try_cast("timestamp")
