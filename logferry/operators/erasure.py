"""Where texts name given users, and what is left of them without those users.

A text names a user if it holds the user's id as a whole run of ASCII letters and digits, so
``u0001`` is not found in ``u00017``.  The ids travel with the plan as one literal set: no join and
no shuffle of texts, however many lines name one user.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_RUN = "[0-9A-Za-z]+"
# Maps every byte to one character and back, so that bytes which are not valid UTF-8 survive.
_BYTES = "ISO-8859-1"


def checked_ids(users: list[str]) -> list[str]:
    """The ids, each once; one that is not a run of ASCII letters and digits is an error."""
    for user in users:
        if not re.fullmatch(_RUN, user):
            raise ValueError(f"not a run of letters and digits: {user!r}")
    return sorted(set(users))


def named_users(text: Column, users: list[str]) -> Column:
    """The given users that a text names, each once; none for NULL."""
    runs = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_RUN), F.lit(0))
    return F.array_distinct(F.filter(runs, lambda run: run.isin(users)))


def names_any(text: Column, users: list[str]) -> Column:
    return F.size(named_users(text, users)) > 0


def raw_lines(payload: Column) -> Column:
    """A binary payload's lines, one character per byte; NULL for NULL."""
    return F.split(F.decode(payload, _BYTES), "\n", -1)


def without_lines_of(payload: Column, users: list[str]) -> Column:
    """The binary payload without the lines that name a user; all other bytes stay as they are."""
    kept = F.filter(raw_lines(payload), lambda line: ~names_any(line, users))
    return F.encode(F.array_join(kept, "\n"), _BYTES)


def removals(texts: DataFrame, text: Column, users: list[str], store: str) -> DataFrame:
    """``user_id, store, removed``: how many rows of ``texts`` name each user."""
    named = texts.select(F.explode(named_users(text, users)).alias("user_id"))
    return named.groupBy("user_id").agg(F.count("*").alias("removed")).select("user_id", F.lit(store).alias("store"), "removed")
