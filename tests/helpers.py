from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import Row


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(v.timestamp()) * 1_000_000 + v.microsecond
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    if isinstance(v, tuple):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def same_multiset(df, expected) -> None:
    got = Counter(spark_rows(df))
    want = Counter(tuple(norm(x) for x in e) for e in expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"
