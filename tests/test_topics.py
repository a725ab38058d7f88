"""Topic analytics with small offset buckets, publishing laws and Kafka option mapping."""

from __future__ import annotations

import datetime as dt
import random
import uuid

import pytest
from pyspark.sql import functions as F

from logferry.operators import topics as ops
from logferry.schemas import TOPIC_RECORD_SCHEMA
from tests import model
from tests.helpers import same_multiset


def _random_records(seed: int, n: int = 400):
    rnd = random.Random(seed)
    base = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = []
    for p in range(3):
        offsets = sorted(rnd.sample(range(0, 60), 25))
        for o in offsets:
            ts = base + dt.timedelta(seconds=rnd.randint(0, 500))
            rows.append({"key": None, "value": b"x", "topic": "t", "partition": p, "offset": o, "timestamp": ts, "timestampType": 0})
    return rows + rows[:10]


@pytest.mark.parametrize("width", [1, 3, 7, 1 << 20])
def test_gaps_and_lateness_across_buckets(spark, width):
    recs = _random_records(width)
    df = spark.createDataFrame([tuple(r[c] for c in TOPIC_RECORD_SCHEMA.names) for r in recs], TOPIC_RECORD_SCHEMA)
    same_multiset(ops.partition_offset_gaps(df, width=width), model.partition_offset_gaps(recs))
    same_multiset(ops.out_of_order_records(df, width=width), model.out_of_order_records(recs))


def test_hours_are_utc_in_any_session_time_zone(spark):
    from logferry.functions.text import utc_hour

    df = spark.createDataFrame([(dt.datetime(2026, 3, 1, 10, 59, 59, tzinfo=dt.timezone.utc),)], "ts timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        got = df.select(F.unix_seconds(utc_hour("ts")).alias("h")).first()["h"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == int(dt.datetime(2026, 3, 1, 10, tzinfo=dt.timezone.utc).timestamp())


def test_line_counts_do_not_depend_on_ansi_mode(spark):
    rows = [(None, bytearray(b"a$b$c$d$e$f$g\n\nx"), "t", 0, 0, None, 0), (None, None, "t", 0, 1, None, 0), (None, bytearray(b"\n"), "t", 0, 2, None, 0)]
    df = spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)
    previous = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        got = ops.malformed_line_counts(df).first()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
    assert tuple(got) == ("t", 3, 1, 3, 1, 2)


@pytest.mark.parametrize("width", [1, 5_000_000, 3_600_000_000])
def test_commit_rewinds_across_time_buckets(spark, width):
    base = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    # Made-up commit log: a reset to 3 after 10, a retried commit, and a rewind within one second.
    rows = [("g", "t", 0, 10, base), ("g", "t", 0, 3, base + dt.timedelta(seconds=5)),
            ("g", "t", 0, 3, base + dt.timedelta(seconds=5)), ("g", "t", 0, 12, base + dt.timedelta(seconds=9)),
            ("g", "t", 0, 11, base + dt.timedelta(seconds=10)), ("g", "t", 1, 4, base)]
    df = spark.createDataFrame(rows, "group_id string, topic string, partition int, committed_offset bigint, commit_ts timestamp")
    commits = [dict(zip(["group_id", "topic", "partition", "committed_offset", "commit_ts"], r)) for r in rows]
    same_multiset(ops.commit_rewinds(df, width_us=width), model.commit_rewinds(commits))
    assert len(model.commit_rewinds(commits)) == 2
