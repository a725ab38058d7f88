"""A hot key holding a third of all rows: exact results and map-side combining before shuffles."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from logferry.operators import keyed as keyed_ops
from logferry.operators import topics as topic_ops
from logferry.schemas import TOPIC_RECORD_SCHEMA
from tests import model
from tests.helpers import same_multiset


def _skewed_records(n: int = 3000):
    """Made-up records: a third carry the key 'hot' with one repeated heartbeat payload."""
    rnd = random.Random(7)
    base = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(n):
        hot = i % 3 == 0
        key = b"hot" if hot else (None if i % 5 == 0 else f"k{rnd.randint(0, 50)}".encode())
        value = b"beat" if hot else f"v{i}$a$b$c$d$e$f".encode()
        ts = base + dt.timedelta(seconds=rnd.randint(0, 7200))
        rows.append({"key": key, "value": value, "topic": "t", "partition": 0 if hot else i % 4, "offset": i, "timestamp": ts, "timestampType": 0})
    return rows


def _frame(spark, rows):
    return spark.createDataFrame([tuple(r[c] for c in TOPIC_RECORD_SCHEMA.names) for r in rows], TOPIC_RECORD_SCHEMA)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_key_partition_load_and_resends(spark):
    rows = _skewed_records()
    df = _frame(spark, rows)
    load = {r[:2]: r for r in model.partition_load(rows)}
    got = {(r["topic"], r["partition"]): tuple(r) for r in topic_ops.partition_load(df).collect()}
    assert got.keys() == load.keys()
    for k, w in load.items():
        assert got[k][:6] == w[:6]
    same_multiset(topic_ops.resent_messages(df), model.resent_messages(rows))


def test_aggregations_combine_before_the_shuffle(spark):
    df = _frame(spark, _skewed_records(300))
    for plan in (_plan(topic_ops.partition_load(df)), _plan(topic_ops.resent_messages(df))):
        assert "partial_" in plan
    cells = spark.createDataFrame(
        [("hot", "cf", "q", f"v{i}", i) for i in range(200)] + [("r", "cf", "q", "x", 1)],
        "row_key string, family string, qualifier string, value string, ts_ms bigint",
    )
    for frame in (keyed_ops.current_cells(cells), keyed_ops.stale_versions(cells), keyed_ops.wide_rows(cells)):
        assert "partial_max_by" in _plan(frame)
    assert dict((r["row_key"], r["value"]) for r in keyed_ops.latest_column(cells, "cf", "q").collect()) == {"hot": "v199", "r": "x"}


def test_hot_user_key_upsert_keeps_latest_line(spark):
    latest = keyed_ops.latest_record_per_key(
        spark.createDataFrame([(f"user-u{i % 2 if i % 3 else 0}", i, *[f"f{i}"] * 7) for i in range(999)], "k string, ts long, " + ", ".join(f"logC{j} string" for j in range(7))),
        key=F.col("k"),
        version=F.struct(F.col("ts").alias("ts_us")),
    )
    got = {r["row_key"]: r["logC0"] for r in latest.collect()}
    assert got == {"user-u0": "f998", "user-u1": "f997"}
    assert "partial_max_by" in _plan(latest)
