"""Keyed tables on hand-made cells: resolution, missing columns, upserts, creation twice."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from logferry import jobs
from logferry.functions.render import keyed_row_json, keyed_row_summary
from logferry.operators import keyed as ops
from logferry.sinks.keyed import append_cells, ensure_keyed_table, upsert_records
from logferry.sources.keyed import KeyedTable, read_cells, versioned
from logferry.schemas import KEYED_QUALIFIERS, LOG_RECORD_COLUMNS, VERSION_TYPE

CELLS = "row_key string, family string, qualifier string, value string, ts_ms bigint"


def test_missing_column_gives_null(spark):
    cells = spark.createDataFrame(
        [("r1", "cf", "LogC3", "x", 1), ("r1", "cf", "LogC3", "y", 5), ("r2", "cf", "LogC0", "z", 9), ("r3", "meta", "LogC3", "m", 9)],
        CELLS,
    )
    got = dict(ops.latest_column(cells, "cf", "LogC3").collect())
    assert got == {"r1": "y", "r2": None, "r3": None}


def test_wide_rows_keep_empty_strings(spark):
    cells = spark.createDataFrame([("r1", "cf", "LogC1", "", 1), ("r2", "meta", "source", "s", 1)], CELLS)
    rows = ops.wide_rows(cells).collect()
    assert len(rows) == 1 and rows[0]["LogC1"] == "" and rows[0]["LogC0"] is None


def test_summary_and_json_forms(spark):
    cells = spark.createDataFrame([("r", "cf", "q", "abc", 5)], CELLS)
    rows = ops.scan_rows(cells, ordered=False)
    r = rows.select(keyed_row_summary("row_key", "cells").alias("s"), keyed_row_json("row_key", "cells").alias("j")).first()
    assert r["s"] == "keyvalues={r/cf:q/5/Put/vlen=3/seqid=0}"
    assert r["j"] == '{"row_key":"r","cells":{"cf:q":"abc"}}'


def test_create_twice_keeps_data(spark, tmp_root):
    kt = KeyedTable(f"{tmp_root}/keyed-{uuid.uuid4().hex}")
    assert ensure_keyed_table(spark, kt, "cf") == "created"
    append_cells(kt, versioned(spark.createDataFrame([("r", "cf", "q", "v", 1)], CELLS)))
    assert ensure_keyed_table(spark, kt, "other") == "existing"
    assert read_cells(spark, kt).count() == 1


def _records(spark, rows):
    df = spark.createDataFrame(rows, "k string, ts long, seq long, " + ", ".join(f"logC{i} string" for i in range(7)))
    version = F.struct(
        F.col("ts").alias("ts_us"), F.lit("t").alias("origin"), F.lit(0).alias("part"), F.col("seq").alias("seq"), F.lit(0).alias("pos")
    ).cast(VERSION_TYPE)
    return df, version


def test_upsert_latest_wins_and_is_idempotent(spark, tmp_root):
    kt = KeyedTable(f"{tmp_root}/keyed-{uuid.uuid4().hex}")
    ensure_keyed_table(spark, kt, "cf")
    df, version = _records(
        spark,
        [("a", 2000, 1, *"abcdefg"), ("a", 1000, 2, *"hijklmn"), ("b", 1000, 3, *"opqrstu"), ("b", 1000, 3, *"opqrstu")],
    )
    upsert_records(kt, df, version=version, key=F.col("k"))
    first = sorted(ops.current_cells(read_cells(spark, kt)).select("row_key", "qualifier", "value").collect())
    upsert_records(kt, df, version=version, key=F.col("k"))
    second = sorted(ops.current_cells(read_cells(spark, kt)).select("row_key", "qualifier", "value").collect())
    assert first == second
    assert {(r["row_key"], r["qualifier"]): r["value"] for r in first}[("a", "LogC0")] == "a"
    assert len(first) == 14


def test_stale_versions_count_copies_once(spark):
    cells = spark.createDataFrame(
        [("r", "cf", "q", "old", 1), ("r", "cf", "q", "old", 1), ("r", "cf", "q", "new", 2), ("r", "cf", "p", "x", 1)], CELLS
    )
    assert [tuple(r) for r in ops.stale_versions(cells).collect()] == [("r", 1, 2, 3)]


def test_replayed_batch_replaces_its_cells(spark, tmp_root):
    kt = KeyedTable(f"{tmp_root}/keyed-{uuid.uuid4().hex}")
    ensure_keyed_table(spark, kt, "cf")
    df, version = _records(spark, [("a", 1000, 1, *"abcdefg")])
    upsert_records(kt, df, version=version, key=F.col("k"), batch_tag="route-0")
    upsert_records(kt, df, version=version, key=F.col("k"), batch_tag="route-0")
    assert read_cells(spark, kt).count() == 7
    upsert_records(kt, df, version=version, key=F.col("k"), batch_tag="route-1")
    assert read_cells(spark, kt).count() == 14
    assert ops.current_cells(read_cells(spark, kt)).count() == 7


def test_table_without_writes_reads_empty(spark, tmp_root):
    kt = KeyedTable(f"{tmp_root}/keyed-{uuid.uuid4().hex}")
    ensure_keyed_table(spark, kt, "cf")
    assert read_cells(spark, kt).count() == 0


def test_row_key_collisions_count_tuples_and_lines(spark):
    from logferry.operators import parse

    # Made-up lines: two field tuples that give the same content key, one repeated.
    lines = spark.createDataFrame(
        [("a-b$c$d$e$f$g$h",), ("a$b-c$d$e$f$g$h",), ("a$b-c$d$e$f$g$h",), ("x$y$z$1$2$3$4",), ("bad",)], "line string"
    )
    keyed = parse.keyed_lines(lines, keep=[])
    assert [tuple(r) for r in ops.row_key_collisions(keyed).collect()] == [("row-a-b-c-d-e-f-g-h", 2, 3)]


def test_reading_a_record_table_shuffles_a_row_key_once(spark, tmp_root):
    table = KeyedTable(f"{tmp_root}/cells-{uuid.uuid4().hex}")
    ensure_keyed_table(spark, table, "cf")
    version = F.struct(F.col("id").alias("ts_us"), F.lit("t").alias("origin"), F.lit(0).alias("part"), F.col("id").alias("seq"), F.lit(0).alias("pos"))
    for first in (0, 10):
        records = spark.range(first, first + 20).select("id", *[F.concat(F.lit(c), F.col("id")).alias(c) for c in LOG_RECORD_COLUMNS])
        upsert_records(table, records, version=version.cast(VERSION_TYPE), key=F.concat(F.lit("row-"), F.col("id") % 25))
    state = jobs.current_record_cells(spark, table)
    newest = {f"row-{i % 25}": i for i in range(30)}
    want = {(key, q, f"{c}{i}") for key, i in newest.items() for q, c in zip(KEYED_QUALIFIERS, LOG_RECORD_COLUMNS)}
    assert {tuple(r) for r in state.collect()} == want and state.count() == len(want)
    plan = state._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(row_key#" in plan and "qualifier#" not in plan.split("hashpartitioning(")[1].split(")")[0]
