"""Spark jobs against the reference SQL, run in DuckDB over the same tables."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest

from logferry import jobs
from logferry.reference_sql import BY_JOB
from tests.conftest import data_root
from tests.helpers import norm, spark_rows

TABLES = ["topic_records", "log_files", "keyed_cells", "app_logs", "remote_rows", "offset_commits", "topic_specs", "consumer_routes"]
JOBS = {
    "partition_offset_ranges": jobs.partition_offset_ranges,
    "partition_offset_gaps": jobs.partition_offset_gaps,
    "latest_offset_commits": jobs.latest_offset_commits,
    "consumer_lag": jobs.consumer_lag,
    "out_of_order_records": jobs.out_of_order_records,
    "resent_messages": jobs.resent_messages,
    "partition_load": jobs.partition_load,
    "topic_hourly_volume": jobs.topic_hourly_volume,
    "replay_dedup_records": jobs.replay_dedup_records,
    "warehouse_quality_counts": jobs.warehouse_quality_counts,
    "delimited_export_round_trip": jobs.delimited_export_round_trip,
    "render_table_rows": jobs.render_table_rows,
    "keyed_compaction": jobs.keyed_compaction,
    "keyed_rows_wide": jobs.keyed_rows_wide,
    "latest_column_value": jobs.latest_column_value,
    "stale_cell_versions": jobs.stale_cell_versions,
    "render_keyed_rows_summary": jobs.render_keyed_rows_summary,
    "scan_keyed_rows": jobs.scan_keyed_rows,
    "keyed_row_cells": jobs.keyed_row_cells,
    "line_fields": jobs.line_fields,
    "row_keys": jobs.row_keys,
    "record_cells": jobs.record_cells,
    "named_log_view": jobs.named_log_view,
    "append_warehouse_records": jobs.append_warehouse_records,
    "upsert_keyed_records": jobs.upsert_keyed_records,
    "encode_messages": jobs.encode_messages,
    "app_logs_to_warehouse": jobs.app_logs_to_warehouse,
    "ensure_keyed_table": jobs.ensure_keyed_table_job,
    "keyed_family_usage": jobs.keyed_family_usage,
    "consumer_time_lag": jobs.consumer_time_lag,
    "key_activity": jobs.key_activity,
    "commit_rewinds": jobs.commit_rewinds,
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def duck(request):
    folder = f"{data_root()}/{request.param}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


def _duck_rows(con, sql):
    return [tuple(norm(_dictless(x)) for x in r) for r in con.execute(sql).fetchall()]


def _dictless(v):
    if isinstance(v, dict):
        return tuple(_dictless(x) for x in v.values())
    if isinstance(v, list):
        return [_dictless(x) for x in v]
    return v


def _rounded(rows):
    return Counter(tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in rows)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, duck, name):
    folder, con = duck
    got = spark_rows(JOBS[name](spark, folder))
    want = _duck_rows(con, BY_JOB[name])
    if name == "scan_keyed_rows":
        assert got == want
    else:
        assert _rounded(got) == _rounded(want)
