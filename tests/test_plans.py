"""Plan shape: parsing and rendering stay in one stage; no job evaluates Python per row."""

from __future__ import annotations

import re

import pytest

from logferry import jobs
from tests.conftest import data_root

NARROW = [
    jobs.valid_log_records,
    jobs.null_padded_log_records,
    jobs.payload_lines_job,
    jobs.line_fields,
    jobs.row_keys,
    jobs.record_cells,
    jobs.record_trace_lines,
    jobs.decode_topic_records,
    jobs.render_table_rows,
    jobs.delimited_export_round_trip,
    jobs.encode_messages,
]
ALL_BATCH = NARROW + [
    jobs.partition_offset_ranges,
    jobs.partition_offset_gaps,
    jobs.consumer_lag,
    jobs.out_of_order_records,
    jobs.resent_messages,
    jobs.partition_load,
    jobs.topic_hourly_volume,
    jobs.invalid_utf8_records,
    jobs.malformed_line_counts,
    jobs.approx_distinct_row_keys,
    jobs.row_key_collisions,
    jobs.hourly_incremental_upsert,
    jobs.scan_keyed_rows,
    jobs.keyed_rows_wide,
    jobs.latest_column_value,
    jobs.stale_cell_versions,
    jobs.render_keyed_rows_json,
    jobs.warehouse_quality_counts,
    jobs.keyed_state_from_topics,
]
PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas|PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", NARROW, ids=lambda j: j.__name__)
def test_narrow_jobs_do_not_shuffle(spark, job):
    plan = _plan(job(spark, f"{data_root()}/sf0.001"))
    assert "Exchange" not in plan


@pytest.mark.parametrize("job", ALL_BATCH, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, job):
    assert not PYTHON_NODES.search(_plan(job(spark, f"{data_root()}/sf0.001")))


def test_topic_filter_reaches_the_scan(spark):
    df = jobs.keyed_state_from_topics(spark, f"{data_root()}/sf0.001")
    text = df._jdf.queryExecution().toString()
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert pushed and all("In(topic, [logs.app,logs.web])" in line for line in pushed)


def test_gap_job_shuffles_all_offsets_once(spark):
    plan = _plan(jobs.partition_offset_gaps(spark, f"{data_root()}/sf0.001"))
    assert plan.count("REPARTITION_BY_COL") == 1
