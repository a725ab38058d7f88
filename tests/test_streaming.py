"""Streaming routes: batch boundaries, restarts, start positions, shared targets and exact counts."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from logferry import jobs
from logferry.sinks.keyed import shuffles_sized_for
from logferry.sources.catalog import read_table
from logferry.sources.keyed import KeyedTable
from logferry.sources.topics import TopicTable, read_topic_stream
from logferry.streaming import activity, consumers
from tests import model
from tests.conftest import data_root
from tests.helpers import same_multiset, spark_rows


def _topic_files(spark, root, n_files):
    """Split the small topic table into ``n_files`` files of one topic table folder."""
    src = spark.read.parquet(f"{data_root()}/sf0.01/topic_records.parquet")
    folder = f"{root}/topics-{uuid.uuid4().hex}"
    src.repartition(n_files, "offset").write.parquet(folder)
    return TopicTable(folder), src


def test_keyed_route_independent_of_micro_batches(spark, tmp_root):
    table, _ = _topic_files(spark, tmp_root, 6)
    states = []
    for files_per_trigger in (None, 1):
        run = f"{tmp_root}/run-{uuid.uuid4().hex}"
        stream = read_topic_stream(spark, table, topics=["logs.app", "logs.web"], max_files_per_trigger=files_per_trigger)
        kt = KeyedTable(f"{run}/cells")
        result = consumers.topic_to_keyed(spark, stream, kt, f"{run}/ck")
        assert result.outcome == "created"
        states.append(sorted(spark_rows(jobs.current_record_cells(spark, kt))))
    assert states[0] == states[1]
    recs = model.rows(f"{data_root()}/sf0.01", "topic_records")
    assert states[0] == sorted(model.topic_upsert(recs, {"logs.app", "logs.web"}, lambda f: "row-" + "-".join(f)))


def test_warehouse_route_restart_takes_new_input_once(spark, tmp_root):
    folder = f"{tmp_root}/topics-{uuid.uuid4().hex}"
    src = spark.read.parquet(f"{data_root()}/sf0.01/topic_records.parquet").where(F.col("topic") == "logs.app")
    first, second = src.where(F.col("offset") % 2 == 0), src.where(F.col("offset") % 2 == 1)
    first.write.parquet(folder)
    run = f"{tmp_root}/run-{uuid.uuid4().hex}"
    db = f"wh_{uuid.uuid4().hex[:8]}"

    def consume():
        stream = read_topic_stream(spark, TopicTable(folder), topics=["logs.app"])
        return consumers.topic_to_table(spark, stream, f" {db} ", " events ", f"{run}/ck", database_location=f"{run}/{db}.db")

    r1 = consume()
    n1 = read_table(spark, db, "events").count()
    r2 = consume()
    assert read_table(spark, db, "events").count() == n1 and not r2.counts.get("lines")
    second.write.mode("append").parquet(folder)
    consume()
    recs = [r for r in model.rows(f"{data_root()}/sf0.01", "topic_records") if r["topic"] == "logs.app"]
    same_multiset(read_table(spark, db, "events"), [r[4:] for r in model.null_padded_log_records(recs)])
    assert r1.counts["malformed"] == sum(1 for r in model.null_padded_log_records(first_rows(recs)) if r[4] is None)


def first_rows(recs):
    return [r for r in recs if r["offset"] % 2 == 0]


def test_machine_windows_do_not_depend_on_micro_batches(spark, tmp_root):
    table, _ = _topic_files(spark, tmp_root, 5)
    run = f"{tmp_root}/run-{uuid.uuid4().hex}"
    for _ in range(2):
        stream = read_topic_stream(spark, table, topics=["logs.audit"], max_files_per_trigger=1)
        consumers.machine_windows(spark, stream, f"{run}/out", f"{run}/ck")
        want = model.machine_error_windows(model.rows(f"{data_root()}/sf0.01", "topic_records"))
        same_multiset(consumers.read_machine_windows(spark, f"{run}/out"), want)


def test_activity_does_not_depend_on_micro_batches(spark, tmp_root):
    table, _ = _topic_files(spark, tmp_root, 5)
    recs, run = model.rows(f"{data_root()}/sf0.01", "topic_records"), f"{tmp_root}/run-{uuid.uuid4().hex}"
    for _ in range(2):  # the second run finds nothing new
        stream = read_topic_stream(spark, table, topics=jobs.LOG_TOPICS, max_files_per_trigger=1)
        activity.store_activity(spark, stream, f"{run}/users", f"{run}/ck", who_field=4, gap_seconds=1800)
        same_multiset(activity.read_sessions(spark, f"{run}/users", 1800).where("who <> ''"), model.user_sessions(recs))
        stream = read_topic_stream(spark, table, topics=jobs.LOG_TOPICS, max_files_per_trigger=2)
        activity.store_errors(spark, stream, f"{run}/errors", f"{run}/ck-errors")
        same_multiset(activity.read_followups(spark, f"{run}/errors", *jobs.LOG_TOPICS, 600), model.error_followups(recs))


def test_resume_groups_are_independent(spark):
    folder = f"{data_root()}/sf0.01"
    got = spark_rows(jobs.stream_resume_groups(spark, folder))
    per_group = {}
    for g, *_ in got:
        per_group[g] = per_group.get(g, 0) + 1
    assert per_group.get("grp-keyed-app-2", 0) > 0 and per_group.get("grp-wh-app", 0) > 0


def test_keyed_route_quarantines_malformed_lines(spark, tmp_root):
    source = TopicTable(f"{data_root()}/sf0.01", "topic_records.parquet")
    run = f"{tmp_root}/run-{uuid.uuid4().hex}"
    stream = read_topic_stream(spark, source, topics=["logs.web"])
    result = consumers.topic_to_keyed(spark, stream, KeyedTable(f"{run}/cells"), f"{run}/ck", quarantine=f"{run}/quarantine")
    recs = [r for r in model.rows(f"{data_root()}/sf0.01", "topic_records") if r["topic"] == "logs.web"]
    want = model.quarantine_malformed_lines(recs)
    same_multiset(consumers.read_quarantine(spark, f"{run}/quarantine"), want)
    assert result.counts["malformed"] == len(want)
    assert result.counts["lines"] == len(model.payload_lines(recs))


def test_topic_records_as_a_folder_of_parts(spark, tmp_root):
    folder = f"{tmp_root}/tables-{uuid.uuid4().hex}"
    src = f"{data_root()}/sf0.001"
    for name in ["topic_records", "consumer_routes", "topic_specs", "offset_commits"]:
        spark.read.parquet(f"{src}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    assert jobs.topic_source(spark, folder).file_glob is None
    assert sorted(spark_rows(jobs.stream_resume_groups(spark, folder))) == sorted(spark_rows(jobs.stream_resume_groups(spark, src)))


def _refuse_to_hold(self, *args):
    raise AssertionError("a micro-batch was to be held in memory")


@pytest.mark.parametrize("job", ["quarantine_malformed_lines", "quarantine_replay"])
def test_no_micro_batch_is_held(spark, monkeypatch, job):
    monkeypatch.setattr(type(spark.range(0)), "persist", _refuse_to_hold)
    folder = f"{data_root()}/sf0.001"
    same_multiset(getattr(jobs, job)(spark, folder), getattr(model, job)(model.rows(folder, "topic_records")))


def test_routes_hold_no_micro_batch(spark, monkeypatch):
    monkeypatch.setattr(type(spark.range(0)), "persist", _refuse_to_hold)
    folder = f"{data_root()}/sf0.001"
    want = model.run_consumer_routes(model.rows(folder, "consumer_routes"), model.rows(folder, "topic_records"))
    same_multiset(jobs.run_consumer_routes(spark, folder), want)


def test_upserts_of_a_larger_backlog_have_more_tasks(spark, tmp_root):
    table, _ = _topic_files(spark, tmp_root, 12)
    configured = spark.conf.get("spark.sql.shuffle.partitions")
    run = f"{tmp_root}/run-{uuid.uuid4().hex}"
    cells = KeyedTable(f"{run}/cells")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # the files are small
    try:
        consumers.topic_to_keyed(spark, read_topic_stream(spark, table), cells, f"{run}/ck", quarantine=f"{run}/quarantine")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(spark.read.parquet(cells.cells_path).inputFiles()) > int(configured)  # a task writes one file
    assert spark.conf.get("spark.sql.shuffle.partitions") == configured


def test_shuffles_are_sized_for_their_input(spark):
    configured = spark.conf.get("spark.sql.shuffle.partitions")
    for partitions, want in ((1, max(4, int(configured))), (50, 200)):
        with shuffles_sized_for(spark.range(0, 100, 1, partitions)):
            assert int(spark.conf.get("spark.sql.shuffle.partitions")) == want
        assert spark.conf.get("spark.sql.shuffle.partitions") == configured


def test_replay_sizes_its_shuffle_for_the_quarantine(spark, tmp_root, monkeypatch):
    during, run = [], f"{tmp_root}/run-{uuid.uuid4().hex}"
    row = ("logs.app", 0, 1, dt.datetime(2026, 3, 1), 0, "a|b|c|d|e|f|g", 1)
    many = spark.createDataFrame([row], consumers.QUARANTINE_SCHEMA).repartition(50)
    monkeypatch.setattr(consumers, "_quarantined", lambda spark, path: many)
    monkeypatch.setattr(consumers, "upsert_records", lambda *a, **k: during.append(int(spark.conf.get("spark.sql.shuffle.partitions"))))
    consumers.replay_quarantine(spark, run, KeyedTable(f"{run}/cells"), f"{run}/remaining")
    assert during == [200]
