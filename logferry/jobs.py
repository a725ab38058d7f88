"""Ready-made jobs over a folder of input tables, one function per job.

Each job takes a ``SparkSession`` and the folder holding the input tables (one Parquet file
or folder per table: ``topic_records``, ``log_files``, ``keyed_cells``, ``app_logs``,
``offset_commits``, ``topic_specs``, ``consumer_routes``) and returns a DataFrame.  Jobs that
write (tables, topics, checkpoints, archives) do so in a fresh folder below the session's
``spark.checkpoint.dir`` and return what they wrote, read back.  Warehouse databases they
create get a run suffix so that repeated runs in one session never mix.
"""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logferry.functions.render import keyed_row_json, keyed_row_summary
from logferry.functions.text import decode_utf8, split_fields, utc_hour
from logferry.operators import keyed as keyed_ops
from logferry.operators import log_reports, parse
from logferry.operators.json_fields import typed_fields
from logferry.operators import topics as topic_ops
from logferry.operators import warehouse as warehouse_ops
from logferry.plans.erasure import Stores, removal_report, write_without_users
from logferry.plans.publishing import fan_in_messages, keyed_messages, publish_messages, table_messages
from logferry.schemas import APP_LOG_COLUMNS, DEFAULT_FAMILY, KEYED_QUALIFIERS, LOG_RECORD_COLUMNS, VERSION_TYPE
from logferry.sinks import catalog as catalog_sink
from logferry.sinks.keyed import append_cells, compact_into, ensure_keyed_table, upsert_records
from logferry.sinks.topics import TopicSettings, messages, publish, settings_for
from logferry.sources.catalog import read_table, table_identifier
from logferry.sources.keyed import KeyedTable, read_cells, versioned
from logferry.sources.files import is_folder
from logferry.sources.topics import KafkaEndpoint, TopicTable, decode_records, read_topic_records, read_topic_stream
from logferry.streaming import activity, consumers
from logferry.streaming.groups import resume_groups, start_positions_report, subscribed_records
from logferry.streaming.relay import relay_stores
from logferry.streaming.routes import run_consumer_routes as dispatch_routes
from logferry.workspace import new_run_dir, run_token

LOG_TOPICS = ["logs.app", "logs.web"]
ARCHIVE_TOPICS = ["logs.app", "logs.web", "logs.batch", "logs.audit"]
REPLAY_TOPIC = "logs.replay"


# ---------------------------------------------------------------------------------------
# Inputs


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table of the folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def topic_source(spark: SparkSession, folder: str) -> TopicTable:
    """The folder's topic records as a topic table (readable in batch and as a stream).

    ``topic_records.parquet`` may be a folder of part files (read as it is) or a single file
    (read from the folder with a file-name filter, since a stream reads folders).
    """
    path = f"{folder.rstrip('/')}/topic_records.parquet"
    if is_folder(spark, path):
        return TopicTable(path)
    return TopicTable(folder.rstrip("/"), file_glob="topic_records.parquet")


def topic_records(spark: SparkSession, folder: str, topics: list[str] | None = None) -> DataFrame:
    """The folder's topic records, optionally only those of some topics (pushed to the scan)."""
    return read_topic_records(spark, topic_source(spark, folder), topics=topics)


def run_database(name: str) -> str:
    """A run-scoped database name derived from ``name`` (trimmed)."""
    return f"{name.strip()}_{run_token()}"


def _lines(spark: SparkSession, folder: str, topics: list[str] | None = None) -> DataFrame:
    return parse.payload_line_rows(topic_records(spark, folder, topics), keep=["topic", "partition", "offset", "timestamp"])


def _log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "log_files")


# ---------------------------------------------------------------------------------------
# Topic records: decoding, lines and records


def decode_topic_records(spark: SparkSession, folder: str) -> DataFrame:
    """Topic records read with the fixed record schema, key and value decoded to text."""
    return decode_records(topic_records(spark, folder))


def payload_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every payload line with its record and 0-based position."""
    return _lines(spark, folder).select("topic", "partition", "offset", F.col("pos").cast("int").alias("pos"), "line")


def valid_log_records(spark: SparkSession, folder: str) -> DataFrame:
    """Payload lines with exactly seven fields, as ``logC0..logC6``."""
    lines = _lines(spark, folder).withColumn("pos", F.col("pos").cast("int"))
    return parse.valid_records(lines, keep=["topic", "partition", "offset", "pos"])


def null_padded_log_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every payload line as seven columns; malformed lines as seven NULLs."""
    lines = _lines(spark, folder).withColumn("pos", F.col("pos").cast("int"))
    return parse.null_padded_records(lines, keep=["topic", "partition", "offset", "pos"])


def malformed_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic: records, NULL payloads, lines, valid and malformed lines."""
    return topic_ops.malformed_line_counts(topic_records(spark, folder))


def quarantine_malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest every topic into a keyed table, setting malformed lines aside in a quarantine
    table while valid lines continue to the table; returns the quarantined lines."""
    run_dir = new_run_dir(spark, "quarantine")
    stream = read_topic_stream(spark, topic_source(spark, folder))
    consumers.topic_to_keyed(
        spark, stream, KeyedTable(f"{run_dir}/log_cells"), f"{run_dir}/checkpoint", quarantine=f"{run_dir}/malformed_lines"
    )
    return consumers.read_quarantine(spark, f"{run_dir}/malformed_lines")


def quarantine_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined lines of all topics parsed again with a bare ``|`` as a delimiter too.

    Recovered lines join the keyed table that the valid ones went to; the rest stays quarantined.
    """
    run_dir = new_run_dir(spark, "quarantine")
    cells, malformed = KeyedTable(f"{run_dir}/log_cells"), f"{run_dir}/malformed_lines"
    stream = read_topic_stream(spark, topic_source(spark, folder))
    consumers.topic_to_keyed(spark, stream, cells, f"{run_dir}/checkpoint", quarantine=malformed)
    return consumers.replay_quarantine(spark, malformed, cells, remaining=f"{run_dir}/still_malformed")


def record_trace_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every record as an ``offset = .., key = .., value = ..`` line."""
    return topic_ops.record_trace_lines(topic_records(spark, folder))


def replay_dedup_records(spark: SparkSession, folder: str) -> DataFrame:
    """One record per topic, partition and offset."""
    return topic_ops.replay_dedup(topic_records(spark, folder))


def row_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Row keys that distinct field tuples share."""
    keyed = parse.keyed_lines(_lines(spark, folder), keep=[])
    return keyed_ops.row_key_collisions(keyed)


def approx_distinct_row_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic, estimated distinct content row keys of valid lines (about 1% error)."""
    return topic_ops.approx_distinct_row_keys(topic_records(spark, folder))


def approx_payload_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic, approximate p50, p90 and p99 payload sizes."""
    return topic_ops.approx_payload_size_quantiles(topic_records(spark, folder))


# ---------------------------------------------------------------------------------------
# Topic records: partitions, offsets and commits


def partition_offset_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: distinct records, first and last offset, end offset, earliest and latest time."""
    return topic_ops.partition_offset_ranges(topic_records(spark, folder))


def partition_offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of missing offsets inside each topic partition."""
    return topic_ops.partition_offset_gaps(topic_records(spark, folder))


def latest_offset_commits(spark: SparkSession, folder: str) -> DataFrame:
    """Each consumer group's current committed position per topic partition."""
    return topic_ops.latest_commits(table(spark, folder, "offset_commits"))


def commit_rewinds(spark: SparkSession, folder: str) -> DataFrame:
    """Commits that moved a consumer group's position backwards (resets and replays)."""
    return topic_ops.commit_rewinds(table(spark, folder, "offset_commits"))


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per configured group and partition: committed offset, end offset and records not yet read."""
    return topic_ops.consumer_lag(
        table(spark, folder, "consumer_routes"),
        table(spark, folder, "topic_specs"),
        table(spark, folder, "offset_commits"),
        topic_records(spark, folder),
    )


def consumer_time_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How far behind each configured group is, in records and in time, per partition."""
    return topic_ops.consumer_time_lag(
        table(spark, folder, "consumer_routes"),
        table(spark, folder, "topic_specs"),
        table(spark, folder, "offset_commits"),
        topic_records(spark, folder),
    )


def topic_retention_cut(spark: SparkSession, folder: str, cut: str = "2026-03-04 00:00:00") -> DataFrame:
    """What a retention cut at a UTC time would take from each partition, and where it then starts."""
    return topic_ops.retention_cut(topic_records(spark, folder), cut)


def out_of_order_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records timed earlier than some lower offset of their partition, with the lateness."""
    return topic_ops.out_of_order_records(topic_records(spark, folder))


def resent_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Records that repeat an earlier record's key and value in the same partition."""
    return topic_ops.resent_messages(topic_records(spark, folder))


def partition_load(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition: records, keyed records, distinct keys and the most frequent key's share."""
    return topic_ops.partition_load(topic_records(spark, folder))


def invalid_utf8_records(spark: SparkSession, folder: str) -> DataFrame:
    """Record keys and values whose bytes are not valid UTF-8, with the bad sequences."""
    return topic_ops.invalid_utf8_records(topic_records(spark, folder))


def key_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and message key: records, partitions used, and first and last record time."""
    return topic_ops.key_activity(topic_records(spark, folder))


def topic_hourly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and UTC hour: records, NULL payloads, bytes and the largest payload."""
    return topic_ops.topic_hourly_volume(topic_records(spark, folder))


# ---------------------------------------------------------------------------------------
# Text log lines


def line_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Every field of every log line, with its position and the line's field count."""
    out = parse.field_rows(_log_lines(spark, folder), keep=["path", "line_no"], line_col="value")
    return out.select("path", "line_no", F.col("pos").cast("int").alias("pos"), "field", F.col("n_fields").cast("int"))


def row_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Content row key of every valid log line."""
    keyed = parse.keyed_lines(_log_lines(spark, folder), keep=["path", "line_no"], line_col="value")
    return keyed.select("path", "line_no", "row_key")


def record_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Seven keyed cells per valid log line, under its content row key."""
    lines = _log_lines(spark, folder)
    staged = lines.select("path", "line_no", split_fields("value").alias("fields")).where(F.size("fields") == 7)
    records = staged.select(
        "path",
        "line_no",
        F.concat(F.lit("row-"), F.array_join("fields", "-")).alias("row_key"),
        *[F.get("fields", i).alias(c) for i, c in enumerate(LOG_RECORD_COLUMNS)],
    )
    return keyed_ops.record_cells(records, keep=["path", "line_no"]).select(
        "path", "line_no", "row_key", "family", "qualifier", "value"
    )


def named_log_view(spark: SparkSession, folder: str) -> DataFrame:
    """Valid log lines exposed as a session-local view and selected through SQL."""
    records = parse.valid_records(_log_lines(spark, folder), keep=[], line_col="value")
    view = parse.register_record_view(spark, records)
    return parse.select_records_sql(spark, view)


def encode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Log lines as outgoing messages of topic ``logs.replay`` under key ``file-load``."""
    return messages(_log_lines(spark, folder), REPLAY_TOPIC, value=F.col("value"), key=F.lit("file-load"))


# ---------------------------------------------------------------------------------------
# Keyed tables


def _cells(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "keyed_cells")


def scan_keyed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every keyed row with its current cells, in row-key order."""
    return keyed_ops.scan_rows(_cells(spark, folder))


def keyed_row_cells(spark: SparkSession, folder: str) -> DataFrame:
    """The current cells of every keyed row, without the row key."""
    return keyed_ops.row_cells(_cells(spark, folder))


def keyed_rows_wide(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed table in wide form: one column per log qualifier of family ``cf``."""
    return keyed_ops.wide_rows(_cells(spark, folder))


def latest_column_value(spark: SparkSession, folder: str) -> DataFrame:
    """Newest ``cf:LogC3`` value of every row key, NULL where the row lacks it."""
    return keyed_ops.latest_column(_cells(spark, folder), DEFAULT_FAMILY, "LogC3")


def keyed_family_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Per family and qualifier of the keyed table: rows, versions, stale versions and bytes."""
    return keyed_ops.family_usage(_cells(spark, folder))


def stale_cell_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Per row key: superseded versions, current cells and bytes held by old versions."""
    return keyed_ops.stale_versions(_cells(spark, folder))


def render_keyed_rows_json(spark: SparkSession, folder: str) -> DataFrame:
    """Every keyed row as a JSON object of its row key and current cell values."""
    rows = keyed_ops.scan_rows(_cells(spark, folder), with_time=False, ordered=False)
    return rows.select("row_key", keyed_row_json("row_key", "cells").alias("json"))


def render_keyed_rows_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Every keyed row in the store's summary form: coordinates and value lengths, no values."""
    rows = keyed_ops.scan_rows(_cells(spark, folder), with_time=True, ordered=False)
    return rows.select("row_key", keyed_row_summary("row_key", "cells").alias("summary"))


def keyed_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Current cells written as a new keyed table; the source table is only read."""
    target = KeyedTable(f"{new_run_dir(spark, 'compaction')}/compacted")
    compact_into(spark, _cells(spark, folder), target)
    return read_cells(spark, target).select("row_key", "family", "qualifier", "value", "ts_ms")


def written_in_second_half_hours() -> Column:
    """Versions written from minute 30 of a UTC hour to its end."""
    return F.pmod(F.col("ts_ms"), F.lit(3_600_000)) >= 1_800_000


def keyed_rollback(spark: SparkSession, folder: str, faulty: Column | None = None) -> DataFrame:
    """The keyed table written anew without the versions of a faulty load, and what that changes.

    ``faulty`` tells those versions by their columns; by default an hourly load that ran in the
    second half of every hour.  The source table is only read.
    """
    cells, faulty = _cells(spark, folder), faulty if faulty is not None else written_in_second_half_hours()
    target = KeyedTable(f"{new_run_dir(spark, 'rollback')}/restored")
    ensure_keyed_table(spark, target, DEFAULT_FAMILY)
    append_cells(target, versioned(cells.where(~faulty)))
    return keyed_ops.rollback_effects(cells, faulty)


def ensure_keyed_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """Create every configured keyed table twice in a row and report each outcome."""
    routes = table(spark, folder, "consumer_routes")
    targets = (
        routes.where((F.col("mode") == 0) & F.col("target").isNotNull())
        .groupBy(F.trim("target").alias("table_name"))
        .agg(F.min(F.trim("column_family")).alias("family"))
        .orderBy("table_name")
        .collect()
    )
    root = new_run_dir(spark, "keyed")
    report = []
    for t in targets:
        kt = KeyedTable(f"{root}/{t['table_name']}")
        for call in (1, 2):
            report.append((t["table_name"], call, ensure_keyed_table(spark, kt, t["family"] or DEFAULT_FAMILY, t["table_name"])))
    return spark.createDataFrame(report, "table_name string, call int, outcome string")


def upsert_keyed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Valid log lines upserted by content key into a new keyed table; the table state."""
    kt = KeyedTable(f"{new_run_dir(spark, 'keyed')}/log_cells")
    ensure_keyed_table(spark, kt, DEFAULT_FAMILY)
    upsert_lines(kt, _log_lines(spark, folder), write_ts_ms=0)
    return current_record_cells(spark, kt)


def upsert_lines(kt: KeyedTable, lines: DataFrame, write_ts_ms: int) -> None:
    """Upsert valid text log lines (``path, line_no, value``); later path, then line, wins."""
    keyed = parse.keyed_lines(lines, keep=["path", "line_no"], line_col="value")
    records = keyed.select(
        "path", "line_no", "row_key", *[F.get("fields", i).alias(c) for i, c in enumerate(LOG_RECORD_COLUMNS)]
    )
    version = F.struct(
        (F.lit(write_ts_ms) * F.lit(1000)).cast("long").alias("ts_us"),
        F.col("path").alias("origin"),
        F.lit(None).cast("int").alias("part"),
        F.col("line_no").alias("seq"),
        F.lit(None).cast("int").alias("pos"),
    ).cast(VERSION_TYPE)
    upsert_records(kt, records, version=version, key=F.col("row_key"))


def backfill_lines(spark: SparkSession, kt: KeyedTable, lines: DataFrame) -> DataFrame:
    """Merge valid log lines into an existing keyed table, written after every stored version.

    Only new cell versions are appended; untouched rows are not rewritten.  Returns the merged
    state as ``row_key, family, qualifier, value``.
    """
    stored_max = read_cells(spark, kt).agg(F.max("ts_ms")).first()[0]
    write_ms = max(int(time.time() * 1000), int(stored_max or 0) + 1)
    upsert_lines(kt, lines, write_ts_ms=write_ms)
    return keyed_ops.current_cells(read_cells(spark, kt)).select("row_key", "family", "qualifier", "value")


def current_record_cells(spark: SparkSession, kt: KeyedTable, family: str = DEFAULT_FAMILY) -> DataFrame:
    """State of a table of log records as ``row_key, qualifier, value`` of one family.

    Rows are resolved whole: a row key can hold all of its record, and is shuffled once, not once
    for each of its cells.
    """
    rows = keyed_ops.wide_rows(read_cells(spark, kt), family)
    cells = keyed_ops.record_cells(rows, family, fields=KEYED_QUALIFIERS)
    return cells.where(F.col("value").isNotNull()).select("row_key", "qualifier", "value")


def hourly_incremental_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Hour-by-hour growth of a keyed table fed by topic ``logs.app``."""
    records = topic_records(spark, folder, ["logs.app"])
    lines = parse.payload_line_rows(records, keep=["topic", "partition", "offset", "timestamp"])
    keyed = parse.keyed_lines(lines, keep=["topic", "partition", "offset", "timestamp", "pos"])
    staged = keyed.select(
        utc_hour("timestamp").alias("hour"), "row_key", "fields", consumers.line_version().alias("version")
    )
    hours = records.select(utc_hour("timestamp").alias("hour"))
    return keyed_ops.hourly_upsert_growth(staged, hours)


# ---------------------------------------------------------------------------------------
# Warehouse tables


def _app_logs(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "app_logs").select(*APP_LOG_COLUMNS)


def warehouse_quality_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, all-NULL rows, distinct and repeated rows and NULL cells of the warehouse table."""
    return warehouse_ops.quality_counts(_app_logs(spark, folder))


def delimited_export_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse rows as delimited lines, flagging rows the topic parser would not give back."""
    return warehouse_ops.delimited_export(_app_logs(spark, folder), APP_LOG_COLUMNS)


def render_table_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse rows as bracketed text, NULL written ``null``."""
    return warehouse_ops.rendered_rows(_app_logs(spark, folder), APP_LOG_COLUMNS)


def load_warehouse_table(
    spark: SparkSession, rows: DataFrame, database: str, table_name: str, columns: list[str], location: str | None
) -> DataFrame:
    """Create database and columnar table if missing, append ``rows`` (columns must match), read back."""
    catalog_sink.check_columns(rows, columns)
    catalog_sink.ensure_database(spark, database, location)
    catalog_sink.ensure_table(spark, database, table_name, columns)
    catalog_sink.append_rows(spark, rows, database, table_name)
    return read_table(spark, database, table_name)


def app_logs_to_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """``app_logs`` loaded into the declared eleven-column ORC table ``ops_logs.app_logs_store``."""
    database = run_database(" ops_logs ")
    location = f"{new_run_dir(spark, 'warehouse')}/{database}.db"
    return load_warehouse_table(spark, table(spark, folder, "app_logs"), f" {database} ", " app_logs_store ", APP_LOG_COLUMNS, location)


def log_message_templates(spark: SparkSession, folder: str) -> DataFrame:
    """The warehouse's log messages reduced to templates, with how many rows have each."""
    return log_reports.message_templates(_app_logs(spark, folder), "LogMessage")


def log_report_with_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Log lines by day, machine and level, with subtotals up to the grand total."""
    return log_reports.level_report(_app_logs(spark, folder))


def outage_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What each machine logged in the four hours from the start of an outage.

    The remote table stands in for an outage list: ``c1`` names the machine, ``updated_at`` the start.
    """
    outages = table(spark, folder, "remote_rows").where("c1 is not null and updated_at is not null")
    outages = outages.select("row_id", F.col("c1").alias("machine"), F.col("updated_at").alias("start"))
    outages = outages.withColumn("end", F.col("start") + F.expr("interval 4 hours"))
    return log_reports.lines_within(_app_logs(spark, folder), outages, "row_id")


def active_users_over_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct users per hour, day and week up to it, from stored hourly summaries."""
    summaries = f"{new_run_dir(spark, 'active-users')}/hours"
    log_reports.hourly_users(_app_logs(spark, folder)).write.parquet(summaries)
    return log_reports.users_over_hours(spark.read.parquet(summaries), {"users_hour": 1, "users_day": 24, "users_week": 168})


def operation_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Sequences of two and three operations, and how many users performed them in that order."""
    return log_reports.operation_sequences(_app_logs(spark, folder))


def warehouse_rewrite_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """``app_logs`` written anew as a table partitioned by day, without repeated and all-NULL rows.

    Rows of one day are gathered into few files, and a very large day is split over several tasks.
    """
    rows = warehouse_ops.distinct_by_day(_app_logs(spark, folder)).hint("rebalance", "day")
    database = run_database("ops_logs")
    catalog_sink.ensure_database(spark, database, f"{new_run_dir(spark, 'warehouse')}/{database}.db")
    rows.write.format("orc").partitionBy("day").saveAsTable(table_identifier(database, "app_logs_by_day"))
    return read_table(spark, database, "app_logs_by_day")


def append_warehouse_records(spark: SparkSession, folder: str) -> DataFrame:
    """Log lines parsed into seven columns (bad lines as NULL rows) appended to a new table."""
    rows = parse.null_padded_records(_log_lines(spark, folder), keep=[], line_col="value")
    database = run_database("ops_logs")
    location = f"{new_run_dir(spark, 'warehouse')}/{database}.db"
    return load_warehouse_table(spark, rows, database, "log_records", LOG_RECORD_COLUMNS, location)


# ---------------------------------------------------------------------------------------
# Publishing


def _publish_and_read(spark: SparkSession, folder: str, msgs: DataFrame, topic: str) -> DataFrame:
    settings = settings_for(table(spark, folder, "topic_specs"), topic)
    target = TopicTable(f"{new_run_dir(spark, 'topics')}/topics")
    publish_messages(spark, msgs, target, settings)
    return read_topic_records(spark, target, topics=[topic])


def publish_messages_job(spark: SparkSession, folder: str) -> DataFrame:
    """The key and value of every ``logs.web`` record published to topic ``logs.replay``."""
    source = topic_records(spark, folder, ["logs.web"])
    msgs = source.select(F.lit(REPLAY_TOPIC).alias("topic"), "key", "value")
    out = _publish_and_read(spark, folder, msgs, REPLAY_TOPIC)
    return out.select("topic", "key", "value", "partition", "offset")


def concurrent_publishers(spark: SparkSession, folder: str, topic: str = "merged") -> DataFrame:
    """One producer per topic, all publishing their records to one new topic at the same time.

    If a producer fails, the others finish before its error is raised.
    """
    records, target = topic_records(spark, folder), TopicTable(f"{new_run_dir(spark, 'topics')}/topics")
    sources = [r["topic"] for r in records.select("topic").distinct().collect()]

    def produce(source: str) -> None:
        own = records.where(F.col("topic") == source).select(F.lit(topic).alias("topic"), "key", "value")
        publish(spark, own, target, TopicSettings(topic, partitions=8))

    with ThreadPoolExecutor(max_workers=8) as pool:
        list(pool.map(produce, sources))
    return read_topic_records(spark, target, topics=[topic]).select("key", "value", "partition", "offset")


def keyed_to_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Every keyed row published to ``logs.replay`` as a JSON message under ``keyed-export``."""
    msgs = keyed_messages(_cells(spark, folder), REPLAY_TOPIC, "keyed-export")
    out = _publish_and_read(spark, folder, msgs, REPLAY_TOPIC)
    value = decode_utf8("value")
    return out.select(
        F.get_json_object(value, "$.row_key").alias("row_key"), "topic", decode_utf8("key").alias("key"), value.alias("value")
    )


def fan_in_to_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Log lines, keyed rows and warehouse rows published to ``logs.replay`` in one write, read back."""
    msgs = fan_in_messages(_log_lines(spark, folder), _cells(spark, folder), _app_logs(spark, folder), REPLAY_TOPIC, "fan-in")
    target = TopicTable(f"{new_run_dir(spark, 'topics')}/topics")
    publish_messages(spark, msgs, target, settings_for(table(spark, folder, "topic_specs"), REPLAY_TOPIC))
    return read_topic_records(spark, target, topics=[REPLAY_TOPIC], headers=True).select(
        F.col("headers")[0]["value"].cast("string").alias("origin"),
        "topic",
        decode_utf8("key").alias("key"),
        decode_utf8("value").alias("value"),
    )


def keyed_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Every change of the keyed table published under its row key, with old and new value.

    Messages are sorted before they get their offsets, so that a follower sees the changes of one
    row key in time order.
    """
    changes = keyed_ops.value_changes(_cells(spark, folder)).orderBy("row_key", "ts_ms", "family", "qualifier")
    body = F.to_json(F.struct("family", "qualifier", "ts_ms", "old_value", "new_value"))
    target = TopicTable(f"{new_run_dir(spark, 'topics')}/topics")
    feed = TopicSettings("keyed.changes", partitions=8)
    publish_messages(spark, messages(changes, feed.topic, value=body, key=F.col("row_key")), target, feed)
    stored = read_topic_records(spark, target, topics=[feed.topic])
    fields = "family string, qualifier string, ts_ms bigint, old_value string, new_value string"
    change = F.from_json(F.col("value").cast("string"), fields)
    return stored.select(F.col("key").cast("string").alias("row_key"), change.alias("c")).select("row_key", "c.*")


def mirror_topics_with_positions(spark: SparkSession, folder: str) -> DataFrame:
    """All topics copied with offsets that start afresh, and every group's position translated.

    The new positions are also stored as commits beside the copied topics.
    """
    records, commits = topic_records(spark, folder), table(spark, folder, "offset_commits")
    run_dir = new_run_dir(spark, "mirror")
    topic_ops.renumbered(records).write.partitionBy("topic").parquet(f"{run_dir}/topics")
    topic_ops.translated_positions(records, commits).write.parquet(f"{run_dir}/positions")
    positions = spark.read.parquet(f"{run_dir}/positions")
    positions.select(
        "group_id",
        "topic",
        "partition",
        F.col("new_position").alias("committed_offset"),
        F.current_timestamp().alias("commit_ts"),
        F.lit(None).cast("string").alias("metadata"),
    ).write.parquet(f"{run_dir}/offset_commits")
    return positions


# ---------------------------------------------------------------------------------------
# Streaming routes


def _stream(spark: SparkSession, folder: str, topics: list[str]) -> DataFrame:
    return read_topic_stream(spark, topic_source(spark, folder), topics=topics)


def topic_to_keyed(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ``logs.app`` and ``logs.web`` into a keyed table by content key; the table state."""
    run_dir = new_run_dir(spark, "topic-to-keyed")
    kt = KeyedTable(f"{run_dir}/app_log_cells")
    consumers.topic_to_keyed(spark, _stream(spark, folder, LOG_TOPICS), kt, f"{run_dir}/checkpoint")
    return current_record_cells(spark, kt)


def topic_to_keyed_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ``logs.app`` and ``logs.web`` into a keyed table keyed ``user-<logC4>``; the state."""
    run_dir = new_run_dir(spark, "topic-to-keyed-user")
    kt = KeyedTable(f"{run_dir}/user_log_cells")
    consumers.topic_to_keyed(
        spark, _stream(spark, folder, LOG_TOPICS), kt, f"{run_dir}/checkpoint", key_field=4, key_prefix="user"
    )
    return current_record_cells(spark, kt)


def _stream_to_table(spark: SparkSession, stream: DataFrame, database: str, table_name: str, columns: list[str], label: str) -> DataFrame:
    run_dir = new_run_dir(spark, label)
    db = run_database(database)
    consumers.topic_to_table(
        spark, stream, f" {db} ", f" {table_name} ", f"{run_dir}/checkpoint", columns=columns, database_location=f"{run_dir}/{db}.db"
    )
    return read_table(spark, db, table_name)


def topic_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ``logs.app`` into the ORC table ``ops_logs.app_events``, bad lines as NULL rows."""
    return _stream_to_table(spark, _stream(spark, folder, ["logs.app"]), "ops_logs", "app_events", LOG_RECORD_COLUMNS, "topic-to-table")


def topic_to_table_preset11(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ``logs.audit`` into the eleven-column table ``ops_logs.audit_events``."""
    return _stream_to_table(spark, _stream(spark, folder, ["logs.audit"]), "ops_logs", "audit_events", APP_LOG_COLUMNS, "topic-to-table11")


def table_export_reingest(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse rows exported as delimited lines, published, consumed back and landed."""
    rows = _app_logs(spark, folder)
    topic = "logs.audit"
    msgs = table_messages(rows, topic, None, form="delimited")
    settings = settings_for(table(spark, folder, "topic_specs"), topic)
    target = TopicTable(f"{new_run_dir(spark, 'topics')}/topics")
    publish_messages(spark, msgs, target, settings)
    stream = read_topic_stream(spark, target, topics=[topic])
    return _stream_to_table(spark, stream, "ops_logs", "app_logs_reingested", APP_LOG_COLUMNS, "reingest")


def topic_to_files(spark: SparkSession, folder: str) -> DataFrame:
    """Raw payloads of the log topics archived as text per micro-batch; the archived records."""
    run_dir = new_run_dir(spark, "topic-to-files")
    manifest = f"{run_dir}/manifest"
    run = consumers.topic_to_files(
        spark, _stream(spark, folder, ARCHIVE_TOPICS), f"{run_dir}/archive/raw/", f"{run_dir}/checkpoint", manifest=manifest
    )
    if not run.counts.get("archived"):
        return spark.createDataFrame([], "topic string, payload string")
    return spark.read.schema("topic string, payload string").parquet(manifest).select("topic", "payload")


def topic_to_console(spark: SparkSession, folder: str) -> DataFrame:
    """Trace lines of ``logs.replay`` printed per micro-batch; the lines printed."""
    run_dir = new_run_dir(spark, "topic-to-console")
    transcript = f"{run_dir}/transcript"
    consumers.topic_to_console(spark, _stream(spark, folder, [REPLAY_TOPIC]), f"{run_dir}/checkpoint", transcript=transcript)
    return spark.read.schema("line string").parquet(transcript).select("line")


def stream_resume_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every configured group restarted from its committed positions; the records each read."""
    run_dir = new_run_dir(spark, "resume")
    return resume_groups(
        spark,
        topic_source(spark, folder),
        table(spark, folder, "consumer_routes"),
        table(spark, folder, "topic_specs"),
        table(spark, folder, "offset_commits"),
        f"{run_dir}/read",
        f"{run_dir}/checkpoints",
    )


def stream_start_position(spark: SparkSession, folder: str) -> DataFrame:
    """Every configured group started fresh at its configured end of the log."""
    run_dir = new_run_dir(spark, "start")
    return start_positions_report(
        spark,
        topic_source(spark, folder),
        table(spark, folder, "consumer_routes"),
        table(spark, folder, "topic_specs"),
        f"{run_dir}/read",
        f"{run_dir}/checkpoints",
    )


def subscribe_topic_list(spark: SparkSession, folder: str) -> DataFrame:
    """A stream subscribed to ``logs.app`` and ``logs.audit``; the records read."""
    run_dir = new_run_dir(spark, "subscribe")
    return subscribed_records(
        spark, topic_source(spark, folder), f"{run_dir}/out", f"{run_dir}/checkpoint", topics=["logs.app", "logs.audit"]
    )


def consumers_to_shared_table(spark: SparkSession, folder: str, max_files_per_batch: int | None = None) -> DataFrame:
    """Two consumer groups that append to one warehouse table at the same time; the table.

    ``max_files_per_batch`` limits what each group takes in at a time.
    """
    run_dir, db = new_run_dir(spark, "shared-table"), run_database("ops_logs")
    groups = [("grp-a", ["logs.app", "logs.web"]), ("grp-b", ["logs.app", "logs.batch"])]
    routes = spark.createDataFrame(
        [(group, 1, topics, f"{db}.log_events", None, True) for group, topics in groups],
        "group_id string, mode int, topics array<string>, target string, column_family string, start_earliest boolean",
    )
    report = dispatch_routes(
        spark, topic_source(spark, folder), routes, f"{run_dir}/keyed", f"{run_dir}/archive", f"{run_dir}/checkpoints", f"{run_dir}/warehouse",
        max_files_per_trigger=max_files_per_batch,
    )
    failed = report.where("error IS NOT NULL").collect()
    if failed:
        raise RuntimeError(f"routes failed: {failed}")
    return read_table(spark, db, "log_events")


def relay_stores_through_topic(
    spark: SparkSession, folder: str, topic: str = "relay", keys: tuple[str, str, str] = ("file", "keyed", "table"),
    endpoint: TopicTable | KafkaEndpoint | None = None,
) -> DataFrame:
    """Log lines, keyed rows and warehouse rows sent through one topic into the table of their layout.

    Without an ``endpoint`` the topic is a new topic table.
    """
    run_dir = new_run_dir(spark, "relay")
    return relay_stores(
        spark, _log_lines(spark, folder), _cells(spark, folder), _app_logs(spark, folder),
        endpoint or TopicTable(f"{run_dir}/topics"), TopicSettings(topic, partitions=8), keys, run_database("ops_logs"), run_dir,
    )


def machine_error_windows(spark: SparkSession, folder: str) -> DataFrame:
    """The audit topic watched as a stream: lines and errors per machine and ten minutes of log time."""
    run_dir = new_run_dir(spark, "machine-errors")
    consumers.machine_windows(spark, _stream(spark, folder, ["logs.audit"]), f"{run_dir}/windows", f"{run_dir}/checkpoint")
    return consumers.read_machine_windows(spark, f"{run_dir}/windows")


def user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's sessions over the application and web logs, which end after 30 minutes without a line."""
    run_dir, gap = new_run_dir(spark, "sessions"), 30 * 60
    activity.store_activity(spark, _stream(spark, folder, LOG_TOPICS), f"{run_dir}/activity", f"{run_dir}/checkpoint", who_field=4, gap_seconds=gap)
    sessions = activity.read_sessions(spark, f"{run_dir}/activity", gap).where("who <> ''")
    return sessions.withColumnsRenamed({"who": "user", "first": "session_start", "last": "session_end"})


def silent_machines(spark: SparkSession, folder: str) -> DataFrame:
    """Every time that a machine logged nothing to the audit topic for more than an hour."""
    run_dir, gap, machine = new_run_dir(spark, "silences"), 60 * 60, APP_LOG_COLUMNS.index("LogMachineName")
    activity.store_activity(
        spark, _stream(spark, folder, ["logs.audit"]), f"{run_dir}/activity", f"{run_dir}/checkpoint", machine, gap, arity=len(APP_LOG_COLUMNS)
    )
    return activity.read_silences(spark, f"{run_dir}/activity", gap).withColumnRenamed("who", "machine")


def error_followups(spark: SparkSession, folder: str) -> DataFrame:
    """Application errors, each with the first web error on its machine within ten minutes."""
    run_dir = new_run_dir(spark, "followups")
    activity.store_errors(spark, _stream(spark, folder, LOG_TOPICS), f"{run_dir}/errors", f"{run_dir}/checkpoint")
    return activity.read_followups(spark, f"{run_dir}/errors", *LOG_TOPICS, within_seconds=600)


def users_to_erase() -> list[str]:
    """Every tenth of the first 5,000 user ids, from ``u00007`` on."""
    return [f"u{n:05}" for n in range(7, 5000, 10)]


def erase_users(spark: SparkSession, folder: str, users: list[str] | None = None) -> DataFrame:
    """Topics, log files, keyed table and warehouse written anew without some users; what each store lost."""
    users = users_to_erase() if users is None else users
    stores = Stores(topic_records(spark, folder), _log_lines(spark, folder), _cells(spark, folder), _app_logs(spark, folder))
    write_without_users(spark, stores, users, new_run_dir(spark, "erasure"), run_database("ops_logs"), "app_logs")
    return removal_report(stores, users)


def typed_event_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Events with one typed column per field of their JSON properties, whatever fields occur."""
    return typed_fields(table(spark, folder, "events"), "props")


def run_consumer_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Every configured consumer route run once by its mode, with a report per route.

    A route that failed has NULL counts.
    """
    run_dir, token = new_run_dir(spark, "routes"), run_token()
    return dispatch_routes(
        spark,
        topic_source(spark, folder),
        table(spark, folder, "consumer_routes"),
        keyed_root=f"{run_dir}/keyed",
        archive_root=f"{run_dir}/archive",
        checkpoint_root=f"{run_dir}/checkpoints",
        database_root=f"{run_dir}/warehouse",
        database_name=lambda name: f"{name}_{token}",
    ).drop("error")


# ---------------------------------------------------------------------------------------
# Flagship


def keyed_state_from_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Batch form of the keyed ingest route: the state after upserting every valid line of
    ``logs.app`` and ``logs.web`` by content key, as ``row_key, qualifier, value``."""
    lines = _lines(spark, folder, LOG_TOPICS)
    keyed = parse.keyed_lines(lines, keep=["topic", "partition", "offset", "timestamp", "pos"])
    records = keyed.select(
        "row_key", consumers.line_version().alias("version"), *[F.get("fields", i).alias(c) for i, c in enumerate(LOG_RECORD_COLUMNS)]
    )
    latest = keyed_ops.latest_record_per_key(records, key=F.col("row_key"), version=F.col("version"))
    return keyed_ops.record_cells(latest).select("row_key", "qualifier", "value")
