"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each statement reads the input tables as views under their own names and returns the rows the
job returns, in any order.  Times come out as UTC wall-clock timestamps without a zone, as Spark
returns them in a UTC session.  Tests run them next to the Spark jobs and compare the results.
Jobs whose result depends on repairing invalid UTF-8 have no statement here: DuckDB's ``decode``
rejects such bytes instead of replacing them.
"""

from __future__ import annotations

# Fields of a log line: '[|]' becomes '$', trailing '$' are dropped, split on '$'.
_FIELDS = "string_split(rtrim(replace({line}, '[|]', '$'), '$'), '$')"

_APP_COLS = "LogDate, LogLevel, LogMessage, LogProcessId, LogMachineName, LogUser, LogAppUser, LogDomaine, LogOperation, LogType, LogGuid"

PARTITION_OFFSET_RANGES = """
SELECT topic, "partition", count(DISTINCT "offset") AS records, min("offset") AS min_offset,
       max("offset") AS max_offset, max("offset") + 1 AS end_offset,
       min("timestamp") AT TIME ZONE 'UTC' AS first_ts, max("timestamp") AT TIME ZONE 'UTC' AS last_ts
FROM topic_records GROUP BY topic, "partition"
"""

PARTITION_OFFSET_GAPS = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_records),
n AS (SELECT *, lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt FROM o)
SELECT topic, "partition", "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS missing
FROM n WHERE nxt > "offset" + 1
"""

LATEST_OFFSET_COMMITS = """
SELECT group_id, topic, "partition",
       arg_max(committed_offset, (commit_ts, committed_offset)) AS committed_offset,
       max(commit_ts) AT TIME ZONE 'UTC' AS commit_ts
FROM offset_commits GROUP BY group_id, topic, "partition"
"""

CONSUMER_LAG = """
WITH routes AS (SELECT group_id, start_earliest, unnest(topics) AS topic FROM consumer_routes WHERE mode BETWEEN 0 AND 3),
parts AS (SELECT r.group_id, r.topic, p."partition", r.start_earliest
          FROM routes r JOIN topic_specs s USING (topic), range(0, s.partitions) p("partition")),
latest AS (SELECT group_id, topic, "partition", arg_max(committed_offset, (commit_ts, committed_offset)) AS committed
           FROM offset_commits GROUP BY ALL),
offs AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_records),
ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM offs GROUP BY ALL)
SELECT p.group_id, p.topic, CAST(p."partition" AS INTEGER) AS "partition", l.committed, e.end_offset,
       (SELECT count(*) FROM offs o WHERE o.topic = p.topic AND o."partition" = p."partition"
          AND CASE WHEN l.committed IS NOT NULL THEN o."offset" >= l.committed ELSE p.start_earliest END) AS pending
FROM parts p
LEFT JOIN latest l ON l.group_id = p.group_id AND l.topic = p.topic AND l."partition" = p."partition"
LEFT JOIN ends e ON e.topic = p.topic AND e."partition" = p."partition"
"""

OUT_OF_ORDER_RECORDS = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_records),
m AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM d)
SELECT topic, "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS "timestamp",
       epoch_us(before) - epoch_us("timestamp") AS lateness_us
FROM m WHERE before > "timestamp"
"""

RESENT_MESSAGES = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", "key", "value" FROM topic_records WHERE "value" IS NOT NULL),
g AS (SELECT *, min("offset") OVER w AS first_offset, count(*) OVER w AS copies FROM d
      WINDOW w AS (PARTITION BY topic, "partition", "key", "value"))
SELECT topic, "partition", "offset", first_offset, copies FROM g WHERE "offset" > first_offset
"""

PARTITION_LOAD = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", "key" FROM topic_records),
k AS (SELECT topic, "partition", "key", count(*) AS n FROM d GROUP BY ALL),
t AS (SELECT topic, "partition", sum(n) AS records, sum(n) FILTER (WHERE "key" IS NOT NULL) AS keyed,
             count("key") AS distinct_keys, arg_min("key", (-n, "key")) FILTER (WHERE "key" IS NOT NULL) AS top,
             max(n) FILTER (WHERE "key" IS NOT NULL) AS top_n
      FROM k GROUP BY ALL)
SELECT topic, "partition", CAST(records AS BIGINT) AS records, CAST(coalesce(keyed, 0) AS BIGINT) AS keyed,
       distinct_keys, decode(top) AS top_key, coalesce(top_n / records, 0.0) AS top_share
FROM t
"""

TOPIC_HOURLY_VOLUME = """
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records)
SELECT topic, date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AS "hour", count(*) AS records,
       count(*) FILTER (WHERE "value" IS NULL) AS null_values,
       CAST(sum(coalesce(octet_length("key"), 0) + coalesce(octet_length("value"), 0)) AS BIGINT) AS bytes,
       coalesce(max(octet_length("value")), 0) AS max_value_bytes
FROM d GROUP BY ALL
"""

REPLAY_DEDUP_RECORDS = """
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "key", "value",
       "timestamp" AT TIME ZONE 'UTC' AS "timestamp", timestampType
FROM topic_records
"""

WAREHOUSE_QUALITY_COUNTS = f"""
WITH d AS (SELECT {_APP_COLS}, count(*) AS n FROM app_logs GROUP BY ALL),
c AS (SELECT *, (LogDate IS NULL)::INT + (LogLevel IS NULL)::INT + (LogMessage IS NULL)::INT
        + (LogProcessId IS NULL)::INT + (LogMachineName IS NULL)::INT + (LogUser IS NULL)::INT
        + (LogAppUser IS NULL)::INT + (LogDomaine IS NULL)::INT + (LogOperation IS NULL)::INT
        + (LogType IS NULL)::INT + (LogGuid IS NULL)::INT AS nulls FROM d)
SELECT CAST(sum(n) AS BIGINT) AS "rows", CAST(coalesce(sum(n) FILTER (WHERE nulls = 11), 0) AS BIGINT) AS null_rows,
       count(*) AS distinct_rows, CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows,
       CAST(coalesce(sum(nulls * n) FILTER (WHERE nulls < 11), 0) AS BIGINT) AS null_cells
FROM c
"""

_DELIMITED = "array_to_string([" + ", ".join(f"coalesce({c}, '')" for c in _APP_COLS.split(", ")) + "], '[|]')"

DELIMITED_EXPORT_ROUND_TRIP = f"""
SELECT line, (NOT contains(line, chr(10))) AND {_FIELDS.format(line='line')} = vals AS round_trips
FROM (SELECT {_DELIMITED} AS line, [{", ".join(f"coalesce({c}, '')" for c in _APP_COLS.split(", "))}] AS vals FROM app_logs)
"""

RENDER_TABLE_ROWS = (
    "SELECT '[' || array_to_string(["
    + ", ".join(f"coalesce({c}, 'null')" for c in _APP_COLS.split(", "))
    + "], ',') || ']' AS text FROM app_logs"
)

_CURRENT = """
SELECT row_key, family, qualifier, arg_max("value", ts_ms) AS "value", max(ts_ms) AS ts_ms
FROM keyed_cells GROUP BY row_key, family, qualifier
"""

KEYED_COMPACTION = _CURRENT

KEYED_ROWS_WIDE = (
    f"WITH c AS ({_CURRENT}) SELECT row_key, "
    + ", ".join(f"max(\"value\") FILTER (WHERE qualifier = 'LogC{i}') AS LogC{i}" for i in range(7))
    + " FROM c WHERE family = 'cf' GROUP BY row_key"
)

LATEST_COLUMN_VALUE = f"""
WITH c AS ({_CURRENT})
SELECT k.row_key, c."value" FROM (SELECT DISTINCT row_key FROM keyed_cells) k
LEFT JOIN c ON c.row_key = k.row_key AND c.family = 'cf' AND c.qualifier = 'LogC3'
"""

STALE_CELL_VERSIONS = """
WITH v AS (SELECT DISTINCT row_key, family, qualifier, ts_ms, "value" FROM keyed_cells),
m AS (SELECT *, max(ts_ms) OVER (PARTITION BY row_key, family, qualifier) AS top FROM v)
SELECT row_key, count(*) FILTER (WHERE ts_ms < top) AS stale_versions,
       count(DISTINCT (family, qualifier)) AS current_cells,
       CAST(coalesce(sum(octet_length(encode("value"))) FILTER (WHERE ts_ms < top), 0) AS BIGINT) AS stale_bytes
FROM m GROUP BY row_key HAVING count(*) FILTER (WHERE ts_ms < top) > 0
"""

RENDER_KEYED_ROWS_SUMMARY = f"""
WITH c AS ({_CURRENT})
SELECT row_key, 'keyvalues={{' || string_agg(row_key || '/' || family || ':' || qualifier || '/' || ts_ms
       || '/Put/vlen=' || octet_length(encode("value")) || '/seqid=0', ', ' ORDER BY family, qualifier) || '}}' AS summary
FROM c GROUP BY row_key
"""

SCAN_KEYED_ROWS = f"""
WITH c AS ({_CURRENT})
SELECT row_key, list({{'family': family, 'qualifier': qualifier, 'value': "value", 'ts_ms': ts_ms}} ORDER BY family, qualifier) AS cells
FROM c GROUP BY row_key ORDER BY row_key
"""

KEYED_ROW_CELLS = f"""
WITH c AS ({_CURRENT})
SELECT list({{'family': family, 'qualifier': qualifier, 'value': "value"}} ORDER BY family, qualifier) AS cells
FROM c GROUP BY row_key
"""

LINE_FIELDS = f"""
WITH f AS (SELECT path, line_no, {_FIELDS.format(line='"value"')} AS f FROM log_files)
SELECT path, line_no, CAST(i - 1 AS INTEGER) AS pos, f[i] AS field, CAST(len(f) AS INTEGER) AS n_fields
FROM f, range(1, len(f) + 1) r(i)
"""

_VALID_LINES = f"""
SELECT path, line_no, {_FIELDS.format(line='"value"')} AS f FROM log_files
"""

ROW_KEYS = f"SELECT path, line_no, 'row-' || array_to_string(f, '-') AS row_key FROM ({_VALID_LINES}) WHERE len(f) = 7"

RECORD_CELLS = f"""
SELECT path, line_no, 'row-' || array_to_string(f, '-') AS row_key, 'cf' AS family, 'LogC' || (i - 1) AS qualifier, f[i] AS "value"
FROM ({_VALID_LINES}), range(1, 8) r(i) WHERE len(f) = 7
"""

NAMED_LOG_VIEW = f"SELECT {', '.join(f'f[{i + 1}] AS logC{i}' for i in range(7))} FROM ({_VALID_LINES}) WHERE len(f) = 7"

APPEND_WAREHOUSE_RECORDS = (
    f"SELECT {', '.join(f'CASE WHEN len(f) = 7 THEN f[{i + 1}] END AS logC{i}' for i in range(7))} FROM ({_VALID_LINES})"
)

UPSERT_KEYED_RECORDS = f"""
WITH v AS (SELECT path, line_no, 'row-' || array_to_string(f, '-') AS row_key, f FROM ({_VALID_LINES}) WHERE len(f) = 7),
l AS (SELECT row_key, arg_max(f, (path, line_no)) AS f FROM v GROUP BY row_key)
SELECT row_key, 'LogC' || (i - 1) AS qualifier, f[i] AS "value" FROM l, range(1, 8) r(i)
"""

BACKFILL_KEYED_FROM_FILES = f"""
WITH v AS (SELECT path, line_no, 'row-' || array_to_string(f, '-') AS row_key, f FROM ({_VALID_LINES}) WHERE len(f) = 7),
l AS (SELECT row_key, arg_max(f, (path, line_no)) AS f FROM v GROUP BY row_key),
w AS (SELECT row_key, 'cf' AS family, 'LogC' || (i - 1) AS qualifier, f[i] AS "value" FROM l, range(1, 8) r(i)),
c AS ({_CURRENT})
SELECT row_key, family, qualifier, "value" FROM w
UNION ALL
SELECT row_key, family, qualifier, "value" FROM c
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.row_key = c.row_key AND w.family = c.family AND w.qualifier = c.qualifier)
"""

ENCODE_MESSAGES = "SELECT 'logs.replay' AS topic, encode('file-load') AS \"key\", encode(\"value\") AS \"value\" FROM log_files"

READ_LOG_FILES = 'SELECT "value" FROM log_files'

APP_LOG_ROWS = f"SELECT {_APP_COLS} FROM app_logs"

JDBC_SELECT_C0 = "SELECT c0 FROM remote_rows"

TABLE_TO_TOPIC = f"SELECT 'logs.replay' AS topic, 'table-export' AS \"key\", text AS \"value\" FROM ({RENDER_TABLE_ROWS})"

FILE_TO_TOPIC = "SELECT 'logs.replay' AS topic, 'file-load' AS \"key\", \"value\" FROM log_files"

ENSURE_KEYED_TABLE = """
SELECT t.table_name, c.call, CASE c.call WHEN 1 THEN 'created' ELSE 'existing' END AS outcome
FROM (SELECT DISTINCT trim(target) AS table_name FROM consumer_routes WHERE mode = 0 AND target IS NOT NULL) t,
     (VALUES (1), (2)) c(call)
"""

KEYED_FAMILY_USAGE = """
WITH v AS (SELECT row_key, family, qualifier, ts_ms, max(octet_length(encode("value"))) AS bytes
           FROM keyed_cells GROUP BY ALL),
c AS (SELECT row_key, family, qualifier, count(*) AS versions, sum(bytes) AS bytes,
             arg_max(bytes, ts_ms) AS current_bytes FROM v GROUP BY ALL)
SELECT family, qualifier, count(*) AS "rows", CAST(sum(versions) AS BIGINT) AS versions,
       CAST(sum(versions - 1) AS BIGINT) AS stale_versions, CAST(sum(current_bytes) AS BIGINT) AS current_bytes,
       CAST(sum(bytes - current_bytes) AS BIGINT) AS stale_bytes
FROM c GROUP BY ALL
"""

CONSUMER_TIME_LAG = """
WITH routes AS (SELECT group_id, start_earliest, unnest(topics) AS topic FROM consumer_routes WHERE mode BETWEEN 0 AND 3),
parts AS (SELECT r.group_id, r.topic, p."partition", r.start_earliest
          FROM routes r JOIN topic_specs s USING (topic), range(0, s.partitions) p("partition")),
latest AS (SELECT group_id, topic, "partition", arg_max(committed_offset, (commit_ts, committed_offset)) AS committed
           FROM offset_commits GROUP BY ALL),
recs AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp" FROM topic_records),
newest AS (SELECT topic, "partition", max("timestamp") AS newest_ts FROM recs GROUP BY ALL),
unread AS (
  SELECT p.group_id, p.topic, p."partition", count(*) AS pending, min(o."timestamp") AS oldest_unread_ts
  FROM parts p LEFT JOIN latest l ON l.group_id = p.group_id AND l.topic = p.topic AND l."partition" = p."partition"
  JOIN recs o ON o.topic = p.topic AND o."partition" = p."partition"
  WHERE CASE WHEN l.committed IS NOT NULL THEN o."offset" >= l.committed ELSE p.start_earliest END
  GROUP BY ALL)
SELECT p.group_id, p.topic, CAST(p."partition" AS INTEGER) AS "partition", coalesce(u.pending, 0) AS pending,
       u.oldest_unread_ts AT TIME ZONE 'UTC' AS oldest_unread_ts, n.newest_ts AT TIME ZONE 'UTC' AS newest_ts,
       epoch_us(n.newest_ts) - epoch_us(u.oldest_unread_ts) AS lag_us
FROM parts p
LEFT JOIN newest n ON n.topic = p.topic AND n."partition" = p."partition"
LEFT JOIN unread u ON u.group_id = p.group_id AND u.topic = p.topic AND u."partition" = p."partition"
"""

KEY_ACTIVITY = """
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "key", "timestamp" FROM topic_records)
SELECT topic, decode("key") AS "key", count(*) AS records, count(DISTINCT "partition") AS partitions,
       min("timestamp") AT TIME ZONE 'UTC' AS first_ts, max("timestamp") AT TIME ZONE 'UTC' AS last_ts
FROM d GROUP BY topic, "key"
"""

COMMIT_REWINDS = """
WITH d AS (SELECT DISTINCT group_id, topic, "partition", commit_ts, committed_offset FROM offset_commits),
b AS (SELECT d.*, (SELECT max(e.committed_offset) FROM d e
                   WHERE e.group_id = d.group_id AND e.topic = d.topic AND e."partition" = d."partition"
                     AND e.commit_ts < d.commit_ts) AS highest_before FROM d)
SELECT group_id, topic, "partition", commit_ts AT TIME ZONE 'UTC' AS commit_ts, committed_offset, highest_before,
       highest_before - committed_offset AS rewound_by
FROM b WHERE committed_offset < highest_before
"""

BY_JOB: dict[str, str] = {
    "commit_rewinds": COMMIT_REWINDS,
    "key_activity": KEY_ACTIVITY,
    "keyed_family_usage": KEYED_FAMILY_USAGE,
    "consumer_time_lag": CONSUMER_TIME_LAG,
    "partition_offset_ranges": PARTITION_OFFSET_RANGES,
    "partition_offset_gaps": PARTITION_OFFSET_GAPS,
    "latest_offset_commits": LATEST_OFFSET_COMMITS,
    "consumer_lag": CONSUMER_LAG,
    "out_of_order_records": OUT_OF_ORDER_RECORDS,
    "resent_messages": RESENT_MESSAGES,
    "partition_load": PARTITION_LOAD,
    "topic_hourly_volume": TOPIC_HOURLY_VOLUME,
    "replay_dedup_records": REPLAY_DEDUP_RECORDS,
    "warehouse_quality_counts": WAREHOUSE_QUALITY_COUNTS,
    "delimited_export_round_trip": DELIMITED_EXPORT_ROUND_TRIP,
    "render_table_rows": RENDER_TABLE_ROWS,
    "keyed_compaction": KEYED_COMPACTION,
    "keyed_rows_wide": KEYED_ROWS_WIDE,
    "latest_column_value": LATEST_COLUMN_VALUE,
    "stale_cell_versions": STALE_CELL_VERSIONS,
    "render_keyed_rows_summary": RENDER_KEYED_ROWS_SUMMARY,
    "scan_keyed_rows": SCAN_KEYED_ROWS,
    "keyed_row_cells": KEYED_ROW_CELLS,
    "line_fields": LINE_FIELDS,
    "row_keys": ROW_KEYS,
    "record_cells": RECORD_CELLS,
    "named_log_view": NAMED_LOG_VIEW,
    "append_warehouse_records": APPEND_WAREHOUSE_RECORDS,
    "upsert_keyed_records": UPSERT_KEYED_RECORDS,
    "backfill_keyed_from_files": BACKFILL_KEYED_FROM_FILES,
    "encode_messages": ENCODE_MESSAGES,
    "read_log_files": READ_LOG_FILES,
    "read_warehouse_table": APP_LOG_ROWS,
    "sql_select_table": APP_LOG_ROWS,
    "app_logs_to_warehouse": APP_LOG_ROWS,
    "jdbc_select_c0": JDBC_SELECT_C0,
    "table_to_topic": TABLE_TO_TOPIC,
    "file_to_topic": FILE_TO_TOPIC,
    "ensure_keyed_table": ENSURE_KEYED_TABLE,
}
