"""Consumer routes: topic stream to keyed table, warehouse table, text archive or console.

Each route is one streaming query with its own checkpoint.  Routes run until stopped, or
with ``available_now=True`` they take everything present and stop, which suits scheduled
runs and tests.  Parsing is the same column expressions as the batch jobs, so a stream and
a batch over the same records give the same rows.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from logferry.functions.render import trace_line
from logferry.functions.text import decode_utf8, is_valid_record, log_time, row_key, split_fields, split_repaired_fields
from logferry.operators.parse import payload_line_rows
from logferry.schemas import APP_LOG_COLUMNS, DEFAULT_FAMILY, LOG_RECORD_COLUMNS, VERSION_TYPE
from logferry.sinks import catalog as catalog_sink
from logferry.sinks.console import print_lines
from logferry.sinks.keyed import ensure_keyed_table, shuffles_sized_for, upsert_records
from logferry.sinks.text import archive_batch
from logferry.sources.catalog import table_identifier
from logferry.sources.keyed import KeyedTable
from logferry.streaming.progress import MetricTotals

LINE_ID = ["topic", "partition", "offset", "timestamp"]
QUARANTINE_SCHEMA = "topic string, partition int, offset bigint, timestamp timestamp, pos int, line string, n_fields int"


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Malformed lines a route set aside under ``path`` (all micro-batches; none before the first)."""
    return _quarantined(spark, path).drop("timestamp")


def _quarantined(spark: SparkSession, path: str) -> DataFrame:
    try:
        stored = spark.read.schema(QUARANTINE_SCHEMA).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], QUARANTINE_SCHEMA)
    return stored.select(*LINE_ID, "pos", "line", "n_fields")


def replay_quarantine(spark: SparkSession, path: str, table: KeyedTable, remaining: str) -> DataFrame:
    """Parse quarantined lines again, taking a bare ``|`` as a delimiter too.

    Lines that now have seven fields are upserted into the keyed table as their route would have
    done; the others are written to the new quarantine folder ``remaining``.  Returns every
    quarantined line's place, whether it was ``recovered``, and its fields (NULL if not).
    """
    lines = _quarantined(spark, path).withColumn("fields", split_repaired_fields("line"))
    ok = is_valid_record("fields")
    parsed = lines.select(
        "*", ok.alias("recovered"), *[F.when(ok, F.get("fields", i)).alias(c) for i, c in enumerate(LOG_RECORD_COLUMNS)]
    )
    ensure_keyed_table(spark, table, DEFAULT_FAMILY)
    with shuffles_sized_for(lines):
        upsert_records(table, parsed.where("recovered"), version=line_version(), key=row_key("fields"))
    parsed.where("NOT recovered").select(*LINE_ID, "pos", "line", "n_fields").write.parquet(remaining)
    return parsed.select("topic", "partition", "offset", "pos", "recovered", *LOG_RECORD_COLUMNS)


@dataclass
class RouteRun:
    """What one run of a route did."""

    query: StreamingQuery | None = None
    outcome: str | None = None
    counts: dict[str, int] = field(default_factory=dict)
    batches: list[str] = field(default_factory=list)

    def add(self, name: str, value: int | None) -> None:
        self.counts[name] = self.counts.get(name, 0) + int(value or 0)


def run_route(
    run: RouteRun, spark: SparkSession, writer: DataStreamWriter, checkpoint: str, available_now: bool, processing_time: str | None
) -> RouteRun:
    """Start a route's query; with ``available_now`` wait for its end and take its exact counts."""
    writer = writer.option("checkpointLocation", checkpoint)
    if not available_now:
        run.query = (writer.trigger(processingTime=processing_time) if processing_time else writer).start()
        return run
    totals = MetricTotals()
    spark.streams.addListener(totals)
    try:
        run.query = writer.trigger(availableNow=True).start()
        run.query.awaitTermination()
        run.counts.update(totals.final(run.query))
    finally:
        spark.streams.removeListener(totals)
    return run


def route_tag(checkpoint: str) -> str:
    """A stable short name for a route, from its checkpoint location."""
    return hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:12]


def line_version() -> F.Column:
    """Write order of a line: record time, then topic, partition, offset and line position."""
    return F.struct(
        F.unix_micros("timestamp").alias("ts_us"),
        F.col("topic").alias("origin"),
        F.col("partition").alias("part"),
        F.col("offset").alias("seq"),
        F.col("pos").cast("int").alias("pos"),
    ).cast(VERSION_TYPE)


def parsed_lines(records: DataFrame) -> DataFrame:
    """Payload lines with their ``fields`` and ``n_fields``."""
    lines = payload_line_rows(records, keep=LINE_ID)
    return lines.withColumn("fields", split_fields("line")).withColumn("n_fields", F.size("fields"))


def topic_to_keyed(
    spark: SparkSession,
    records: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    family: str = DEFAULT_FAMILY,
    key_field: int | None = None,
    key_prefix: str = "row",
    quarantine: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> RouteRun:
    """Upsert the valid lines of a record stream into a keyed table; malformed lines are dropped.

    The row key is the content key (``row-`` + fields joined by ``-``), or with ``key_field``
    the prefix and that one field.  The newest line of a key wins by ``line_version()``, which
    comes from the record itself, so the result does not depend on how the stream is cut into
    micro-batches, and replayed batches write cells with equal versions (no change on read).
    Malformed lines are counted, and also written to the ``quarantine`` Parquet folder if given;
    the micro-batch is read once more for them, as holding its parsed lines would take many times
    its size.  Every output of a micro-batch goes to a folder named by the route and batch id, so
    a replayed batch replaces what it wrote before.
    """
    run = RouteRun(outcome=ensure_keyed_table(spark, table, family))
    lines = parsed_lines(records)
    route = route_tag(checkpoint)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        seen = Observation(f"ingest_{uuid.uuid4().hex}")
        observed = batch.observe(
            seen,
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(~is_valid_record("fields"), 1)).alias("malformed"),
        )
        valid = observed.where(is_valid_record("fields"))
        valid = valid.select("*", *[F.get("fields", i).alias(c) for i, c in enumerate(LOG_RECORD_COLUMNS)])
        key = row_key("fields", key_prefix) if key_field is None else F.concat(
            F.lit(key_prefix + "-"), F.get("fields", key_field)
        )
        tag = f"{route}-{batch_id}"
        with shuffles_sized_for(batch):
            upsert_records(table, valid, version=line_version(), key=key, family=family, batch_tag=tag)
        if quarantine:
            batch.where(~is_valid_record("fields")).select(
                *LINE_ID, F.col("pos").cast("int").alias("pos"), "line", F.col("n_fields").cast("int")
            ).write.mode("overwrite").parquet(f"{quarantine}/batch={tag}")
        run.batches.append(tag)
        metrics = seen.get
        run.add("lines", metrics.get("lines"))
        run.add("malformed", metrics.get("malformed"))

    return run_route(run, spark, lines.writeStream.foreachBatch(upsert), checkpoint, available_now, processing_time)


def topic_to_table(
    spark: SparkSession,
    records: DataFrame,
    database: str,
    table: str,
    checkpoint: str,
    columns: list[str] = LOG_RECORD_COLUMNS,
    database_location: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> RouteRun:
    """Append every payload line to a columnar warehouse table; malformed lines become NULL rows.

    Names are trimmed and quoted; the database and table are created if missing.  Several routes
    may feed one table at the same time: each micro-batch has a folder of its own in the table,
    named by route and batch, and a batch that is run again after a failure replaces that folder.
    """
    catalog_sink.ensure_database(spark, database, database_location)
    run = RouteRun(outcome=catalog_sink.ensure_table(spark, database, table, columns))
    folder = catalog_sink.batch_root(spark, database, table)
    route = route_tag(checkpoint)
    ok = is_valid_record("fields", len(columns))
    rows = (
        parsed_lines(records)
        .observe("ingest", F.count(F.lit(1)).alias("lines"), F.count(F.when(~ok, 1)).alias("malformed"))
        .select(*[F.when(ok, F.get("fields", i)).alias(c) for i, c in enumerate(columns)])
    )

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").orc(f"{folder}/{route}-{batch_id}")
        spark.catalog.refreshTable(table_identifier(database, table))

    return run_route(run, spark, rows.writeStream.foreachBatch(append), checkpoint, available_now, processing_time)


def topic_to_layouts(
    spark: SparkSession,
    records: DataFrame,
    tables: list[tuple[str, str, list[str]]],
    quarantine: str,
    checkpoint: str,
    database_location: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> RouteRun:
    """Append each payload line to the warehouse table whose column count it has.

    ``tables`` lists database, table and columns, each with another number of columns; they are
    created if missing.  Lines that fit none go to the ``quarantine`` folder.
    """
    folders = []
    for database, table, columns in tables:
        catalog_sink.ensure_database(spark, database, database_location)
        catalog_sink.ensure_table(spark, database, table, columns)
        folders.append((catalog_sink.batch_root(spark, database, table), table_identifier(database, table), columns))
    route = route_tag(checkpoint)

    def land(batch: DataFrame, batch_id: int) -> None:
        lines = batch.persist()
        try:
            for folder, name, columns in folders:
                rows = lines.where(is_valid_record("fields", len(columns)))
                rows.select(*[F.get("fields", i).alias(c) for i, c in enumerate(columns)]).write.mode("overwrite").orc(
                    f"{folder}/{route}-{batch_id}"
                )
                spark.catalog.refreshTable(name)
            lines.where(~F.col("n_fields").isin([len(columns) for *_, columns in tables])).select(
                *LINE_ID, F.col("pos").cast("int").alias("pos"), "line", F.col("n_fields").cast("int")
            ).write.mode("overwrite").parquet(f"{quarantine}/batch={route}-{batch_id}")
        finally:
            lines.unpersist()

    return run_route(RouteRun(), spark, parsed_lines(records).writeStream.foreachBatch(land), checkpoint, available_now, processing_time)


WINDOW_SCHEMA = "machine string, window_start timestamp, lines bigint, errors bigint, batch bigint"


def machine_windows(
    spark: SparkSession,
    records: DataFrame,
    output: str,
    checkpoint: str,
    width: str = "10 minutes",
    available_now: bool = True,
    processing_time: str | None = None,
) -> RouteRun:
    """Count log lines and errors per machine and window of log time, as records of one topic arrive.

    Only eleven-field lines with a real ``LogDate`` count, and copies of a record count once.
    However late a line is, it updates its window: the state keeps every window and record
    number, so a long-running query needs the RocksDB state store.  Each micro-batch writes the
    windows it changed to ``output``; ``read_machine_windows`` gives the latest counts.
    """
    field = {name: F.get("fields", i) for i, name in enumerate(APP_LOG_COLUMNS)}
    lines = parsed_lines(records.dropDuplicates(["partition", "offset"])).where(is_valid_record("fields", len(APP_LOG_COLUMNS)))
    timed = lines.select(
        field["LogMachineName"].alias("machine"),
        log_time(field["LogDate"]).alias("at"),
        F.upper(F.trim(field["LogLevel"])).isin("ERROR", "FATAL").alias("error"),
    ).where(F.col("at").isNotNull())
    counts = timed.groupBy("machine", F.window("at", width).alias("w")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("error").alias("errors")
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("machine", F.col("w.start").alias("window_start"), "lines", "errors", F.lit(batch_id).cast("long").alias("batch"))
        rows.write.mode("overwrite").parquet(f"{output}/{batch_id}")

    writer = counts.writeStream.outputMode("update").foreachBatch(store)
    return run_route(RouteRun(), spark, writer, checkpoint, available_now, processing_time)


def read_machine_windows(spark: SparkSession, output: str) -> DataFrame:
    """The latest counts of every machine and window."""
    written = spark.read.schema(WINDOW_SCHEMA).option("recursiveFileLookup", "true").parquet(output)
    latest = written.groupBy("machine", "window_start").agg(F.max_by(F.struct("lines", "errors"), "batch").alias("c"))
    return latest.select("machine", "window_start", "c.*")


def topic_to_files(
    spark: SparkSession,
    records: DataFrame,
    prefix: str,
    checkpoint: str,
    manifest: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> RouteRun:
    """Archive raw decoded payloads as text, one folder per topic and micro-batch.

    See ``logferry.sinks.text.archive_batch`` for the folder names.  With ``manifest`` the
    archived ``(topic, payload)`` rows are also written there as Parquet, one folder per
    micro-batch, which keeps payloads that hold line breaks recoverable record by record.
    """
    run = RouteRun()
    decoded = records.select("topic", "timestamp", decode_utf8("value").alias("value"))

    def archive(batch: DataFrame, batch_id: int) -> None:
        seen = Observation(f"archive_{uuid.uuid4().hex}")
        counted = batch.observe(seen, F.count(F.lit(1)).alias("consumed"))
        folders, archived = archive_batch(counted, prefix, f"{route_tag(checkpoint)}-{batch_id}")
        run.add("consumed", seen.get.get("consumed"))
        run.add("folders", len(folders))
        run.add("archived", archived)
        if manifest and folders:
            batch.where(F.col("value").isNotNull()).select("topic", F.col("value").alias("payload")).write.mode(
                "overwrite"
            ).parquet(f"{manifest}/batch={batch_id}")

    return run_route(run, spark, decoded.writeStream.foreachBatch(archive), checkpoint, available_now, processing_time)


def trace_stream(records: DataFrame) -> DataFrame:
    """Trace lines ``offset = N, key = K, value = V`` of a record stream."""
    return records.select(trace_line("offset", decode_utf8("key"), decode_utf8("value")).alias("line"))


def topic_to_console(
    spark: SparkSession,
    records: DataFrame,
    checkpoint: str,
    num_rows: int | None = None,
    transcript: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> RouteRun:
    """Print every record as a trace line on the driver's console, micro-batch by micro-batch.

    The driver holds a few megabytes of them at a time, however large the micro-batch.
    ``num_rows`` limits what is printed of each.  With ``transcript`` a second query, with a
    checkpoint of its own, appends the same lines to that Parquet folder.
    """
    run = RouteRun()
    traced = trace_stream(records)
    if transcript is not None:
        writer = traced.writeStream.format("parquet").option("path", transcript)
        run_route(RouteRun(), spark, writer, f"{checkpoint}-transcript", available_now, processing_time)

    def show(batch: DataFrame, batch_id: int) -> None:
        run.add("consumed", print_lines(batch, f"Batch: {batch_id}", num_rows))

    return run_route(run, spark, traced.writeStream.foreachBatch(show), checkpoint, available_now, processing_time)
