"""Who was active when, kept up to date as records arrive: sessions, silences and follow-up errors.

Micro-batches only add summaries that can be merged in any order, and the report is made from the
stored summaries.  So no line is ever too late, the result does not depend on how the stream was
cut, and a query keeps no state but the numbers of the records that it has seen.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logferry.functions.text import decode_utf8, is_valid_record, payload_lines, split_fields
from logferry.streaming.consumers import LINE_ID, RouteRun, parsed_lines, run_route

STRETCH_SCHEMA = "who string, first timestamp, last timestamp, lines bigint, errors bigint"
ERROR_SCHEMA = "topic string, partition int, offset bigint, pos int, machine string, at timestamp"


def is_error(level: Column) -> Column:
    """Whether a log level is ERROR or FATAL, ignoring case and surrounding spaces."""
    return F.upper(F.trim(level)).isin("ERROR", "FATAL")


def slot(at: str, seconds: int) -> Column:
    """Number of the time slot of that width."""
    return F.floor(F.unix_micros(at) / F.lit(seconds * 1_000_000))


def store_batches(
    spark: SparkSession, rows: DataFrame, summary: Callable[[DataFrame], DataFrame], output: str, checkpoint: str,
    available_now: bool = True, processing_time: str | None = None,
) -> RouteRun:
    """Write ``summary`` of each micro-batch to a folder of its own, which a repeated batch replaces."""

    def store(batch: DataFrame, batch_id: int) -> None:
        summary(batch).write.mode("overwrite").parquet(f"{output}/{batch_id}")

    return run_route(RouteRun(), spark, rows.writeStream.foreachBatch(store), checkpoint, available_now, processing_time)


def _stored(spark: SparkSession, schema: str, output: str) -> DataFrame:
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(output)


def store_activity(
    spark: SparkSession, records: DataFrame, output: str, checkpoint: str, who_field: int, gap_seconds: int, arity: int = 7, **timing
) -> RouteRun:
    """Add up the log lines of each user or machine (field ``who_field``) as records arrive.

    Lines less than a gap apart belong together anyway, so each micro-batch stores one row per name
    and slot of that width.  Records without a valid line are kept under NULL, as they still tell how
    far time has come.  Copies of a record count once, and a line has its record's time.
    """
    unique = records.dropDuplicates(["topic", "partition", "offset"])
    lines = unique.select("timestamp", F.explode_outer(payload_lines(decode_utf8("value"))).alias("line"))
    fields = lines.select("timestamp", split_fields("line").alias("fields"))
    named = F.when(is_valid_record("fields", arity), F.get("fields", who_field))
    rows = fields.select("timestamp", named.alias("who"), is_error(F.get("fields", 1)).alias("error"))

    def summary(batch: DataFrame) -> DataFrame:
        stretch = F.min("timestamp").alias("first"), F.max("timestamp").alias("last")
        counts = F.count(F.lit(1)).alias("lines"), F.count_if("error").alias("errors")
        return batch.groupBy("who", slot("timestamp", gap_seconds).alias("slot")).agg(*stretch, *counts).drop("slot")

    return store_batches(spark, rows, summary, output, checkpoint, **timing)


def read_sessions(spark: SparkSession, output: str, gap_seconds: int) -> DataFrame:
    """The longest stretches of activity without a break of more than ``gap_seconds``.

    ``who``, ``first``, ``last``, ``lines`` and ``errors``, from what ``store_activity`` stored with
    the same gap.
    """
    slots = _stored(spark, STRETCH_SCHEMA, output).where("who is not null").groupBy("who", slot("first", gap_seconds).alias("slot")).agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("lines").alias("lines"), F.sum("errors").alias("errors")
    )
    in_order = Window.partitionBy("who").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    marked = slots.withColumn("starts", F.when(pause <= gap_seconds * 1_000_000, 0).otherwise(1))
    numbered = marked.withColumn("session", F.sum("starts").over(in_order))
    return numbered.groupBy("who", "session").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("lines").alias("lines"), F.sum("errors").alias("errors")
    ).drop("session")


def read_silences(spark: SparkSession, output: str, gap_seconds: int) -> DataFrame:
    """Times of more than ``gap_seconds`` in which someone known logged nothing.

    ``who``, ``last_seen`` and ``seen_again``.  The latter is NULL for those who are still silent,
    judged by the newest record of all.
    """
    newest = _stored(spark, STRETCH_SCHEMA, output).agg(F.max("last").alias("newest"))
    back = F.lead("first").over(Window.partitionBy("who").orderBy("first"))
    found = read_sessions(spark, output, gap_seconds).select("who", F.col("last").alias("last_seen"), back.alias("seen_again"))
    silent_for = F.unix_micros(F.coalesce("seen_again", "newest")) - F.unix_micros("last_seen")
    return found.join(F.broadcast(newest)).where(silent_for > gap_seconds * 1_000_000).drop("newest")


def store_errors(spark: SparkSession, records: DataFrame, output: str, checkpoint: str, machine_field: int = 2, **timing) -> RouteRun:
    """Keep the place, machine and time of every error line as records arrive."""
    lines = parsed_lines(records).where(is_valid_record("fields") & is_error(F.get("fields", 1)))
    rows = lines.select(*LINE_ID, F.col("pos").cast("int").alias("pos"), F.get("fields", machine_field).alias("machine"))
    return store_batches(spark, rows.withColumnRenamed("timestamp", "at"), lambda batch: batch, output, checkpoint, **timing)


def read_followups(spark: SparkSession, output: str, cause_topic: str, effect_topic: str, within_seconds: int) -> DataFrame:
    """For each error of one topic, the first error of the other on that machine within some time.

    Errors of a machine meet in time slots of that width.  An effect can follow a cause of its own
    slot or of the one before, so it goes to both; a cause then finds the earliest effect from its own
    time on among the few errors of its slot.
    """
    errors = _stored(spark, ERROR_SCHEMA, output).dropDuplicates(["topic", "partition", "offset", "pos"])
    errors = errors.withColumn("slot", slot("at", within_seconds))
    causes = errors.where(F.col("topic") == cause_topic).withColumn("effect", F.lit(None).cast("timestamp"))
    effects = errors.where(F.col("topic") == effect_topic).select("machine", "at", "slot").distinct()
    effects = effects.withColumn("slot", F.explode(F.array("slot", F.col("slot") - 1))).withColumn("effect", F.col("at"))
    backwards = Window.partitionBy("machine", "slot").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = causes.unionByName(effects, allowMissingColumns=True).withColumn("next", F.min("effect").over(backwards))
    near = F.unix_micros("next") - F.unix_micros("at") <= within_seconds * 1_000_000
    return found.where("topic is not null").select(
        "partition", "offset", "pos", "machine", F.col("at").alias("error_time"), F.when(near, F.col("next")).alias("followed_at")
    )
