"""From payloads to lines, fields and named records.

All steps are built-in expressions (``posexplode``, ``split``, ``replace``) that fuse into
one code-generated stage after the scan: no shuffle and no Python.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logferry.functions.text import decode_utf8, is_valid_record, payload_lines, row_key, split_fields
from logferry.schemas import LOG_RECORD_COLUMNS

RECORD_ID = ["topic", "partition", "offset"]


def payload_line_rows(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per line of each record's payload: ``keep`` columns, ``pos`` (0-based) and ``line``.

    The value is decoded as UTF-8 first.  Records without lines (NULL or only LFs) give no row.
    """
    keep = RECORD_ID if keep is None else keep
    return records.select(*keep, F.posexplode(payload_lines(decode_utf8("value"))).alias("pos", "line"))


def with_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds ``fields`` (array) and ``n_fields`` for each line."""
    fields = split_fields(line_col)
    return lines.withColumn("fields", fields).withColumn("n_fields", F.size("fields"))


def field_rows(lines: DataFrame, keep: list[str], line_col: str = "value") -> DataFrame:
    """One row per field of every line, valid or not: ``keep``, ``pos``, ``field``, ``n_fields``."""
    fields = split_fields(line_col)
    return lines.select(*keep, F.size(fields).alias("n_fields"), F.posexplode(fields).alias("pos", "field")).select(
        *keep, "pos", "field", "n_fields"
    )


def _named(fields: str, columns: list[str]) -> list:
    return [F.get(F.col(fields), i).alias(c) for i, c in enumerate(columns)]


def valid_records(lines: DataFrame, keep: list[str], columns: list[str] = LOG_RECORD_COLUMNS, line_col: str = "line") -> DataFrame:
    """Lines with exactly ``len(columns)`` fields, as named columns; other lines are dropped."""
    staged = lines.select(*keep, split_fields(line_col).alias("fields"))
    return staged.where(is_valid_record("fields", len(columns))).select(*keep, *_named("fields", columns))


def null_padded_records(
    lines: DataFrame, keep: list[str], columns: list[str] = LOG_RECORD_COLUMNS, line_col: str = "line"
) -> DataFrame:
    """Every line as named columns; a line of the wrong arity becomes a row of NULLs, never partial."""
    staged = lines.select(*keep, split_fields(line_col).alias("fields"))
    ok = is_valid_record("fields", len(columns))
    return staged.select(*keep, *[F.when(ok, F.get(F.col("fields"), i)).alias(c) for i, c in enumerate(columns)])


def keyed_lines(lines: DataFrame, keep: list[str], line_col: str = "line", arity: int = 7) -> DataFrame:
    """Valid lines with ``fields`` and their content ``row_key``."""
    staged = lines.select(*keep, split_fields(line_col).alias("fields"))
    return staged.where(is_valid_record("fields", arity)).withColumn("row_key", row_key("fields"))


def malformed_lines(lines: DataFrame, keep: list[str], line_col: str = "line", arity: int = 7) -> DataFrame:
    """Lines that are not valid records, with ``line`` unchanged and their ``n_fields``."""
    staged = lines.select(*keep, F.col(line_col).alias("line"), F.size(split_fields(line_col)).alias("n_fields"))
    return staged.where(F.col("n_fields") != F.lit(arity))


def register_record_view(spark: SparkSession, records: DataFrame, base_name: str = "log_records") -> str:
    """Expose records as a session-local temporary view and return its name.

    The name never hides a catalog table: a unique suffix is added to the base name.
    """
    name = f"{base_name}_{uuid.uuid4().hex[:8]}"
    while spark.catalog.tableExists(name):
        name = f"{base_name}_{uuid.uuid4().hex[:8]}"
    records.createOrReplaceTempView(name)
    return name


def select_records_sql(spark: SparkSession, view: str, columns: list[str] = LOG_RECORD_COLUMNS) -> DataFrame:
    """Select the record columns from a view through SQL, with identifiers bound, not pasted."""
    cols = ", ".join(f"IDENTIFIER(:c{i})" for i in range(len(columns)))
    args = {f"c{i}": c for i, c in enumerate(columns)}
    args["view"] = view
    return spark.sql(f"SELECT {cols} FROM IDENTIFIER(:view)", args=args)
