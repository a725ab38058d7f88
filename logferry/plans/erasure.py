"""Erasing users from all stores at once, as a data protection request demands."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logferry.operators.erasure import checked_ids, names_any, raw_lines, removals, without_lines_of
from logferry.schemas import DEFAULT_FAMILY
from logferry.sinks.catalog import append_rows, ensure_database, ensure_table
from logferry.sinks.keyed import append_cells, ensure_keyed_table
from logferry.sources.keyed import KeyedTable, versioned


@dataclass(frozen=True)
class Stores:
    """Topic records, log file lines, keyed cell versions and warehouse rows."""

    records: DataFrame
    lines: DataFrame
    cells: DataFrame
    rows: DataFrame

    def cell_text(self) -> Column:
        return F.concat_ws("\n", "row_key", "value")

    def row_text(self) -> Column:
        return F.concat_ws("\n", *self.rows.columns)


def removal_report(stores: Stores, users: list[str]) -> DataFrame:
    """Per user and store (``topics``, ``files``, ``keyed``, ``warehouse``) what names the user:
    payload lines, file lines, cell versions and rows.  Repeated rows count each time, and what names
    two users counts for both."""
    users = checked_ids(users)
    payload_lines = stores.records.select(F.explode(raw_lines(F.col("value"))).alias("line"))
    return reduce(DataFrame.union, [
        removals(payload_lines, F.col("line"), users, "topics"),
        removals(stores.lines, F.col("value"), users, "files"),
        removals(stores.cells, stores.cell_text(), users, "keyed"),
        removals(stores.rows, stores.row_text(), users, "warehouse"),
    ])


def write_without_users(spark: SparkSession, stores: Stores, users: list[str], folder: str, database: str, table: str) -> None:
    """Writes every store anew without what names the users; the sources are only read.

    Topic records go to ``folder/topics`` and keep their offsets, keys and other lines, a payload
    without any line left being empty.  File lines go to ``folder/files``, cell versions to the keyed
    table ``folder/keyed`` and warehouse rows to a new ``database.table``.
    """
    users = checked_ids(users)
    stores.records.withColumn("value", without_lines_of(F.col("value"), users)).write.parquet(f"{folder}/topics")
    stores.lines.where(~names_any(F.col("value"), users)).write.parquet(f"{folder}/files")
    keyed = KeyedTable(f"{folder}/keyed")
    ensure_keyed_table(spark, keyed, DEFAULT_FAMILY)
    append_cells(keyed, versioned(stores.cells.where(~names_any(stores.cell_text(), users))))
    ensure_database(spark, database, f"{folder}/warehouse")
    if ensure_table(spark, database, table, stores.rows.columns) == "existing":
        raise ValueError(f"{database}.{table} exists; erased rows go to a new table")
    append_rows(spark, stores.rows.where(~names_any(stores.row_text(), users)), database, table)
