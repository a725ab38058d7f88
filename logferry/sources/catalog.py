"""Warehouse tables of the session catalog, addressed by database and table names.

Names may arrive padded; they are trimmed and quoted, never pasted into SQL text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def quote_identifier(name: str) -> str:
    """Back-quote one identifier part, doubling embedded back-quotes."""
    return "`" + name.replace("`", "``") + "`"


def table_identifier(database: str | None, table: str) -> str:
    """Trimmed, quoted ``database.table`` (or just the table)."""
    parts = [p.strip() for p in (database, table) if p is not None and p.strip()]
    if not parts or not table.strip():
        raise ValueError("a table name is required")
    return ".".join(quote_identifier(p) for p in parts)


def read_table(spark: SparkSession, database: str | None, table: str) -> DataFrame:
    """Every row of a catalog table, lazily."""
    return spark.table(table_identifier(database, table))


def select_all(spark: SparkSession, table: str, database: str | None = None) -> DataFrame:
    """``SELECT *`` of a catalog table through SQL, with the name bound as an identifier."""
    return spark.sql("SELECT * FROM IDENTIFIER(:name)", args={"name": table_identifier(database, table)})
