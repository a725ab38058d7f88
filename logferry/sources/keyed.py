"""Keyed (wide-column) tables stored as Parquet folders of cell versions.

A keyed table at ``path`` holds:

* ``path/cells/batch=<tag>/family=<family>`` - every written cell version: row key,
  qualifier, value, cell time ``ts_ms`` and the ``version`` that orders writes.  Each write is
  a new batch folder; readers take the greatest version of each cell, and a replayed write
  replaces its own batch folder.
* ``path/descriptor`` - one JSON row naming the table and its column families.

Cell tables from elsewhere (``row_key, family, qualifier, value, ts_ms``) are read as
versions ordered by ``ts_ms`` alone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logferry.schemas import KEYED_CELL_SCHEMA, VERSION_TYPE


@dataclass(frozen=True)
class KeyedTable:
    """A keyed table rooted at ``path``."""

    path: str

    @property
    def cells_path(self) -> str:
        return f"{self.path.rstrip('/')}/cells"

    @property
    def descriptor_path(self) -> str:
        return f"{self.path.rstrip('/')}/descriptor"


def read_descriptor(spark: SparkSession, table: KeyedTable) -> dict | None:
    """Name and families of the table, or None when the table does not exist."""
    try:
        rows = spark.read.schema("name string, families array<string>").json(table.descriptor_path).take(1)
    except AnalysisException as exc:
        if _missing(exc):
            return None
        raise
    return rows[0].asDict() if rows else None


def _missing(exc: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc)


def read_cells(spark: SparkSession, table: KeyedTable) -> DataFrame:
    """Every stored cell version of a keyed table (none before the first write)."""
    columns = [f.name for f in KEYED_CELL_SCHEMA.fields]
    try:
        return (
            spark.read.schema(KEYED_CELL_SCHEMA)
            .option("basePath", table.cells_path)
            .parquet(table.cells_path)
            .select(*columns)
        )
    except AnalysisException as exc:
        if not _missing(exc):
            raise
    return spark.createDataFrame([], KEYED_CELL_SCHEMA)


def versioned(cells: DataFrame) -> DataFrame:
    """Cells with a ``version`` column; plain cell tables are ordered by ``ts_ms`` alone."""
    if "version" in cells.columns:
        return cells
    version = F.struct(
        (F.col("ts_ms") * F.lit(1000)).alias("ts_us"),
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in VERSION_TYPE.fields[1:]],
    )
    return cells.withColumn("version", version)
