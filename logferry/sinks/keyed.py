"""Creating keyed tables and writing cells into them."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession

from logferry.operators.keyed import current_cells, latest_record_per_key, record_cells
from logferry.schemas import DEFAULT_FAMILY, KEYED_CELL_SCHEMA, KEYED_QUALIFIERS, LOG_RECORD_COLUMNS
from logferry.sources.keyed import KeyedTable, read_descriptor

CELL_COLUMNS = [f.name for f in KEYED_CELL_SCHEMA.fields]


def ensure_keyed_table(
    spark: SparkSession, table: KeyedTable, family: str | list[str], name: str | None = None
) -> str:
    """Create the table with its column family (or families) if it is missing.

    Returns ``"created"`` or ``"existing"``.  An existing table is left untouched and its
    families are not checked; a creation that another writer wins also reports ``"existing"``.
    """
    families = [family] if isinstance(family, str) else sorted(family)
    if read_descriptor(spark, table) is not None:
        return "existing"
    label = name or table.path.rstrip("/").rsplit("/", 1)[-1]
    descriptor = spark.createDataFrame([(label, families)], "name string, families array<string>")
    try:
        descriptor.coalesce(1).write.mode("errorifexists").json(table.descriptor_path)
    except AnalysisException as exc:
        if "PATH_ALREADY_EXISTS" in str(exc) or "already exists" in str(exc):
            return "existing"
        raise
    return "created"


def append_cells(table: KeyedTable, cells: DataFrame, batch_tag: str | None = None, compression: str = "snappy") -> None:
    """Add cell versions as one write batch of the table, split by family.

    Each write lands in its own ``batch=<tag>`` folder, replaced if it exists: a micro-batch
    replayed after a failure passes the same tag and overwrites its own cells instead of
    adding copies.  Without a tag the batch gets a fresh one.
    """
    tag = batch_tag or uuid.uuid4().hex
    (
        cells.select(*CELL_COLUMNS)
        .write.mode("overwrite")
        .option("compression", compression)
        .partitionBy("family")
        .parquet(f"{table.cells_path}/batch={tag}")
    )


@contextmanager
def shuffles_sized_for(rows: DataFrame) -> Iterator[None]:
    """Lets shuffles have more partitions than configured where ``rows`` have many, four for each.

    A task of an upsert then reads about as much of a large backlog as of a small one.  ``rows`` come
    straight from a source.  The setting is that of their session, which a streaming query has to
    itself, and is put back at the end; threads that share a session should not use this at once.
    """
    conf = rows.sparkSession.conf
    configured = conf.get("spark.sql.shuffle.partitions")
    conf.set("spark.sql.shuffle.partitions", max(int(configured), 4 * rows.rdd.getNumPartitions()))
    try:
        yield
    finally:
        conf.set("spark.sql.shuffle.partitions", configured)


def upsert_records(
    table: KeyedTable,
    records: DataFrame,
    version: Column,
    key: Column,
    family: str = DEFAULT_FAMILY,
    fields: list[str] = LOG_RECORD_COLUMNS,
    qualifiers: list[str] = KEYED_QUALIFIERS,
    batch_tag: str | None = None,
) -> None:
    """Upsert records by row key: the latest record of each key writes all its qualifiers.

    ``version`` orders records (a struct shaped like ``VERSION_TYPE``); the latest per key is
    found with a map-side-combined aggregation before anything is written, so a hot key costs
    one row per task, not one per record.  Stored cells with a greater version still win on read.
    """
    latest = latest_record_per_key(records, key=key, version=version, fields=fields)
    append_cells(table, record_cells(latest, family=family, fields=fields, qualifiers=qualifiers), batch_tag=batch_tag)


def compact_into(spark: SparkSession, cells: DataFrame, target: KeyedTable) -> str:
    """Write only the current version of every cell of ``cells`` as the keyed table ``target``.

    Reads of the compacted table give the same current values as reads of the source, with
    one version per cell and one write batch; the source is only read.  Returns the outcome of
    creating the target (``"created"`` or ``"existing"``).
    """
    families = [r["family"] for r in cells.select("family").distinct().collect()] or [DEFAULT_FAMILY]
    outcome = ensure_keyed_table(spark, target, families)
    append_cells(target, current_cells(cells, keep_version=True))
    return outcome
