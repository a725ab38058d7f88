"""Resolving, reshaping and measuring keyed tables.

Every job here starts from cell versions (``row_key, family, qualifier, value, ts_ms`` and
optionally ``version``).  The current value of a cell is its greatest version, found with
``max_by`` in an aggregation that Spark combines map-side, so a cell or row with many
versions never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logferry.functions.text import row_key
from logferry.operators.ordered import value_before
from logferry.schemas import DEFAULT_FAMILY, KEYED_QUALIFIERS, LOG_RECORD_COLUMNS
from logferry.sources.keyed import versioned

CELL_KEY = ["row_key", "family", "qualifier"]


def _order(cells: DataFrame) -> Column:
    """What decides the newest version: ``version`` when stored, else ``ts_ms``."""
    return F.col("version") if "version" in cells.columns else F.col("ts_ms")


def current_cells(cells: DataFrame, keep_version: bool = False) -> DataFrame:
    """One row per cell (row key, family, qualifier) with its newest value and time."""
    order = _order(cells)
    picked = [F.col("value"), F.col("ts_ms")]
    if keep_version:
        cells = versioned(cells)
        order = F.col("version")
        picked.append(F.col("version"))
    newest = cells.groupBy(*CELL_KEY).agg(F.max_by(F.struct(*picked), order).alias("c"))
    return newest.select(*CELL_KEY, "c.*")


def scan_rows(cells: DataFrame, with_time: bool = True, ordered: bool = True) -> DataFrame:
    """One row per row key with its current cells sorted by family, then qualifier.

    ``cells`` is ``array<struct<family, qualifier, value[, ts_ms]>>``; with ``ordered`` the
    rows come in ascending binary order of the row key, as a store scan returns them.
    """
    fields = ["family", "qualifier", "value"] + (["ts_ms"] if with_time else [])
    rows = current_cells(cells).groupBy("row_key").agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias("cells")
    )
    return rows.orderBy("row_key") if ordered else rows


def row_cells(cells: DataFrame) -> DataFrame:
    """The current cells of each row, without the row key: one row per row key."""
    return scan_rows(cells, with_time=False, ordered=False).select("cells")


def wide_rows(
    cells: DataFrame, family: str = DEFAULT_FAMILY, qualifiers: list[str] = KEYED_QUALIFIERS
) -> DataFrame:
    """One row per row key with a cell in ``family``, one column per qualifier (NULL if absent).

    A single aggregation: each column takes the value at the newest version among that
    qualifier's cells.
    """
    in_family = cells.where(F.col("family") == F.lit(family))
    order = _order(cells)
    columns = [
        F.max_by(F.col("value"), F.when(F.col("qualifier") == F.lit(q), order)).alias(q) for q in qualifiers
    ]
    return in_family.groupBy("row_key").agg(*columns)


def latest_column(cells: DataFrame, family: str, qualifier: str) -> DataFrame:
    """Newest value of one column for every row key; NULL for rows without that column.

    The match is exact.  Filtering to the column before grouping would lose the rows that lack
    it, so the column condition sits inside the aggregate instead.
    """
    hit = (F.col("family") == F.lit(family)) & (F.col("qualifier") == F.lit(qualifier))
    return cells.groupBy("row_key").agg(F.max_by(F.col("value"), F.when(hit, _order(cells))).alias("value"))


def record_cells(
    records: DataFrame,
    family: str = DEFAULT_FAMILY,
    fields: list[str] = LOG_RECORD_COLUMNS,
    qualifiers: list[str] = KEYED_QUALIFIERS,
    keep: list[str] | None = None,
) -> DataFrame:
    """Unpivot each record into one cell per field: ``row_key, family, qualifier, value``.

    ``records`` holds ``row_key`` and the field columns; ``keep`` names extra columns to carry
    (``ts_ms`` and ``version`` are carried when present).
    """
    carry = list(keep or []) + [c for c in ("ts_ms", "version") if c in records.columns and c not in (keep or [])]
    cells = F.array(*[F.struct(F.lit(q).alias("qualifier"), F.col(f).alias("value")) for f, q in zip(fields, qualifiers)])
    return records.select(*carry, "row_key", F.lit(family).alias("family"), F.inline(cells))


def latest_record_per_key(
    records: DataFrame, key: Column, version: Column, fields: list[str] = LOG_RECORD_COLUMNS
) -> DataFrame:
    """The newest record of every key: ``row_key``, its fields, ``version`` and ``ts_ms``."""
    staged = records.select(key.alias("row_key"), version.alias("version"), *fields)
    newest = staged.groupBy("row_key").agg(
        F.max_by(F.struct("version", *fields), F.col("version")).alias("r")
    )
    return newest.select(
        "row_key",
        *[F.col(f"r.{f}").alias(f) for f in fields],
        F.col("r.version").alias("version"),
        F.floor(F.col("r.version.ts_us") / F.lit(1000)).cast("long").alias("ts_ms"),
    )


def compacted(cells: DataFrame) -> DataFrame:
    """Only the current version of every cell, with its value and time."""
    return current_cells(cells).select(*CELL_KEY, "value", "ts_ms")


def stale_versions(cells: DataFrame) -> DataFrame:
    """Per row key: superseded versions, current cells and bytes held by superseded values.

    Three combinable aggregations: copies of one version collapse first, then each cell keeps
    its newest version's size aside, then rows sum up.  Only rows with a stale version remain.
    """
    per_version = cells.groupBy(*CELL_KEY, "ts_ms").agg(F.max(F.octet_length("value")).alias("bytes"))
    per_cell = per_version.groupBy(*CELL_KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("bytes").alias("bytes"),
        F.max_by(F.col("bytes"), F.col("ts_ms")).alias("current_bytes"),
    )
    per_row = per_cell.groupBy("row_key").agg(
        F.sum(F.col("versions") - 1).alias("stale_versions"),
        F.count(F.lit(1)).alias("current_cells"),
        F.sum(F.col("bytes") - F.col("current_bytes")).alias("stale_bytes"),
    )
    return per_row.where(F.col("stale_versions") > 0).select(
        "row_key",
        F.col("stale_versions").cast("long"),
        F.col("current_cells").cast("long"),
        F.coalesce(F.col("stale_bytes"), F.lit(0)).cast("long").alias("stale_bytes"),
    )


def family_usage(cells: DataFrame) -> DataFrame:
    """Per family and qualifier: rows holding the column, versions, stale versions and bytes.

    ``current_bytes`` are the UTF-8 bytes of current values, ``stale_bytes`` those of superseded
    versions; copies of one version count once.  Combinable aggregations only, so a hot row or
    column never lands whole in one task.
    """
    per_version = cells.groupBy(*CELL_KEY, "ts_ms").agg(F.max(F.octet_length("value")).alias("bytes"))
    per_cell = per_version.groupBy(*CELL_KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("bytes").alias("bytes"),
        F.max_by(F.col("bytes"), F.col("ts_ms")).alias("current_bytes"),
    )
    usage = per_cell.groupBy("family", "qualifier").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("versions").alias("versions"),
        F.sum(F.col("versions") - 1).alias("stale_versions"),
        F.sum("current_bytes").alias("current_bytes"),
        F.sum(F.col("bytes") - F.col("current_bytes")).alias("stale_bytes"),
    )
    return usage.select(
        "family", "qualifier", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in
                                 ("rows", "versions", "stale_versions", "current_bytes", "stale_bytes")]
    )


def value_changes(cells: DataFrame) -> DataFrame:
    """One row per change of a cell: its time, the value just before (NULL at first) and the new one.

    Versions of a cell follow each other by ``ts_ms``; one that repeats the value before it is no
    change, a return to an earlier value is.
    """
    held = value_before(cells.select(*CELL_KEY, "ts_ms", "value"), CELL_KEY, "ts_ms", "value", "before")
    return held.where(F.col("before").isNull() | ~F.col("before.value").eqNullSafe(F.col("value"))).select(
        *CELL_KEY, "ts_ms", F.col("before.value").alias("old_value"), F.col("value").alias("new_value")
    )


def row_key_collisions(valid_lines: DataFrame) -> DataFrame:
    """Row keys produced by two or more distinct field tuples, with tuple and line counts.

    ``valid_lines`` has ``fields``.  Tuples are counted first, so a hot key adds one row per
    distinct tuple, not per line.
    """
    per_tuple = valid_lines.groupBy("fields").agg(F.count(F.lit(1)).alias("n"))
    per_key = per_tuple.groupBy(row_key("fields").alias("row_key")).agg(
        F.count(F.lit(1)).alias("tuples"), F.sum("n").alias("lines")
    )
    return per_key.where(F.col("tuples") >= 2).select(
        "row_key", F.col("tuples").cast("long"), F.col("lines").cast("long")
    )


def hourly_upsert_growth(lines: DataFrame, record_hours: DataFrame) -> DataFrame:
    """Growth of a keyed table fed hour by hour, computed in one pass.

    ``lines`` holds valid lines with ``hour``, ``row_key``, ``fields`` and ``version``;
    ``record_hours`` the hour of every record (hours with records but no valid line still
    report).  Applying the hours in order, the state of a key after hour h is its newest line
    up to h, so:

    * a key is new in the first hour it appears;
    * a key changes in hour h when it existed before and its newest line of h differs from its
      newest line of the previous hour it appeared in.

    Lines are first reduced to one row per (key, hour); the per-key window then spans at most
    the number of hours, however hot the key.
    """
    per_key_hour = lines.groupBy("row_key", "hour").agg(
        F.max_by(F.col("fields"), F.col("version")).alias("fields")
    )
    by_key = Window.partitionBy("row_key").orderBy("hour")
    marked = per_key_hour.select(
        "hour",
        F.lag("fields").over(by_key).alias("previous"),
        "fields",
    )
    per_hour = marked.groupBy("hour").agg(
        F.sum(F.when(F.col("previous").isNull(), 1).otherwise(0)).alias("new_keys"),
        F.sum(F.when(F.col("previous").isNotNull() & (F.col("previous") != F.col("fields")), 1).otherwise(0)).alias(
            "changed_keys"
        ),
    )
    hours = record_hours.select("hour").distinct()
    joined = hours.join(per_hour, "hour", "left").select(
        "hour",
        F.coalesce("new_keys", F.lit(0)).cast("long").alias("new_keys"),
        F.coalesce("changed_keys", F.lit(0)).cast("long").alias("changed_keys"),
    )
    running = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return joined.select(
        "hour",
        "new_keys",
        F.sum("new_keys").over(running).cast("long").alias("total_keys"),
        "changed_keys",
    )


def rollback_effects(cells: DataFrame, faulty: Column) -> DataFrame:
    """What readers see differently once all versions that are ``faulty`` are gone.

    One row per cell whose current version goes: the number of versions ``removed``, ``old_value``
    and ``new_value`` (NULL if no version is left).
    """
    marked = cells.select("row_key", "family", "qualifier", "ts_ms", "value", faulty.alias("faulty"))
    per_cell = marked.groupBy("row_key", "family", "qualifier").agg(
        F.count_if("faulty").alias("removed"),
        F.max(F.struct("ts_ms", "faulty", "value")).alias("old"),
        F.max(F.when(~F.col("faulty"), F.struct("ts_ms", "value"))).alias("new"),
    )
    return per_cell.where("old.faulty").select(
        "row_key", "family", "qualifier", "removed", F.col("old.value").alias("old_value"), F.col("new.value").alias("new_value")
    )
