"""Jobs over warehouse log tables: quality counts, rewriting, reconciling and delimited export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logferry.functions.render import bracketed_row, delimited_row
from logferry.functions.text import is_log_time, split_fields


def quality_counts(table: DataFrame) -> DataFrame:
    """One row: all rows, all-NULL rows, distinct rows (NULL equal to NULL), repeats, NULL cells.

    One shuffle on the full row: identical rows collapse map-side, then a single global
    aggregation reads the per-distinct-row counts.
    """
    cols = table.columns
    per_row = table.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    nulls = sum((F.col(c).isNull().cast("int") for c in cols), F.lit(0))
    all_null = nulls == F.lit(len(cols))
    totals = per_row.agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(all_null, F.col("n"))), F.lit(0)).alias("null_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.coalesce(F.sum(F.when(~all_null, nulls * F.col("n"))), F.lit(0)).alias("null_cells"),
    )
    return totals.select(
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.col("null_rows").cast("long"),
        F.col("distinct_rows").cast("long"),
        (F.coalesce("rows", F.lit(0)) - F.col("distinct_rows")).cast("long").alias("repeated_rows"),
        F.col("null_cells").cast("long"),
    )


def day_of(text: Column) -> Column:
    """The date in a ``yyyy-MM-dd HH:mm:ss`` text; NULL unless all of it is a real date and time."""
    day = F.when(is_log_time(text), F.substring(text, 1, 10)).try_cast("date")
    return F.when(F.year(day) >= 1, day)


def distinct_by_day(table: DataFrame, time_column: str = "LogDate") -> DataFrame:
    """Each distinct row once with its ``day``, without the all-NULL rows that bad lines leave."""
    filled = F.coalesce(*[F.col(c) for c in table.columns]).isNotNull()
    return table.where(filled).distinct().withColumn("day", day_of(F.col(time_column)))


def delivery_differences(expected: DataFrame, found: DataFrame) -> DataFrame:
    """Rows that two tables of the same columns hold a different number of times.

    One combinable aggregation over both sides, so repeated rows cost no join.
    """
    columns = expected.columns
    sides = expected.select("*", F.lit(1).alias("e"), F.lit(0).alias("f")).unionByName(
        found.select(*columns, F.lit(0).alias("e"), F.lit(1).alias("f"))
    )
    counts = sides.groupBy(*columns).agg(F.sum("e").alias("expected"), F.sum("f").alias("found"))
    return counts.where(F.col("expected") != F.col("found"))


def delimited_export(table: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each row as a ``[|]``-delimited line, and whether the topic parser gives the row back.

    The parser reads NULL as empty.  A row fails to round-trip when a value holds ``$`` or
    ``[|]``, when trailing values are empty, or when the line holds LF.
    """
    cols = columns or table.columns
    line = delimited_row(*cols)
    expected = F.array(*[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])
    round_trips = ~F.contains(line, F.lit("\n")) & (split_fields(line) == expected)
    return table.select(line.alias("line"), round_trips.alias("round_trips"))


def rendered_rows(table: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each row as ``[v1,v2,null,...]`` in table column order."""
    cols = columns or table.columns
    return table.select(bracketed_row(*cols).alias("text"))
