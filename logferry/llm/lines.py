"""Line dedup: remove boilerplate lines that many different sites share.

Each line hash carries a HyperLogLog sketch of its sites, merged by aggregation.  Where the
estimate is clear it decides; lines whose estimate is near the threshold get an exact count of
distinct sites.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logferry.operators.common import broadcast_if_bounded

#: Standard error of the sketches, and how many of them around the threshold count as near.
SKETCH_ERROR, NEAR_ERRORS = 0.1, 4


def normalised(line: Column) -> Column:
    """In lower case, with white space collapsed; most lines have none to collapse."""
    uneven = F.contains(line, F.lit("  "))
    for mark in "\t\r\f\v":
        uneven |= F.contains(line, F.lit(mark))
    return F.trim(F.lower(F.when(uneven, F.regexp_replace(line, r"\s+", " ")).otherwise(line)))


def line_rows(documents: DataFrame, id_col: str, text_col: str, site_col: str) -> DataFrame:
    """``id, site, at, key, short`` of every line that is not blank.

    The key hashes the line in lower case, with white space collapsed; ``short`` says whether that
    has fewer than 16 characters.
    """
    rows = documents.select(F.col(id_col).alias("id"), F.col(site_col).cast("string").alias("site"), F.posexplode(F.split(F.col(text_col), "\n")).alias("at", "line"))
    rows = rows.withColumn("line", normalised(F.col("line"))).where("line <> ''")
    return rows.select("id", "site", "at", F.xxhash64("line").alias("key"), (F.length("line") < 16).alias("short"))


def boilerplate_keys(lines: DataFrame, min_sites: int, short_min_sites: int) -> DataFrame:
    """``key`` and ``first_id`` (smallest id with that line) of lines on enough distinct sites.  A
    NULL site counts for nothing."""
    needed = F.when(F.col("short"), short_min_sites).otherwise(min_sites)
    # a line on that many sites occurs at least as often
    spread = lines.groupBy("key", "short").agg(
        F.approx_count_distinct("site", SKETCH_ERROR).alias("sites"), F.count("site").alias("n"), F.min("id").alias("first_id")
    ).withColumn("needed", needed).where(F.col("n") >= F.col("needed")).checkpoint()
    band = F.col("needed") * SKETCH_ERROR * NEAR_ERRORS
    near = spread.where(F.abs(F.col("sites") - F.col("needed")) <= band)
    # a task passes each line and site on once, so a very common line stays small
    exact = lines.where("site is not null").join(broadcast_if_bounded(near.select("key")), "key").select("key", "site").distinct()
    exact = near.join(exact.groupBy("key").agg(F.count("*").alias("exact")), "key").where(F.col("exact") >= F.col("needed"))
    clear = spread.where(F.col("sites") > F.col("needed") + band)
    return clear.select("key", "first_id").union(exact.select("key", "first_id"))


def without_lines(text: str | None, at: list[int] | None) -> str | None:
    """The text without the lines at the given places."""
    if text is None or at is None:
        return text
    gone = set(at)
    return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)


def remove_boilerplate(
    documents: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source",
    min_sites: int = 10, short_min_sites: int | None = None, removed_col: str | None = None,
) -> DataFrame:
    """The documents without the lines that ``min_sites`` or more distinct sites share.

    Lines of fewer than 16 characters need ``short_min_sites``, twice as many unless given: a few
    words are easily the same by chance.  Blank lines stay.  A shared line stays in the document with the smallest id, so no content is lost altogether.
    All rows and columns stay; a text may become empty.  NULL texts and rows with a NULL id stay
    as they are.  ``removed_col`` names a column to add with the number of lines removed.
    """
    lines = line_rows(documents, id_col, text_col, site_col).where("id is not null")
    shared = boilerplate_keys(lines, min_sites, short_min_sites or 2 * min_sites).checkpoint()
    gone = lines.join(broadcast_if_bounded(shared), "key").where("id <> first_id").groupBy("id").agg(F.collect_set("at").alias("at"))
    joined = documents.alias("d").join(gone.alias("g"), F.col(f"d.`{id_col}`") == F.col("g.id"), "left")
    cut = F.udf(without_lines, "string", useArrow=True)(F.col(f"d.`{text_col}`"), F.col("g.at"))
    columns = [cut.alias(c) if c == text_col else F.col(f"d.`{c}`") for c in documents.columns]
    if removed_col:
        columns.append(F.greatest(F.size("g.at"), F.lit(0)).alias(removed_col))
    return joined.select(columns)
