"""Order-dependent values inside very large groups, without putting a group in one task.

A topic partition is a group ordered by offset, and one partition may hold a large share of
all records.  A window over the whole group would send it to a single task.  These helpers
cut each group into offset buckets of bounded width, hash-partition once by (group, bucket),
run the window inside a bucket, and carry what crosses a bucket boundary with a second window
over per-bucket summaries.  The summaries are aggregated straight from the input and combine
map-side, so their shuffle carries one row per bucket and task.  Each task then holds at most
``width`` distinct rows of a group, and copies of a row are dropped inside the same stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DEFAULT_WIDTH = 1 << 20


def _tagged(df: DataFrame, order: str, width: int) -> DataFrame:
    return df.withColumn("_bucket", F.floor(F.col(order) / F.lit(width)))


def _bucketed(tagged: DataFrame, group: list[str], order: str) -> DataFrame:
    """Rows partitioned by (group, bucket), one row per order value: the only large shuffle."""
    return tagged.repartition(*group, "_bucket").dropDuplicates([*group, "_bucket", order])


def next_value(df: DataFrame, group: list[str], order: str, out: str, width: int = DEFAULT_WIDTH) -> DataFrame:
    """One row per (group, ``order``) with ``out``: the next greater ``order`` value in the group.

    Rows sharing group and ``order`` are taken as copies; NULL when there is no next value.
    """
    tagged = _tagged(df, order, width)
    in_bucket = Window.partitionBy(*group, "_bucket").orderBy(order)
    local = _bucketed(tagged, group, order).withColumn("_next", F.lead(order).over(in_bucket))
    firsts = tagged.groupBy(*group, "_bucket").agg(F.min(order).alias("_first"))
    across = Window.partitionBy(*group).orderBy("_bucket")
    following = firsts.select(*group, "_bucket", F.lead("_first").over(across).alias("_following"))
    joined = local.join(following, [*group, "_bucket"], "left")
    return joined.withColumn(out, F.coalesce("_next", "_following")).drop("_bucket", "_next", "_following")


def max_before(
    df: DataFrame, group: list[str], order: str, value: str, out: str, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """One row per (group, ``order``) with ``out``: the greatest ``value`` at a lower ``order``.

    Rows sharing group and ``order`` are taken as copies; NULL when no lower row exists.
    """
    tagged = _tagged(df, order, width)
    in_bucket = Window.partitionBy(*group, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = _bucketed(tagged, group, order).withColumn("_local", F.max(value).over(in_bucket))
    tops = tagged.groupBy(*group, "_bucket").agg(F.max(value).alias("_top"))
    earlier = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = tops.select(*group, "_bucket", F.max("_top").over(earlier).alias("_carried"))
    joined = local.join(carried, [*group, "_bucket"], "left")
    return joined.withColumn(out, F.greatest("_local", "_carried")).drop("_bucket", "_local", "_carried")


def place_in_order(df: DataFrame, group: list[str], order: str, out: str, width: int = DEFAULT_WIDTH) -> DataFrame:
    """One row per (group, ``order``) with ``out``: how many lower ``order`` values the group has.

    Rows sharing group and ``order`` are taken as copies, so places run 0, 1, 2, ... without gaps.
    """
    tagged = _tagged(df, order, width)
    in_bucket = Window.partitionBy(*group, "_bucket").orderBy(order)
    local = _bucketed(tagged, group, order).withColumn("_place", F.row_number().over(in_bucket) - 1)
    sizes = tagged.groupBy(*group, "_bucket").agg(F.count_distinct(order).alias("_size"))
    earlier = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*group, "_bucket", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start"))
    joined = local.join(starts, [*group, "_bucket"])
    return joined.withColumn(out, (F.col("_start") + F.col("_place")).cast("long")).drop("_bucket", "_place", "_start")


def value_before(
    df: DataFrame, group: list[str], order: str, value: str, out: str, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """One row per (group, ``order``) with ``out``: a struct of the ``value`` just before it.

    The struct is NULL where no lower ``order`` exists, which tells that case from a NULL value.
    Rows sharing group and ``order`` are taken as copies.
    """
    tagged = _tagged(df, order, width).withColumn("_held", F.struct(F.col(value).alias("value")))
    in_bucket = Window.partitionBy(*group, "_bucket").orderBy(order)
    local = _bucketed(tagged, group, order).withColumn("_local", F.lag("_held").over(in_bucket))
    lasts = tagged.groupBy(*group, "_bucket").agg(F.max_by("_held", order).alias("_last"))
    across = Window.partitionBy(*group).orderBy("_bucket")
    carried = lasts.select(*group, "_bucket", F.lag("_last").over(across).alias("_carried"))
    joined = local.join(carried, [*group, "_bucket"])
    return joined.withColumn(out, F.coalesce("_local", "_carried")).drop("_bucket", "_held", "_local", "_carried")
