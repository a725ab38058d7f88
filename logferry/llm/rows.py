"""Telling the rows of a table apart when some share an id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_KEY = "__row"


def row_key(id_col: str, text_col: str) -> Column:
    """Equal for rows that share both id and text, and NULL without an id."""
    return F.when(F.col(id_col).isNotNull(), F.xxhash64(id_col, text_col))


def without(documents: DataFrame, keys: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The documents whose row key is not among ``keys`` (one column), with all their columns."""
    rejected = keys.toDF(ROW_KEY).distinct()
    return documents.withColumn(ROW_KEY, row_key(id_col, text_col)).join(rejected, ROW_KEY, "left_anti").select(documents.columns)
