"""Small shared helpers for plans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a side may have to be broadcast in a join.
BROADCAST_ROW_LIMIT = 200_000


def broadcast_if_bounded(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after counting it; larger sides keep a shuffle join.

    Meant for configuration-sized sides (routes x partitions).  The count is one small job.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
