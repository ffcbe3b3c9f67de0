"""Size checks before broadcasting a join side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast `df` only when it holds at most `max_rows` rows.

    Counting reads only the side's rows (one cheap job).  Beyond the bound
    the side is returned as is, and the join shuffles both sides; adaptive
    execution may still broadcast it from runtime statistics.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
