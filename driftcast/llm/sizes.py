"""Join sides that are broadcast only after their size was checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_BROADCAST_ROWS = 50_000


def small_list_side(df: DataFrame, lists: str, most: int = MOST_BROADCAST_ROWS) -> DataFrame:
    """Like :func:`small_side` for rows that carry a list in column ``lists``: every entry counts as a row."""
    entries = df.agg(F.sum(F.size(lists) + 1)).first()[0] or 0
    return F.broadcast(df) if entries <= most else df


def small_side(df: DataFrame, most_rows: int = MOST_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcasting if it has at most ``most_rows`` (narrow) rows; else as it is,
    and the join shuffles both sides. ``df`` should be cheap to count, such as a checkpoint."""
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df
