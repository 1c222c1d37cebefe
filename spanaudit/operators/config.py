"""Joins against the fixed configuration tables (adapters, targets).

Configuration tables are small by nature, but their size is still checked
before they are broadcast; past the limit the join falls back to a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most rows a configuration table may have to be broadcast to every task.
BROADCAST_ROW_LIMIT = 100_000


def small_side(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """`df` marked for broadcast when it has at most `limit` rows, else unchanged."""
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df
