"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side shipped to every task: a million small rows (tens of MB).
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_if_small(df: DataFrame, rows: int, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when its known row count is within ``limit``;
    beyond it the planner shuffles both sides instead."""
    return F.broadcast(df) if rows <= limit else df
