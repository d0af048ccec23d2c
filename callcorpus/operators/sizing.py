"""Size-checked broadcasting of small dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Dimension tables broadcast only up to this many rows; above it they join by shuffle.
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    Counting stops early: only ``max_rows + 1`` rows are ever read for the check.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
