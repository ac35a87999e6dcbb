"""Joins against small dimension tables (sites, bounds, rules, grids).

A dimension is broadcast only after its row count is checked against a limit; above the
limit the join stays a regular shuffle join, so a table that grows with the data never
becomes an unbounded broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 200_000


def small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
