"""Joins against small sides whose size is bounded before they are broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row bound broadcast on purpose. Sides above it are joined by
# shuffle, and adaptive execution may still broadcast them at run time once
# their real size is known.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(df: DataFrame, row_bound: int,
                      limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only when ``row_bound`` (a proven upper bound
    of its rows, such as the number of file headers) is within ``limit``."""
    return F.broadcast(df) if row_bound <= limit else df
