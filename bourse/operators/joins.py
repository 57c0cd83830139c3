"""Join helpers that broadcast a side only when its size is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension rows (a listing row is at most a few hundred bytes) below which a
# side is shipped to every task instead of shuffling the other side.
BROADCAST_MAX_ROWS = 200_000


def bounded_broadcast(side: DataFrame, row_bound: int, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``side`` for broadcast when ``row_bound`` (a proven upper bound of its
    row count) is within ``max_rows``; otherwise leave the choice to the planner,
    which shuffles both sides (with adaptive skew handling) for larger inputs."""
    return F.broadcast(side) if row_bound <= max_rows else side
