"""Size guards for broadcast joins.

Tables read from storage (lexicons, categories) are broadcast only after their row count is proven to be
under a bound. Tables derived inside a job (scored candidate strings, resolved places) are not counted
eagerly, which would run their whole lineage twice; their join strategy is left to adaptive query execution,
which measures the shuffle output at run time and broadcasts small sides or splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Lookup tables up to this many rows are broadcast; larger ones are joined by shuffle.
BROADCAST_MAX_ROWS = 200_000


def row_count_at_most(df: DataFrame, max_rows: int) -> int | None:
    """The row count when it is at most ``max_rows``, else None. Reads at most ``max_rows + 1`` rows."""
    n = df.limit(max_rows + 1).count()
    return n if n <= max_rows else None


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when its row count is proven to be at most ``max_rows``."""
    return F.broadcast(df) if row_count_at_most(df, max_rows) is not None else df
