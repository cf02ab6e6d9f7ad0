"""Joins against small dimension tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A rate table holds one row per calendar day and a symbol table one row per
# ticker; both stay far below this many rows. Anything larger is joined with
# a shuffle instead of being copied to every executor.
MAX_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark `dim` for broadcast when it has at most `max_rows` rows.

    The count runs on the small side only. Beyond the bound the frame is
    returned unmarked, and Spark plans a shuffle join (with adaptive skew
    handling) instead.
    """
    n = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim
