"""Joins against small dimensions, broadcast only after their size is checked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A dimension with at most this many rows is shipped to every task instead of
# shuffling the large side.  The mapping has one row per device type.
DEFAULT_BROADCAST_ROWS = 100_000


def is_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def dimension_join(
    facts: DataFrame,
    dim: DataFrame,
    on: Column | str | list[str],
    how: str = "left",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``facts`` to a dimension, broadcasting it when it is provably small.

    Above the bound the join falls back to a shuffle join planned by Spark
    (sort-merge, with adaptive execution free to re-plan it at run time).
    """
    side = F.broadcast(dim) if is_small(dim, max_broadcast_rows) else dim
    return facts.join(side, on, how)
