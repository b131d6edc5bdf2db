"""Join helpers that broadcast a side only after checking its size.

A side is broadcast when a bounded count proves it has at most ``max_rows``
rows; otherwise the join is left to Spark's shuffle join, with adaptive
execution free to re-plan it at run time.  The count stops after
``max_rows + 1`` rows, so checking a large side costs little.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 2_000_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has no more than ``max_rows`` rows."""
    return df.limit(max_rows + 1).count() <= max_rows


def maybe_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when its row count is proven small."""
    return F.broadcast(df) if has_at_most(df, max_rows) else df


def join_small(big: DataFrame, small: DataFrame, on: str | list[str] | Column,
               how: str = "inner", max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` when it is proven small."""
    return big.join(maybe_broadcast(small, max_rows), on, how)
