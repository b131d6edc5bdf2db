"""Numeric expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_nan(c: Column | str) -> Column:
    """NaN becomes NULL, so that both count as missing."""
    return F.nanvl(_col(c).cast("double"), F.lit(None).cast("double"))


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as DOUBLE; NULL when either is NULL or the denominator is 0."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
