"""Date and time expressions.

Calendar dates of instants are taken in UTC from the epoch offset itself, so
they do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLIS_PER_DAY = 86_400_000
MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_date(ms: Column | str) -> Column:
    """UTC calendar date of an epoch-milliseconds value."""
    return F.date_from_unix_date(F.floor(_col(ms) / F.lit(MILLIS_PER_DAY)).cast("int"))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def parse_date(text: Column | str, fmt: str = "yyyy-MM-dd") -> Column:
    """Text to date; text that is not a real date in ``fmt`` gives NULL."""
    return F.try_to_date(_col(text), fmt)


def parse_date_strict(text: Column | str, fmt: str = "yyyy-MM-dd") -> Column:
    """Text to date; text that is not a real date in ``fmt`` fails the query
    (under ANSI mode, Spark's default)."""
    return F.to_date(_col(text), fmt)


def date_parts(d: Column | str) -> list[Column]:
    """Year, month and day of month of a date, as ``year, month, day``."""
    return [F.year(_col(d)).alias("year"), F.month(_col(d)).alias("month"),
            F.dayofmonth(_col(d)).alias("day")]


def format_date_key(d: Column | str) -> Column:
    """Date as ``yyyy-MM-dd`` text, the key of the date dimension."""
    return F.date_format(_col(d), "yyyy-MM-dd")


def month_key(d: Column | str) -> Column:
    """Date as ``yyyy-MM`` text."""
    return F.date_format(_col(d), "yyyy-MM")
