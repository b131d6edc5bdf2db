"""Cleaning and restriction of bars and rates."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.numeric import null_if_nan

BAR_COLUMNS = ["date", "ticker", "o", "h", "l", "c", "v", "vw"]
BAR_REQUIRED = ["date", "ticker", "o", "h", "l", "c"]
FX_COLUMNS = ["date", "base_currency", "target_currency", "rate"]


def clean_bars(bars: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Drop bars missing a date, ticker, open, high, low or close.

    NaN counts as missing and becomes NULL.  Missing volume or VWAP, repeated
    rows, conflicting values and odd prices all stay.  Columns named in
    ``keep`` are carried after the bar columns.
    """
    prices = [null_if_nan(c).alias(c) for c in ["o", "h", "l", "c", "v", "vw"]]
    cleaned = bars.select(F.col("date").cast("date").alias("date"),
                          F.col("ticker").cast("string").alias("ticker"), *prices, *keep)
    return cleaned.where(" AND ".join(f"{c} IS NOT NULL" for c in BAR_REQUIRED))


def clean_fx(fx: DataFrame) -> DataFrame:
    """Drop rates missing any of the four columns (NaN counts), then exact repeats.

    Rows differing only in rate all stay; zero and negative rates stay; codes
    keep their case.
    """
    cleaned = fx.select(F.col("date").cast("date").alias("date"),
                        F.col("base_currency").cast("string").alias("base_currency"),
                        F.col("target_currency").cast("string").alias("target_currency"),
                        null_if_nan("rate").alias("rate"))
    return cleaned.na.drop(subset=FX_COLUMNS).distinct()


def restrict_range_and_symbols(bars: DataFrame, tickers: Iterable[str],
                               start: str, end: str) -> DataFrame:
    """Bars of the given tickers (exact match) dated from ``start`` to ``end`` inclusive."""
    symbols = sorted(set(tickers))
    if not symbols:
        return bars.where(F.lit(False))
    return bars.where(F.col("ticker").isin(symbols)
                      & F.col("date").between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))


def earliest_bars(bars: DataFrame, n: int = 50_000) -> DataFrame:
    """Bars with fewer than ``n`` bars of the same ticker on earlier dates.

    Rows are counted per ticker and date first, so the running count runs over
    one row per date however many repeats a date has; the kept dates then
    select their bars with a join.
    """
    per_day = bars.groupBy("ticker", "date").agg(F.count(F.lit(1)).alias("rows_on_date"))
    before = Window.partitionBy("ticker").orderBy("date").rowsBetween(
        Window.unboundedPreceding, -1)
    kept_days = (per_day
                 .withColumn("earlier", F.coalesce(F.sum("rows_on_date").over(before), F.lit(0)))
                 .where(F.col("earlier") < n)
                 .select("ticker", "date"))
    return bars.join(kept_days, ["ticker", "date"], "left_semi").select(*bars.columns)
