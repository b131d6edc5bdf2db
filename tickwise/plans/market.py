"""Market-data queries over a folder of landed tables.

Every function takes ``(spark, folder)``, reads the landed tables it needs
from ``folder`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.text import normalize_symbol
from tickwise.operators import bars as bar_ops
from tickwise.operators import cleaning
from tickwise.operators import dividends as div_ops
from tickwise.operators import fx as fx_ops
from tickwise.operators import risk
from tickwise.sources import payloads
from tickwise.session import new_work_dir
from tickwise.sources.landed import read_table


# ---------------------------------------------------------------- inputs

def bar_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bar_responses")


def fx_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fx_responses")


def dividend_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dividend_responses")


def cleaned_bars(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_bars(payloads.flatten_daily_bars(bar_responses(spark, folder)))


def cleaned_fx(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_fx(payloads.flatten_fx_series(fx_responses(spark, folder)))


def canonical_bars(spark: SparkSession, folder: str) -> DataFrame:
    rows = payloads.bar_records(bar_responses(spark, folder), keep=("fetched_at",))
    return bar_ops.canonical_daily_bars(
        cleaning.clean_bars(rows, keep=("response_id", "fetched_at")))


def dividends(spark: SparkSession, folder: str) -> DataFrame:
    return div_ops.dividend_table(payloads.flatten_dividends(dividend_responses(spark, folder)))


# ---------------------------------------------------------------- responses

def triage_responses(spark: SparkSession, folder: str) -> DataFrame:
    return payloads.triage_responses(bar_responses(spark, folder), fx_responses(spark, folder),
                                     dividend_responses(spark, folder))


def flatten_daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    return payloads.flatten_daily_bars(bar_responses(spark, folder))


def flatten_fx_series(spark: SparkSession, folder: str) -> DataFrame:
    return payloads.flatten_fx_series(fx_responses(spark, folder))


def flatten_fx_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return payloads.flatten_fx_snapshot(fx_responses(spark, folder))


def flatten_dividends(spark: SparkSession, folder: str) -> DataFrame:
    return payloads.flatten_dividends(dividend_responses(spark, folder))


def summarize_responses(spark: SparkSession, folder: str) -> DataFrame:
    return payloads.summarize_responses(bar_responses(spark, folder),
                                        dividend_responses(spark, folder))


def first_rates(spark: SparkSession, folder: str) -> DataFrame:
    return payloads.first_rates(fx_responses(spark, folder))


def first_dividend(spark: SparkSession, folder: str) -> DataFrame:
    return payloads.first_dividend(dividend_responses(spark, folder))


# ---------------------------------------------------------------- cleaning and FX

def clean_bars(spark: SparkSession, folder: str) -> DataFrame:
    return cleaned_bars(spark, folder)


def clean_fx(spark: SparkSession, folder: str) -> DataFrame:
    return cleaned_fx(spark, folder)


def select_fx_pair(spark: SparkSession, folder: str, base: str = "USD",
                   target: str = "EUR") -> DataFrame:
    return fx_ops.select_fx_pair(cleaned_fx(spark, folder), base, target)


def convert_prices(spark: SparkSession, folder: str, target: str = "EUR") -> DataFrame:
    return fx_ops.convert_prices(cleaned_bars(spark, folder), cleaned_fx(spark, folder), target)


def invert_fx(spark: SparkSession, folder: str) -> DataFrame:
    return fx_ops.invert_fx(cleaned_fx(spark, folder))


def fill_fx_gaps(spark: SparkSession, folder: str, base: str = "USD", target: str = "EUR",
                 max_age_days: int = 7) -> DataFrame:
    return fx_ops.fill_fx_gaps(cleaned_bars(spark, folder), cleaned_fx(spark, folder),
                               base, target, max_age_days)


def fx_cross_rates(spark: SparkSession, folder: str) -> DataFrame:
    return fx_ops.fx_cross_rates(cleaned_fx(spark, folder))


def conflicting_rates(spark: SparkSession, folder: str) -> DataFrame:
    return fx_ops.conflicting_rates(cleaned_fx(spark, folder))


def fx_volatility(spark: SparkSession, folder: str) -> DataFrame:
    return fx_ops.fx_volatility(cleaned_fx(spark, folder))


def fx_triangulated_rates(spark: SparkSession, folder: str) -> DataFrame:
    return fx_ops.fx_triangulated_rates(cleaned_fx(spark, folder))


def restrict_range_and_symbols(spark: SparkSession, folder: str,
                               tickers: tuple[str, ...] | None = None,
                               start: str = "2024-01-01", end: str = "2024-12-31") -> DataFrame:
    """Bars of a set of tickers in a date range.  Without a ticker set, the
    watchlist's symbols, trimmed and upper-cased, are the set."""
    bars = cleaned_bars(spark, folder)
    if tickers is None:
        watch = (read_table(spark, folder, "watchlist")
                 .select(normalize_symbol("ticker").alias("ticker")).distinct())
        kept = bars.join(watch, "ticker", "left_semi")
        return kept.where(F.col("date").between(F.to_date(F.lit(start)), F.to_date(F.lit(end)))
                          ).select(*cleaning.BAR_COLUMNS)
    return cleaning.restrict_range_and_symbols(bars, tickers, start, end)


def earliest_bars(spark: SparkSession, folder: str, n: int = 50_000) -> DataFrame:
    return cleaning.earliest_bars(cleaned_bars(spark, folder), n)


# ---------------------------------------------------------------- bar analytics

def canonical_daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    return canonical_bars(spark, folder)


def daily_returns(spark: SparkSession, folder: str) -> DataFrame:
    return bar_ops.daily_returns(canonical_bars(spark, folder))


def moving_average_close(spark: SparkSession, folder: str) -> DataFrame:
    return bar_ops.moving_average_close(canonical_bars(spark, folder))


def monthly_ohlc(spark: SparkSession, folder: str) -> DataFrame:
    return bar_ops.monthly_ohlc(canonical_bars(spark, folder))


def latest_close(spark: SparkSession, folder: str) -> DataFrame:
    return bar_ops.latest_close(canonical_bars(spark, folder))


def missing_trading_days(spark: SparkSession, folder: str) -> DataFrame:
    return bar_ops.missing_trading_days(canonical_bars(spark, folder))


def quarantine_bar_violations(spark: SparkSession, bars: DataFrame, location: str) -> DataFrame:
    """Write each cleaned bar breaking a bar rule, once per broken rule, to the
    quarantine table at ``location`` (partitioned by rule) and return it."""
    (bar_ops.bar_sanity_violations(bars)
     .write.mode("append").partitionBy("rule").parquet(location))
    return (spark.read.schema(
        "ticker STRING, date DATE, o DOUBLE, h DOUBLE, l DOUBLE, c DOUBLE, v DOUBLE, vw DOUBLE, "
        "rule STRING").parquet(location)
        .select("ticker", "date", "rule", "o", "h", "l", "c", "v", "vw"))


def bar_sanity_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quarantine_bar_violations(spark, cleaned_bars(spark, folder),
                                     new_work_dir(spark, "bar-quarantine"))


def top_movers(spark: SparkSession, folder: str) -> DataFrame:
    return bar_ops.top_movers(bar_ops.daily_returns(canonical_bars(spark, folder)))


def closest_peers(spark: SparkSession, folder: str) -> DataFrame:
    return risk.closest_peers(daily_returns(spark, folder))


def ticker_risk_report(spark: SparkSession, folder: str) -> DataFrame:
    bars = canonical_bars(spark, folder)
    return risk.yearly_risk(bars, bar_ops.daily_returns(bars))


def ticker_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Bars, gaps and fetch failures per requested ticker."""
    labels = payloads.parse_bar_responses(bar_responses(spark, folder)).select("ticker", "outcome")
    return bar_ops.ticker_coverage(canonical_bars(spark, folder), labels)


def converted_period_return(spark: SparkSession, folder: str) -> DataFrame:
    return bar_ops.converted_period_return(canonical_bars(spark, folder), cleaned_fx(spark, folder))


def dividend_yield(spark: SparkSession, folder: str) -> DataFrame:
    return div_ops.dividend_yield(dividends(spark, folder), canonical_bars(spark, folder))


def total_return_index(spark: SparkSession, folder: str) -> DataFrame:
    return div_ops.total_return_index(canonical_bars(spark, folder), dividends(spark, folder))


# ---------------------------------------------------------------- loads

def load_fx_rates(spark: SparkSession, fx: DataFrame, location: str) -> DataFrame:
    """Write the clean long rate table of time series and latest snapshots.

    Responses that are not ``ok`` are written apart to ``rejected_responses``;
    exact repeats collapse while different rates of one day and pair stay.
    """
    parsed = payloads.parse_fx_responses(fx).persist()
    try:
        (payloads.rejected_responses(parsed)
         .write.mode("append").parquet(f"{location}/rejected_responses"))
        series = payloads.flatten_fx_series(fx, parsed=parsed).drop("response_id")
        snapshots = payloads.flatten_fx_snapshot(fx).drop("response_id")
        rates = cleaning.clean_fx(series.unionByName(snapshots))
        rates.write.mode("overwrite").parquet(f"{location}/fx_rates")
    finally:
        parsed.unpersist()
    return spark.read.parquet(f"{location}/fx_rates")


def fx_rates_load(spark: SparkSession, folder: str) -> DataFrame:
    return load_fx_rates(spark, fx_responses(spark, folder), new_work_dir(spark, "fx-rates"))


def load_dividends(spark: SparkSession, pages: DataFrame, location: str) -> DataFrame:
    """Write the typed dividend table; pages that are not ``ok`` go to
    ``rejected_pages``, and a record repeated on a later page is stored once."""
    parsed = payloads.parse_dividend_responses(pages)
    payloads.rejected_responses(parsed).write.mode("append").parquet(
        f"{location}/rejected_pages")
    (div_ops.dividend_table(payloads.flatten_dividends(pages))
     .write.mode("overwrite").parquet(f"{location}/dividends"))
    return spark.read.parquet(f"{location}/dividends")


def dividend_load(spark: SparkSession, folder: str) -> DataFrame:
    return load_dividends(spark, dividend_responses(spark, folder),
                          new_work_dir(spark, "dividends"))
