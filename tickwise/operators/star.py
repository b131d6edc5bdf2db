"""The price star schema: date, ticker and currency dimensions and a price fact.

Dimension members come from converted rows; fact rows carry the dimension
keys resolved by left joins, so a row whose member is unknown keeps a NULL
key rather than vanishing.  Quotes inner-join the fact back to the dimensions.

Dimensions are read from stored Parquet tables, so Spark's size estimate of
each (its file size) is exact enough for the planner to broadcast it under
the broadcast threshold and shuffle it above; no count job is needed first.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.dates import date_parts, format_date_key

DIM_DATE_SCHEMA = "date_key STRING, year INT, month INT, day INT"
DIM_TICKER_SCHEMA = "ticker_key BIGINT, ticker_symbol STRING, listing_currency STRING"
DIM_CURRENCY_SCHEMA = "currency_key BIGINT, currency_code STRING"
FACT_SCHEMA = ("fact_key BIGINT, date_key STRING, ticker_key BIGINT, currency_key BIGINT, "
               "open_price DOUBLE, high_price DOUBLE, low_price DOUBLE, close_price DOUBLE, "
               "volume DOUBLE, fx_rate DOUBLE, year INT")
FACT_MEASURES = ["open_price", "high_price", "low_price", "close_price", "volume", "fx_rate"]
QUOTE_COLUMNS = ["date_key", "ticker_symbol", "currency_code", "open_price", "high_price",
                 "low_price", "close_price", "volume", "fx_rate"]
LOOKUP_COLUMNS = ["date_key", "ticker_symbol", "open_price", "close_price", "high_price",
                  "low_price", "volume", "fx_rate"]


def date_members(rows: DataFrame) -> DataFrame:
    """One member per distinct non-NULL date: ``date_key, year, month, day``."""
    dates = rows.select(F.col("date").cast("date").alias("date")).where("date IS NOT NULL")
    return dates.distinct().select(format_date_key("date").alias("date_key"),
                                   *date_parts("date"))


def ticker_members(rows: DataFrame) -> DataFrame:
    """One member per distinct non-NULL ticker, compared exactly, listed in USD."""
    return (rows.select(F.col("ticker").cast("string").alias("ticker_symbol"))
            .where("ticker_symbol IS NOT NULL").distinct()
            .withColumn("listing_currency", F.lit("USD")))


def currency_members(rows: DataFrame) -> DataFrame:
    """One member per distinct conversion target in ``target_currency``, with
    the ``load_order`` of its first load (0 without one)."""
    order = F.col("load_order") if "load_order" in rows.columns else F.lit(0)
    return (rows.select(F.col("target_currency").cast("string").alias("currency_code"),
                        order.alias("load_order"))
            .where("currency_code IS NOT NULL")
            .groupBy("currency_code").agg(F.min("load_order").alias("load_order")))


def fact_rows(converted: DataFrame, dim_date: DataFrame, dim_ticker: DataFrame,
              dim_currency: DataFrame, target: str | None = None) -> DataFrame:
    """Converted rows as facts keyed by the dimensions (without ``fact_key``).

    Each key comes from its dimension through a left join, so an unknown
    date, ticker or currency gives a NULL key and the row stays.  The
    currency is ``target``, or each row's ``target_currency`` when ``target``
    is None.  ``year`` (of the bar date) is the partition column of the
    stored fact.
    """
    currency = F.lit(target) if target is not None else F.col("target_currency")
    rows = converted.select(
        "*", format_date_key("date").alias("_date_text"), currency.alias("_currency"))
    dates = dim_date.select(F.col("date_key"))
    tickers = dim_ticker.select("ticker_key", "ticker_symbol")
    currencies = dim_currency.select("currency_key", "currency_code")
    keyed = (rows
             .join(dates, rows["_date_text"] == dates["date_key"], "left")
             .join(tickers, rows["ticker"] == tickers["ticker_symbol"], "left")
             .join(currencies, rows["_currency"] == currencies["currency_code"], "left"))
    extra = [c for c in ("response_id", "fetched_at", "load_order") if c in converted.columns]
    return keyed.select(
        "date_key", "ticker_key", "currency_key",
        F.col("converted_open").alias("open_price"),
        F.col("converted_high").alias("high_price"),
        F.col("converted_low").alias("low_price"),
        F.col("converted_close").alias("close_price"),
        F.col("v").cast("double").alias("volume"),
        F.col("rate").alias("fx_rate"),
        F.year("date").alias("year"),
        *extra)


def star_quotes(facts: DataFrame, dim_date: DataFrame, dim_ticker: DataFrame,
                dim_currency: DataFrame) -> DataFrame:
    """Facts joined to all three dimensions; a NULL or unmatched key drops the fact."""
    return (facts
            .join(dim_date.select("date_key"), "date_key")
            .join(dim_ticker.select("ticker_key", "ticker_symbol"), "ticker_key")
            .join(dim_currency.select("currency_key", "currency_code"), "currency_key")
            .select(*QUOTE_COLUMNS))


def lookup_quote(facts: DataFrame, dim_date: DataFrame, dim_ticker: DataFrame,
                 dim_currency: DataFrame, ticker: str, date: str, currency: str) -> DataFrame:
    """Stored quotes of one ticker, date (``yyyy-MM-dd``) and currency.

    The parameters are values, never query text, and match exactly.  The
    fact is filtered on its ``year`` partition, which Spark cannot derive
    from ``date_key`` by itself, so only one year's files are read.
    """
    year = _year_of(date)
    if year is None:
        facts = facts.where(F.lit(False))
    else:
        # the partition filter prunes files; the key filter reaches the scan
        # and skips row groups of the sorted fact files
        facts = facts.where((F.col("year") == year) & (F.col("date_key") == F.lit(date)))
    return (facts
            .join(F.broadcast(dim_date.where(F.col("date_key") == F.lit(date)).select("date_key")),
                  "date_key")
            .join(F.broadcast(dim_ticker.where(F.col("ticker_symbol") == F.lit(ticker))
                              .select("ticker_key", "ticker_symbol")), "ticker_key")
            .join(F.broadcast(dim_currency.where(F.col("currency_code") == F.lit(currency))
                              .select("currency_key")), "currency_key")
            .select(*LOOKUP_COLUMNS))


def _year_of(date: str) -> int | None:
    if not isinstance(date, str) or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", date):
        return None
    return int(date[:4])


def duplicate_fact_keys(converted: DataFrame, target: str) -> DataFrame:
    """Grain violations of one fact per date, ticker and currency among converted rows."""
    return (converted
            .groupBy(format_date_key("date").alias("date_key"),
                     F.col("ticker").alias("ticker_symbol"),
                     F.lit(target).alias("currency_code"))
            .agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= 2))
