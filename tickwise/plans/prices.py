"""Batch loads of the price warehouse from landed bar and FX responses.

The load triages the responses (failures are written apart, never lost),
flattens and cleans bars and rates, converts the bars to each target
currency, appends unseen dimension members and then appends the facts.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import cleaning, fx as fx_ops, star
from tickwise.operators.keys import number_in_order
from tickwise.plans.warehouse import PriceWarehouse
from tickwise.session import new_work_dir
from tickwise.sources import payloads
from tickwise.sources.landed import read_table

log = logging.getLogger(__name__)


def converted_rows(bars: DataFrame, fx: DataFrame, target: str, base: str = "USD") -> DataFrame:
    """Clean bars converted to ``target``, tagged with ``target_currency``.

    A conversion to the base currency itself uses rate 1.0 on every date.
    """
    return (fx_ops.convert_prices(bars, fx, target, base, identity_when_same=True)
            .withColumn("target_currency", F.lit(target)))


def write_rejects(parsed: DataFrame, source: str, location: str) -> None:
    """Append the responses that are not ``ok`` to the rejects table."""
    (payloads.rejected_responses(parsed)
     .select(F.lit(source).alias("source"), "response_id", "outcome", "http_status", "error",
             "body")
     .write.mode("append").partitionBy("source").parquet(f"{location}/rejected_responses"))


def load_price_warehouse(spark: SparkSession, bar_responses: DataFrame, fx_responses: DataFrame,
                         location: str, targets: Iterable[str] = ("EUR",),
                         mode: str = "append") -> PriceWarehouse:
    """Load the warehouse at ``location`` for the target currencies.

    All targets are converted and loaded in one pass over the bars; keys come
    out as if the targets were loaded one after another, in the given order.
    """
    targets = list(targets)
    warehouse = PriceWarehouse(spark, location)
    warehouse.create()
    stored = warehouse.fact_count()
    # each body is parsed once per load; triage, rejects and flattening share it
    parsed_bars = payloads.without_ok_bodies(payloads.parse_bar_responses(bar_responses)).persist()
    parsed_fx = payloads.without_ok_bodies(payloads.parse_fx_responses(fx_responses)).persist()
    cached = [parsed_bars, parsed_fx]
    try:
        write_rejects(parsed_bars, "bars", location)
        write_rejects(parsed_fx, "fx", location)
        # flattened once, not once per target
        bars = cleaning.clean_bars(
            payloads.bar_records(bar_responses, parsed=parsed_bars).drop("response_id")).persist()
        fx = cleaning.clean_fx(payloads.flatten_fx_series(fx_responses, parsed=parsed_fx)).where(
            F.col("target_currency").isin(targets)).persist()
        cached += [bars, fx]
        # conversion keeps every bar, so the members are known without any rate
        loads = [F.struct(F.lit(target).alias("target_currency"), F.lit(order).alias("load_order"))
                 for order, target in enumerate(targets)]
        warehouse.load_dimensions(bars.select("date", "ticker", F.inline(F.array(*loads))))
        # all targets in one pass; load_order keeps keys as if loaded in turn
        converted = None
        for order, target in enumerate(targets):
            rows = converted_rows(bars, fx, target).withColumn("load_order", F.lit(order))
            converted = rows if converted is None else converted.unionByName(rows)
        warehouse.last_fact_count = stored + warehouse.load_facts(converted, mode=mode)
    finally:
        for frame in cached:
            frame.unpersist()
    log.info("price warehouse %s holds %d facts after the load", location,
             warehouse.last_fact_count)
    return warehouse


def load_from_folder(spark: SparkSession, folder: str, targets: Iterable[str] = ("EUR",),
                     location: str | None = None, mode: str = "append") -> PriceWarehouse:
    """Load a warehouse (a fresh one unless ``location`` is given) from landed tables."""
    return load_price_warehouse(spark, read_table(spark, folder, "bar_responses"),
                                read_table(spark, folder, "fx_responses"),
                                location or new_work_dir(spark, "price-warehouse"),
                                targets, mode)


# ---------------------------------------------------------------- queries

def price_warehouse_load(spark: SparkSession, folder: str, target: str = "EUR") -> DataFrame:
    """Load a fresh warehouse for ``target`` and return its facts as quotes."""
    warehouse = load_from_folder(spark, folder, (target,))
    return warehouse.quotes()


def assign_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Fact keys of a warehouse loaded for EUR and then GBP."""
    location = new_work_dir(spark, "price-warehouse")
    load_from_folder(spark, folder, ("EUR",), location)
    warehouse = load_from_folder(spark, folder, ("GBP",), location)
    return (warehouse.table("fact_stock_prices")
            .join(warehouse.table("dim_currency"), "currency_key", "left")
            .select("fact_key", "currency_code"))


def duplicate_keys(spark: SparkSession, folder: str, target: str = "EUR") -> DataFrame:
    """Grain violations among the facts one load would write."""
    bars = cleaning.clean_bars(payloads.flatten_daily_bars(read_table(spark, folder,
                                                                      "bar_responses")))
    fx = cleaning.clean_fx(payloads.flatten_fx_series(read_table(spark, folder, "fx_responses")))
    return star.duplicate_fact_keys(converted_rows(bars, fx, target), target)


def build_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    bars = cleaning.clean_bars(payloads.flatten_daily_bars(read_table(spark, folder,
                                                                      "bar_responses")))
    return star.date_members(bars)


def build_dim_ticker(spark: SparkSession, folder: str) -> DataFrame:
    bars = cleaning.clean_bars(payloads.flatten_daily_bars(read_table(spark, folder,
                                                                      "bar_responses")))
    return number_in_order(star.ticker_members(bars), ["ticker_symbol"], "ticker_key")


def build_dim_currency(spark: SparkSession, folder: str,
                       targets: tuple[str, ...] = ("EUR", "GBP")) -> DataFrame:
    """Currency members for the targets whose conversion gives at least one row."""
    bars = cleaning.clean_bars(payloads.flatten_daily_bars(read_table(spark, folder,
                                                                      "bar_responses")))
    fx = cleaning.clean_fx(payloads.flatten_fx_series(read_table(spark, folder, "fx_responses")))
    tagged = None
    for target in targets:
        present = converted_rows(bars, fx, target).select("target_currency").limit(1)
        tagged = present if tagged is None else tagged.unionByName(present)
    return number_in_order(star.currency_members(tagged), ["currency_code"],
                           "currency_key").select("currency_key", "currency_code")


def quote_lookup(spark: SparkSession, folder: str, ticker: str | None = None,
                 date: str | None = None, currency: str = "EUR") -> DataFrame:
    """Quotes of one ticker, date and currency from a warehouse loaded for EUR,
    GBP and USD.  Without a ticker and date, the first stored ticker and its
    latest date are looked up."""
    warehouse = load_from_folder(spark, folder, ("EUR", "GBP", "USD"))
    if ticker is None or date is None:
        first = (warehouse.quotes().where(F.col("currency_code") == currency)
                 .groupBy("ticker_symbol").agg(F.max("date_key").alias("date_key"))
                 .orderBy("ticker_symbol").first())
        if first is None:
            return warehouse.lookup("", "", currency)
        ticker, date = first["ticker_symbol"], first["date_key"]
    return warehouse.lookup(ticker, date, currency)
