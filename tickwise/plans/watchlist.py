"""From a watchlist to stored prices: request, land and load in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.plans.prices import load_price_warehouse
from tickwise.plans.warehouse import PriceWarehouse
from tickwise.sources.fetch import Transport, bar_requests, fx_series_requests, land_responses


def rate_requests(plan: DataFrame, target: str = "EUR", base: str = "USD") -> DataFrame:
    """Requests of ``target`` rates, at most a year each, that cover all chunks of ``plan``."""
    span = plan.agg(F.min("chunk_start").alias("start"), F.max("chunk_end").alias("end"))
    number = F.floor(F.months_between("end", "start") / 12).cast("int")
    years = span.where("start IS NOT NULL").withColumn(
        "year", F.explode(F.sequence(F.lit(0), number)))
    next_year = F.add_months("start", (F.col("year") + 1) * 12)
    return fx_series_requests(years.select(
        F.lit(base).alias("base"), F.array(F.lit(target)).alias("symbols"),
        F.add_months("start", F.col("year") * 12).alias("range_start"),
        F.least(F.date_sub(next_year, 1), F.col("end")).alias("range_end")))


def load_watchlist(spark: SparkSession, plan: DataFrame, bar_service: Transport,
                   rate_service: Transport, location: str, target: str = "EUR",
                   attempts: int = 3, parallelism: int | None = None,
                   mode: str = "append") -> PriceWarehouse:
    """Request the bars of a backfill ``plan`` and their rates, and load what was landed.

    Every response is landed below ``location`` (``landed_bars``, ``landed_rates``)
    before anything is loaded.  The load reads only the responses landed by this
    run; those without usable data go to ``rejected_responses``.  ``mode`` is that
    of the price load: ``new_only`` suits a warehouse that holds some of the plan.
    """
    bars = land_responses(bar_requests(plan), bar_service, f"{location}/landed_bars", attempts,
                          parallelism)
    rates = land_responses(rate_requests(plan, target), rate_service, f"{location}/landed_rates",
                           attempts, parallelism)
    return load_price_warehouse(spark, bars, rates, location, (target,), mode)
