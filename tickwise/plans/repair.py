"""Repair of facts loaded before their rates arrived.

Under ``new_only`` loads a bar stored before its day's rate landed keeps
NULL prices.  The repair finds every year holding such a fact, rebuilds those
years from the landed responses with all rates now known, and replaces only
those ``year`` partitions; other years' files are not touched.  Rebuilt
facts keep their stored ``fact_key``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import cleaning, star
from tickwise.operators.keys import number_by_buckets
from tickwise.plans.prices import converted_rows
from tickwise.plans.warehouse import FACT_GRAIN, PriceWarehouse
from tickwise.sources import payloads


def years_missing_rates(warehouse: PriceWarehouse, target: str) -> list[int]:
    """Years holding a fact of ``target`` whose prices are NULL for want of a rate."""
    currency = warehouse.table("dim_currency").where(F.col("currency_code") == target)
    rows = (warehouse.table("fact_stock_prices")
            .where(F.col("open_price").isNull())
            .join(currency, "currency_key", "left_semi")
            .select("year").distinct().collect())
    return sorted(r["year"] for r in rows if r["year"] is not None)


def repair_late_rates(spark: SparkSession, warehouse: PriceWarehouse, bar_responses: DataFrame,
                      fx_responses: DataFrame, target: str = "EUR") -> list[int]:
    """Rebuild the affected years of ``target`` and return them."""
    years = years_missing_rates(warehouse, target)
    if not years:
        return years
    rows = payloads.bar_records(bar_responses, keep=("fetched_at",))
    bars = (cleaning.clean_bars(rows, keep=("response_id", "fetched_at"))
            .where(F.year("date").isin(years)))
    fx = cleaning.clean_fx(payloads.flatten_fx_series(fx_responses))
    converted = converted_rows(bars, fx, target).persist()
    fresh = None
    try:
        warehouse.load_dimensions(converted)
        rebuilt = warehouse.first_per_grain(warehouse.keyed_facts(converted, target))
        stored = warehouse.table("fact_stock_prices").where(F.col("year").isin(years))
        currency_key = (warehouse.table("dim_currency")
                        .where(F.col("currency_code") == target).select("currency_key"))
        others = stored.join(currency_key, "currency_key", "left_anti")
        old_keys = stored.join(currency_key, "currency_key", "left_semi").select(
            "fact_key", *[F.col(c).alias(f"_old_{c}") for c in FACT_GRAIN])
        matched = rebuilt.join(
            old_keys, [rebuilt[c].eqNullSafe(old_keys[f"_old_{c}"]) for c in FACT_GRAIN], "left")
        kept = matched.where(F.col("fact_key").isNotNull())
        fresh = (matched.where(F.col("fact_key").isNull())
                 .select(*FACT_GRAIN, *star.FACT_MEASURES, "year"))
        start = warehouse.max_key("fact_stock_prices", "fact_key")
        fresh = fresh.persist()
        warehouse.reserve_keys("fact_stock_prices", start, fresh.count())
        fact_columns = ["fact_key", *FACT_GRAIN, *star.FACT_MEASURES, "year"]
        replacement = (others.select(*fact_columns)
                       .unionByName(kept.select(*fact_columns))
                       .unionByName(number_by_buckets(fresh, "fact_key", start)
                                    .select(*fact_columns)))
        staging = f"{warehouse.location}/_staging/repair-{uuid.uuid4().hex[:12]}"
        replacement.write.mode("errorifexists").partitionBy("year").parquet(staging)
    finally:
        converted.unpersist()
        if fresh is not None:
            fresh.unpersist()
    staged = spark.read.schema(star.FACT_SCHEMA).parquet(staging)
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year").parquet(warehouse.path("fact_stock_prices")))
    return years
