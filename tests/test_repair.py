"""The late-rate repair rewrites only the years that need it."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tickwise.plans.repair import repair_late_rates, years_missing_rates
from tickwise.plans.warehouse import PriceWarehouse
from tickwise.sources.landed import read_table
from tickwise.streaming.prices import start_incremental_price_load


def year_files(location: str) -> dict[int, set[str]]:
    root = os.path.join(location, "fact_stock_prices")
    out = {}
    for entry in os.listdir(root):
        if entry.startswith("year="):
            out[int(entry[5:])] = set(os.listdir(os.path.join(root, entry)))
    return out


def test_repair_rewrites_only_affected_years(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    bars = read_table(spark, folder, "bar_responses")
    fx = read_table(spark, folder, "fx_responses")
    location = tempfile.mkdtemp(prefix="repair-", dir="/tmp")
    # rates fetched before 2025 stand for the rates known when the bars were loaded
    early = fx.where(F.year("fetched_at") < 2025)
    bars.write.parquet(os.path.join(location, "landing"))
    stream = spark.readStream.schema(bars.schema).parquet(os.path.join(location, "landing"))
    start_incremental_price_load(spark, stream, early, location,
                                 os.path.join(location, "_checkpoint")).awaitTermination()
    warehouse = PriceWarehouse(spark, location)
    before = year_files(location)
    affected = years_missing_rates(warehouse, "EUR")
    assert repair_late_rates(spark, warehouse, bars, fx, "EUR") == affected
    after = year_files(location)
    for year in set(before) - set(affected):
        assert after[year] == before[year]
    for year in affected:
        assert after[year] != before[year]
    assert years_missing_rates(warehouse, "EUR") == sorted(
        y for y in affected
        if warehouse.table("fact_stock_prices").where(F.col("year") == y)
        .where("open_price IS NULL").count() > 0)
    grain = warehouse.quotes().groupBy("date_key", "ticker_symbol", "currency_code").count()
    assert grain.where("count > 1").count() == 0
