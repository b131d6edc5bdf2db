"""The price history on one basis, and what is reported from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators import cleaning, rebasing
from tickwise.operators.bars import canonical_daily_bars
from tickwise.session import new_work_dir
from tickwise.sources import payloads
from tickwise.sources.landed import read_table


def write_price_history(responses: DataFrame, location: str) -> DataFrame:
    """Write the adjusted bars of landed responses below ``location`` and return them.

    ``history`` holds the bars, ``rebasings`` every response that re-based a
    ticker with its ratio, ``rejects`` the responses that failed or are
    malformed, and ``bars`` the cleaned bars of all responses, so that bodies
    are parsed once for the other tables.  A repeated run replaces all four.
    """
    spark = responses.sparkSession

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.mode("overwrite").parquet(f"{location}/{name}")
        return spark.read.parquet(f"{location}/{name}")

    parsed = payloads.parse_bar_responses(responses)
    stored(payloads.rejected_responses(parsed), "rejects")
    records = payloads.bar_records(responses, keep=("fetched_at",), parsed=parsed)
    bars = stored(cleaning.clean_bars(records, keep=("response_id", "fetched_at")), "bars")
    ratios = rebasing.response_ratios(bars)
    stored(ratios.where("ratio IS NOT NULL"), "rebasings")
    return stored(rebasing.adjust_prices(canonical_daily_bars(bars), ratios), "history")


def adjusted_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """All bars on the price basis of their ticker's newest response."""
    return write_price_history(read_table(spark, folder, "bar_responses"),
                               new_work_dir(spark, "price-history"))


def momentum_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly returns of the ten tickers that rose most, beside those of all."""
    return rebasing.momentum_backtest(adjusted_price_history(spark, folder))
