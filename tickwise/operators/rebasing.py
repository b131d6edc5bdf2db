"""One price basis for bars that were fetched at different times.

After a split the service restates old prices, so bars of an older response are
on another basis than those of a newer one.  A response that moves most of its
ticker's known closes by the same ratio has re-based the ticker; older bars are
multiplied by that ratio.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.dates import month_key

MIN_DATES = 5
MIN_CHANGE = 0.01


def response_ratios(bars: DataFrame, min_dates: int = MIN_DATES,
                    min_change: float = MIN_CHANGE) -> DataFrame:
    """``ticker, response_id, fetched_at, ratio`` per ticker and response of cleaned bars.

    ``ratio`` is the median, over the dates that an earlier response has too,
    of the new close over the latest earlier one.  It is NULL where the
    response does not re-base its ticker: with fewer than ``min_dates`` such
    dates, or a median within ``min_change`` of 1.  Closes that aren't positive
    are left out.
    """
    closes = (bars.groupBy("ticker", "date", "fetched_at", "response_id")
              .agg(F.max(F.when(F.col("c") > 0, F.col("c"))).alias("c")))
    earlier = (Window.partitionBy("ticker", "date").orderBy("fetched_at", "response_id")
               .rowsBetween(Window.unboundedPreceding, -1))
    ratio = F.col("c") / F.last("c", ignorenulls=True).over(earlier)
    medians = (closes.withColumn("ratio", ratio).groupBy("ticker", "response_id", "fetched_at")
               .agg(F.count("ratio").alias("dates"), F.median("ratio").alias("ratio")))
    moved = (F.col("dates") >= min_dates) & (F.abs(F.col("ratio") - 1) > min_change)
    return medians.select("ticker", "response_id", "fetched_at",
                          F.when(moved, F.col("ratio")).alias("ratio"))


def adjust_prices(canonical: DataFrame, ratios: DataFrame) -> DataFrame:
    """Canonical bars on the basis of their ticker's newest response.

    ``factor`` multiplies prices and divides the volume: the product of the
    ratios of all responses after the bar's own, 1 without any.
    """
    later = (Window.partitionBy("ticker").orderBy(F.desc("fetched_at"), F.desc("response_id"))
             .rowsBetween(Window.unboundedPreceding, -1))
    factors = ratios.select("ticker", "response_id", F.coalesce(
        F.product("ratio").over(later), F.lit(1.0)).alias("factor"))
    factor = F.col("factor")
    return canonical.join(factors, ["ticker", "response_id"]).select(
        "ticker", "date", *((F.col(c) * factor).alias(c) for c in "ohlc"),
        (F.col("v") / factor).alias("v"), "factor")


def momentum_backtest(history: DataFrame, held: int = 10, months: int = 6) -> DataFrame:
    """Hold each month the ``held`` tickers that rose most over the ``months`` before it.

    Tickers are eligible with a close in the month before and in the one
    ``months`` earlier; one without a bar in the month itself returns 0.
    Returns one row per month with eligible tickers, up to the last month that
    has bars: the mean returns of all eligible and of the held tickers, and the
    value of 100 invested in the strategy at the start.
    """
    number = F.year("date") * 12 + F.month("date")
    closes = (history.where("c > 0").groupBy("ticker", number.alias("number"))
              .agg(F.max_by("c", "date").alias("close"), F.max("date").alias("date")))
    by_month = Window.partitionBy("ticker").orderBy("number")
    at = lambda offset: F.max("close").over(by_month.rangeBetween(offset, offset))
    eligible = (closes.withColumn("past", F.col("close") / at(-months) - 1)
                .withColumn("ret", F.coalesce(at(1) / F.col("close") - 1, F.lit(0.0)))
                .where("past IS NOT NULL")
                .withColumn("month", month_key(F.add_months("date", 1))))
    best = Window.partitionBy("month").orderBy(F.desc("past"), "ticker")
    is_held = F.col("place") <= held
    monthly = (eligible.withColumn("place", F.row_number().over(best)).groupBy("month")
               .agg(F.count(F.lit(1)).alias("eligible"), F.count_if(is_held).alias("held"),
                    F.avg("ret").alias("market_return"),
                    F.avg(F.when(is_held, F.col("ret"))).alias("strategy_return")))
    last = history.where("c > 0").agg(month_key(F.max("date")).alias("last"))
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)  # a row per month
    return (monthly.join(F.broadcast(last), F.col("month") <= F.col("last")).drop("last")
            .withColumn("strategy_value", 100 * F.product(1 + F.col("strategy_return")).over(so_far)))
