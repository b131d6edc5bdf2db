"""Dividend tables and the returns built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DIVIDEND_COLUMNS = ["id", "ticker", "cash_amount", "currency", "dividend_type", "frequency",
                    "declaration_date", "ex_dividend_date", "record_date", "pay_date"]


def dividend_table(records: DataFrame) -> DataFrame:
    """One row per dividend record; a record repeated on a later page counts once."""
    return records.select(*DIVIDEND_COLUMNS).distinct()


def cash_dividends(dividends: DataFrame, currency: str = "USD") -> DataFrame:
    """Dividends in ``currency`` with a known ex-date and amount."""
    return dividends.where((F.col("currency") == currency)
                           & F.col("ex_dividend_date").isNotNull()
                           & F.col("cash_amount").isNotNull())


def dividend_yield(dividends: DataFrame, bars: DataFrame) -> DataFrame:
    """Yield of each USD cash dividend on the ticker's last close before its ex-date.

    An as-of join: dividends and bars of a ticker are put in one date order,
    with a dividend before a bar of the same date, and each dividend takes
    the last bar seen before it.  Only the ticker's rows meet in a window.
    """
    divs = cash_dividends(dividends).select(
        "id", "ticker", "cash_amount", F.col("ex_dividend_date").alias("at"),
        F.lit(0).alias("kind"))
    closes = bars.select(
        F.lit(None).cast("string").alias("id"), "ticker",
        F.lit(None).cast("double").alias("cash_amount"), F.col("date").alias("at"),
        F.lit(1).alias("kind"), F.struct(F.col("date"), F.col("c")).alias("bar"))
    w = (Window.partitionBy("ticker").orderBy("at", "kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    merged = (divs.withColumn("bar", F.lit(None).cast("struct<date:date,c:double>"))
              .unionByName(closes)
              .withColumn("last_bar", F.last("bar", ignorenulls=True).over(w))
              .where(F.col("kind") == 0))
    usable = F.col("last_bar.c") != 0
    return merged.select(
        "id", "ticker", F.col("at").alias("ex_dividend_date"),
        F.when(usable, F.col("last_bar.date")).alias("close_date"),
        F.when(usable, F.col("last_bar.c")).alias("close"),
        F.when(usable, F.col("cash_amount") / F.col("last_bar.c")).alias("yield"))


def total_return_index(bars: DataFrame, dividends: DataFrame) -> DataFrame:
    """Index of each ticker, 100 on its first date and then
    previous index x (close + cash paid that ex-date) / previous close.

    A ticker whose previous close is 0 has NULL from then on.
    """
    paid = (cash_dividends(dividends)
            .groupBy("ticker", F.col("ex_dividend_date").alias("date"))
            .agg(F.sum("cash_amount").alias("paid")))
    by_date = Window.partitionBy("ticker").orderBy("date")
    upto = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.lag("c").over(by_date)
    growth = (F.when(F.row_number().over(by_date) == 1, 100.0)
              .when(before != 0, (F.col("c") + F.coalesce("paid", F.lit(0.0))) / before))
    return (bars.select("ticker", "date", "c").join(paid, ["ticker", "date"], "left")
            .withColumn("growth", growth)
            .select("ticker", "date", F.when(F.count_if(F.col("growth").isNull()).over(upto) == 0,
                                             F.product("growth").over(upto)).alias("tr_index")))
