"""Analytics over daily bars.

Most operators take canonical bars: one row per ticker and date.  Windows are
partitioned by ticker, so a window holds one ticker's trading days, a number
bounded by the calendar rather than by the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.dates import month_key
from tickwise.operators.sizing import maybe_broadcast

def canonical_daily_bars(bars: DataFrame) -> DataFrame:
    """One bar per ticker and date: the one of the latest-fetched response
    (ties by larger ``response_id``).  Needs ``fetched_at`` and ``response_id``.

    ``max_by`` aggregates partially before the shuffle, so a heavily
    re-fetched ticker does not load one task.
    """
    pick = F.max_by(F.struct("o", "h", "l", "c", "v", "vw", "response_id"),
                    F.struct("fetched_at", "response_id"))
    return (bars.groupBy("ticker", "date").agg(pick.alias("b"))
            .select("ticker", "date", "b.o", "b.h", "b.l", "b.c", "b.v", "b.vw",
                    "b.response_id"))


def daily_returns(bars: DataFrame) -> DataFrame:
    """Close-to-close return and log return against the ticker's previous date.

    Both are NULL unless the previous and current closes are positive.
    """
    w = Window.partitionBy("ticker").orderBy("date")
    prev = (bars.select("ticker", "date", "c")
            .withColumn("prev_date", F.lag("date").over(w))
            .withColumn("prev_c", F.lag("c").over(w))
            .where(F.col("prev_date").isNotNull()))
    valid = (F.col("prev_c") > 0) & (F.col("c") > 0)
    return prev.select(
        "ticker", "date", "prev_date",
        F.when(valid, F.col("c") / F.col("prev_c") - 1).alias("ret"),
        F.when(valid, F.log(F.col("c") / F.col("prev_c"))).alias("log_ret"))


def moving_average_close(bars: DataFrame, days: int = 20) -> DataFrame:
    """Mean close over the ticker's ``days`` most recent dates up to each date."""
    w = Window.partitionBy("ticker").orderBy("date").rowsBetween(-(days - 1), 0)
    return bars.select("ticker", "date",
                       F.avg("c").over(w).alias("ma20"),
                       F.count("c").over(w).cast("int").alias("n_days"))


def monthly_ohlc(bars: DataFrame) -> DataFrame:
    """Monthly open (first date), high, low, close (last date), volume and day count."""
    return (bars.groupBy("ticker", month_key("date").alias("month"))
            .agg(F.min_by("o", "date").alias("open"),
                 F.max("h").alias("high"),
                 F.min("l").alias("low"),
                 F.max_by("c", "date").alias("close"),
                 F.sum("v").alias("volume"),
                 F.count(F.lit(1)).cast("int").alias("days")))


def latest_close(bars: DataFrame) -> DataFrame:
    """Each ticker's latest bar date and its close."""
    return (bars.groupBy("ticker")
            .agg(F.max_by(F.struct("date", "c"), "date").alias("b"))
            .select("ticker", "b.date", F.col("b.c").alias("close")))


def missing_trading_days(bars: DataFrame) -> DataFrame:
    """Calendar dates strictly between a ticker's first and last bar with no bar.

    The calendar is every date with a bar of any ticker.  Each ticker's span
    is expanded to its days with ``sequence``, kept where the calendar has the
    day (a semi-join against the distinct bar dates, broadcast when proven
    small) and matched against the ticker's own dates by an anti-join.  No
    range join, cross join or global ordering is needed.
    """
    calendar = maybe_broadcast(bars.select("date").distinct())
    spans = (bars.groupBy("ticker").agg(F.min("date").alias("first"), F.max("date").alias("last"))
             .where(F.datediff("last", "first") > 1))
    expected = (spans.select("ticker", F.explode(F.sequence(
        F.date_add("first", 1), F.date_sub("last", 1))).alias("date"))
        .join(calendar, "date", "left_semi"))
    present = bars.select("ticker", "date").distinct()
    return expected.join(present, ["ticker", "date"], "left_anti").select("ticker", "date")


# rule name and the SQL condition that breaks it
SANITY_RULES = {
    "high_below_body": "h < greatest(o, c)",
    "low_above_body": "l > least(o, c)",
    "non_positive_price": "least(o, h, l, c) <= 0",
    "negative_volume": "v < 0",
    "vwap_outside_range": "vw < l OR vw > h",
}


def bar_sanity_violations(bars: DataFrame) -> DataFrame:
    """One row per bar and broken rule; NULL volume or VWAP breaks nothing."""
    flags = F.array(*[F.when(F.coalesce(F.expr(cond), F.lit(False)), F.lit(name))
                      for name, cond in SANITY_RULES.items()])
    return (bars.withColumn("rule", F.explode(F.filter(flags, lambda r: r.isNotNull())))
            .select("ticker", "date", "rule", "o", "h", "l", "c", "v", "vw"))


def top_movers(returns: DataFrame, n: int = 5) -> DataFrame:
    """Each day's ``n`` biggest gainers ('up') and losers ('down'), ties by ticker."""
    rets = returns.where(F.col("ret").isNotNull()).select("date", "ticker", "ret")
    up = Window.partitionBy("date").orderBy(F.col("ret").desc(), "ticker")
    down = Window.partitionBy("date").orderBy(F.col("ret").asc(), "ticker")
    ups = (rets.withColumn("rank", F.row_number().over(up)).where(F.col("rank") <= n)
           .withColumn("direction", F.lit("up")))
    downs = (rets.withColumn("rank", F.row_number().over(down)).where(F.col("rank") <= n)
             .withColumn("direction", F.lit("down")))
    return ups.unionByName(downs).select("date", "direction", F.col("rank").cast("int"),
                                         "ticker", "ret")


def converted_period_return(bars: DataFrame, fx: DataFrame, year: int = 2025,
                            currencies: tuple[str, ...] = ("USD", "EUR", "GBP"),
                            base: str = "USD") -> DataFrame:
    """Each ticker's return over ``year`` measured in each currency.

    A date is usable in a currency when that currency is the base, or when
    the base-to-currency pair has exactly one distinct rate that day.  The
    return runs from the first to the last usable date of the year.
    """
    in_year = bars.where(F.year("date") == year).select("ticker", "date", "c")
    others = [k for k in currencies if k != base]
    parts = []
    if base in currencies:
        parts.append(in_year.withColumn("currency", F.lit(base)).withColumn("rate", F.lit(1.0)))
    if others:
        rates = (fx.where((F.col("base_currency") == base)
                          & F.col("target_currency").isin(others)
                          & (F.year("date") == year))
                 .groupBy("date", "target_currency")
                 .agg(F.count_distinct("rate").alias("n"), F.min("rate").alias("rate"))
                 .where(F.col("n") == 1)
                 .select("date", F.col("target_currency").alias("currency"), "rate"))
        parts.append(in_year.join(maybe_broadcast(rates), "date"))
    valued = parts[0]
    for p in parts[1:]:
        valued = valued.unionByName(p)
    valued = valued.withColumn("value", F.col("c") * F.col("rate"))
    ends = (valued.groupBy("ticker", "currency")
            .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                 F.min_by("value", "date").alias("first_value"),
                 F.max_by("value", "date").alias("last_value"),
                 F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= 2))
    return ends.select("ticker", "currency", "first_date", "last_date",
                       (F.try_divide(F.col("last_value"), F.col("first_value")) - 1).alias("ret"))


def ticker_coverage(bars: DataFrame, labels: DataFrame) -> DataFrame:
    """Per ticker: first and last bar date, dates with a bar, calendar dates
    missing between them, and the responses fetched and failed for it.

    ``bars`` are canonical bars; ``labels`` are triaged bar responses with
    ``ticker`` and ``outcome``.  Tickers are compared exactly.
    """
    spans = bars.groupBy("ticker").agg(F.min("date").alias("first_date"),
                                       F.max("date").alias("last_date"),
                                       F.count(F.lit(1)).alias("bar_days"))
    gaps = missing_trading_days(bars).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("missing_days"))
    fetched = labels.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("outcome") != "ok").alias("failed_responses"))
    return (spans.join(gaps, "ticker", "left").join(fetched, "ticker", "full_outer")
            .select("ticker", "first_date", "last_date",
                    F.coalesce("bar_days", F.lit(0)).alias("bar_days"),
                    F.coalesce("missing_days", F.lit(0)).alias("missing_days"),
                    F.coalesce("responses", F.lit(0)).alias("responses"),
                    F.coalesce("failed_responses", F.lit(0)).alias("failed_responses")))
