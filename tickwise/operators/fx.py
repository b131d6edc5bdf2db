"""Exchange-rate operators over the clean long rate table
``date, base_currency, target_currency, rate`` (target units per base unit)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.dates import month_key
from tickwise.operators.sizing import maybe_broadcast
from tickwise.session import shared_dir

CONVERTED_COLUMNS = ["date", "ticker", "o", "h", "l", "c", "v", "vw", "rate",
                     "converted_open", "converted_close", "converted_high", "converted_low"]


def select_fx_pair(fx: DataFrame, base: str = "USD", target: str = "EUR") -> DataFrame:
    """``date, rate`` of one pair, compared exactly; several rates on a day all stay."""
    return (fx.where((F.col("base_currency") == base) & (F.col("target_currency") == target))
            .select("date", "rate"))


def convert_prices(bars: DataFrame, fx: DataFrame, target: str = "EUR", base: str = "USD",
                   default_rate: float | None = 1.0, identity_when_same: bool = False,
                   max_rate_age_days: int | None = None) -> DataFrame:
    """Convert bar prices from ``base`` to ``target`` with the same day's rates.

    Each bar pairs with every rate of its date (a left join, so a bar with no
    rate stays once).  Open, close, high and low are multiplied unrounded;
    volume and VWAP are not converted.  A missing rate leaves the converted
    prices NULL and is then reported as ``default_rate``.  With
    ``identity_when_same`` a conversion to the base currency uses rate 1.0.
    With ``max_rate_age_days`` a day without a rate takes the most recent
    rate at most that many days old (see ``fill_fx_gaps``).
    """
    if identity_when_same and target == base:
        converted = bars.withColumn("rate", F.lit(1.0))
    elif max_rate_age_days is not None:
        rates = fill_fx_gaps(bars, fx, base, target, max_rate_age_days).select("date", "rate")
        converted = bars.join(maybe_broadcast(rates), "date", "left")
    else:
        rates = select_fx_pair(fx, base, target)
        converted = bars.join(maybe_broadcast(rates), "date", "left")
    converted = converted.withColumns({
        "converted_open": F.col("o") * F.col("rate"),
        "converted_close": F.col("c") * F.col("rate"),
        "converted_high": F.col("h") * F.col("rate"),
        "converted_low": F.col("l") * F.col("rate"),
    })
    if default_rate is not None:
        converted = converted.withColumn("rate", F.coalesce("rate", F.lit(float(default_rate))))
    extra = [c for c in bars.columns if c not in CONVERTED_COLUMNS]
    return converted.select(*CONVERTED_COLUMNS, *extra)


def invert_fx(fx: DataFrame) -> DataFrame:
    """Swap base and target and take 1 / rate; a zero rate gives NULL."""
    return fx.select("date",
                     F.col("target_currency").alias("base_currency"),
                     F.col("base_currency").alias("target_currency"),
                     F.try_divide(F.lit(1.0), F.col("rate")).alias("rate"))


def fill_fx_gaps(bar_dates: DataFrame, fx: DataFrame, base: str = "USD", target: str = "EUR",
                 max_age_days: int = 7) -> DataFrame:
    """The most recent rate of a pair at most ``max_age_days`` old for every bar date.

    The as-of lookup is an equi-join: each rate date is expanded to the
    ``max_age_days + 1`` dates it may serve, so no range join is needed.  Each
    rate of the chosen day gives a row; a date with none gives one row with
    NULL ``rate_date`` and ``rate``.
    """
    rates = select_fx_pair(fx, base, target)
    dates = bar_dates.select("date").where(F.col("date").isNotNull()).distinct()
    served = (rates.select(F.col("date").alias("rate_date")).distinct()
              .withColumn("date", F.explode(F.sequence(
                  F.col("rate_date"), F.date_add("rate_date", max_age_days))))
              .groupBy("date").agg(F.max("rate_date").alias("rate_date")))
    chosen = dates.join(served, "date", "left")
    return (chosen.join(rates.withColumnRenamed("date", "rate_date"), "rate_date", "left")
            .select("date", "rate_date", "rate"))


def fx_cross_rates(fx: DataFrame, via: str = "USD") -> DataFrame:
    """Rates between every two currencies quoted against ``via`` on the same day.

    The rate of X to Y is rate(via, Y) / rate(via, X): Y units per X unit.
    Several rates of X or Y on a day give one row per combination.
    """
    quotes = (fx.where((F.col("base_currency") == via) & (F.col("rate") != 0))
              .select("date", "target_currency", "rate"))
    x = quotes.select("date", F.col("target_currency").alias("base_currency"),
                      F.col("rate").alias("rate_x"))
    y = quotes.select("date", F.col("target_currency").alias("target_currency"),
                      F.col("rate").alias("rate_y"))
    return (x.join(y, "date")
            .where(F.col("base_currency") != F.col("target_currency"))
            .select("date", "base_currency", "target_currency",
                    (F.col("rate_y") / F.col("rate_x")).alias("rate")))


def conflicting_rates(fx: DataFrame) -> DataFrame:
    """Dates and pairs carrying more than one distinct rate."""
    return (fx.groupBy("date", "base_currency", "target_currency")
            .agg(F.count_distinct("rate").alias("n_rates"),
                 F.min("rate").alias("min_rate"), F.max("rate").alias("max_rate"))
            .where(F.col("n_rates") >= 2)
            .withColumn("n_rates", F.col("n_rates").cast("bigint")))


def single_rates(fx: DataFrame, base: str = "USD", positive_only: bool = False) -> DataFrame:
    """``date, target_currency, rate`` for the days a pair from ``base`` has
    exactly one distinct rate (among positive rates with ``positive_only``)."""
    quotes = fx.where(F.col("base_currency") == base)
    if positive_only:
        quotes = quotes.where(F.col("rate") > 0)
    return (quotes.groupBy("date", "target_currency")
            .agg(F.count_distinct("rate").alias("n"), F.min("rate").alias("rate"))
            .where(F.col("n") == 1)
            .select("date", "target_currency", "rate"))


def fx_volatility(fx: DataFrame, base: str = "USD") -> DataFrame:
    """Monthly sample standard deviation of daily log returns of each rate from ``base``.

    Only days with exactly one distinct positive rate are used; a return
    belongs to the month of its later day.
    """
    used = single_rates(fx, base, positive_only=True)
    by_currency = Window.partitionBy("target_currency").orderBy("date")
    returns = (used
               .withColumn("prev_rate", F.lag("rate").over(by_currency))
               .where(F.col("prev_rate").isNotNull())
               .withColumn("log_ret", F.log(F.col("rate") / F.col("prev_rate"))))
    return (returns.groupBy("target_currency", month_key("date").alias("month"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_returns"),
                 F.stddev_samp("log_ret").alias("stdev")))


def fx_triangulated_rates(fx: DataFrame) -> DataFrame:
    """A rate for every pair of currencies connected on a day through any chain of quotes.

    Direct quotes (the mean of a day's distinct positive rates) and their
    inverses form the edges of one graph per day.  Each round joins the known
    pairs with themselves (min-plus squaring), so round k knows every pair
    joined by up to ``2 ** k`` hops; the loop stops when a round adds no pair.
    Each pair keeps a path with the fewest hops, a direct quote before an
    inverted one, then the smallest path text, so reruns agree.  Every round
    is checkpointed to cut the lineage.  Columns: ``date, base_currency,
    target_currency, rate, hops, path``.
    """
    shared_dir(fx.sparkSession)
    direct = (fx.where(F.col("rate") > 0)
              .groupBy("date", "base_currency", "target_currency")
              .agg(F.avg("rate").alias("rate")))
    inverted = direct.select("date", F.col("target_currency").alias("base_currency"),
                             F.col("base_currency").alias("target_currency"),
                             (F.lit(1.0) / F.col("rate")).alias("rate"))
    edges = (direct.withColumn("direct_rank", F.lit(0))
             .unionByName(inverted.withColumn("direct_rank", F.lit(1)))
             .where(F.col("base_currency") != F.col("target_currency"))
             .withColumn("hops", F.lit(1))
             .withColumn("path", F.concat_ws(">", "base_currency", "target_currency")))
    best = _shortest(edges).checkpoint()
    known = best.count()
    while True:
        left = best.select("date", "base_currency", F.col("target_currency").alias("mid"),
                           F.col("rate").alias("r1"), F.col("hops").alias("h1"),
                           F.col("path").alias("p1"))
        right = best.select("date", F.col("base_currency").alias("mid"), "target_currency",
                            F.col("rate").alias("r2"), F.col("hops").alias("h2"),
                            F.col("path").alias("p2"))
        longer = (left.join(right, ["date", "mid"])
                  .where(F.col("base_currency") != F.col("target_currency"))
                  .select("date", "base_currency", "target_currency",
                          (F.col("r1") * F.col("r2")).alias("rate"),
                          F.lit(1).alias("direct_rank"),
                          (F.col("h1") + F.col("h2")).alias("hops"),
                          F.concat(F.col("p1"), F.expr("substring(p2, instr(p2, '>'))"))
                          .alias("path")))
        best = _shortest(best.unionByName(longer)).checkpoint()
        now = best.count()
        if now == known:
            break
        known = now
    return best.select("date", "base_currency", "target_currency", "rate",
                       F.col("hops").cast("int").alias("hops"), "path")


def _shortest(candidates: DataFrame) -> DataFrame:
    order = F.struct("hops", "direct_rank", "path")
    return (candidates.groupBy("date", "base_currency", "target_currency")
            .agg(F.min_by(F.struct("rate", "direct_rank", "hops", "path"), order).alias("b"))
            .select("date", "base_currency", "target_currency",
                    "b.rate", "b.direct_rank", "b.hops", "b.path"))
