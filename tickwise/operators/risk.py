"""Risk figures of tickers: how they move with each other and with the market."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.sizing import maybe_broadcast
from tickwise.session import shared_dir

PEERS = "ticker STRING, peer STRING, correlation DOUBLE, common_dates BIGINT"
BLOCK_TICKERS = 256
_NEAR = 1e-9  # rounding errors of the matrix products lie far below this


def yearly_risk(bars: DataFrame, returns: DataFrame) -> DataFrame:
    """Volatility, beta and deepest fall per ticker and calendar year.

    The market's return is the mean return of a day.  Beta is NULL when the
    market did not vary on the ticker's dates.  Falls are measured from the
    highest positive close since the start of the year.  Years with fewer than
    two returns give no row.  After the market's mean, bars and returns are
    both spread by ticker, and all later steps keep that spread.
    """
    market = maybe_broadcast(returns.where("ret IS NOT NULL").groupBy("date")
                             .agg(F.avg("ret").alias("market")))
    so_far = (Window.partitionBy("ticker", "year").orderBy("date")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    before = Window.partitionBy("ticker").orderBy("date")
    previous, close = F.lag("c").over(before), F.col("c")
    rows = (bars.select("ticker", "date", "c", F.year("date").alias("year"))
            .withColumn("ret", F.when((previous > 0) & (close > 0), close / previous - 1))
            .join(market, "date", "left")
            .withColumn("market", F.when(F.col("ret").isNotNull(), F.col("market")))
            .withColumn("peak", F.max(F.when(close > 0, close)).over(so_far))
            .withColumn("fall", F.when(close > 0, 1 - close / F.col("peak"))))
    beta = F.when(F.col("low") < F.col("high"), F.col("shared") / F.col("spread"))
    return (rows.groupBy("ticker", "year")
            .agg(F.count("ret").alias("n_returns"),
                 (F.stddev_samp("ret") * math.sqrt(252)).alias("volatility"),
                 F.covar_samp("ret", "market").alias("shared"),
                 F.var_samp("market").alias("spread"),
                 F.min("market").alias("low"), F.max("market").alias("high"),
                 F.max("fall").alias("max_drawdown"))
            .where("n_returns >= 2")
            .select("ticker", "year", "n_returns", "volatility", beta.alias("beta"),
                    "max_drawdown"))


def closest_peers(returns: DataFrame, n: int = 5, min_dates: int = 60,
                  block_tickers: int = BLOCK_TICKERS) -> DataFrame:
    """The ``n`` other tickers whose daily returns correlate most with each ticker's.

    Tickers are dealt into blocks of about ``block_tickers``.  One task takes a
    pair of blocks and finds all their correlations with matrix products, so no
    join ever lists the dates of a pair.  Each task keeps the best ``n`` peers of
    its tickers, and the best of those stay.  Pairs count with at least
    ``min_dates`` common dates on which neither return is constant.
    """
    series = (returns.where("ticker IS NOT NULL AND ret IS NOT NULL")
              .groupBy("ticker").agg(F.sort_array(F.collect_list(F.struct(
                  F.unix_date("date").alias("day"), "ret"))).alias("s"))
              .where(F.size("s") >= min_dates)
              .select("ticker", F.col("s.day").alias("days"), F.col("s.ret").alias("rets")))
    shared_dir(returns.sparkSession)
    series = series.checkpoint()  # one row per ticker, counted and then dealt
    blocks = max(1, math.ceil(series.count() / block_tickers))
    block = F.pmod(F.xxhash64("ticker"), F.lit(blocks)).cast("int")
    paired = (series.withColumn("block", block)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
              .withColumn("first", F.least("block", "other"))
              .withColumn("second", F.greatest("block", "other")).drop("other"))
    found = paired.groupBy("first", "second").applyInPandas(_block_peers(n, min_dates), PEERS)
    best = Window.partitionBy("ticker").orderBy(F.col("correlation").desc(), "peer")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
            .select("ticker", "rank", "peer", "correlation", "common_dates"))


def _block_peers(n: int, min_dates: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        first, second = rows["first"].iat[0], rows["second"].iat[0]
        names = rows["ticker"].to_numpy()
        dates = np.unique(np.concatenate(rows["days"].to_list()))
        values = np.full((len(rows), len(dates)), np.nan)
        for i, (days, rets) in enumerate(zip(rows["days"], rows["rets"])):
            values[i, np.searchsorted(dates, days)] = rets
        in_first = (rows["block"] == first).to_numpy()
        in_second = (rows["block"] == second).to_numpy()
        sides = [(in_first, in_second)] if first == second else [(in_first, in_second),
                                                                (in_second, in_first)]
        out = []
        for own, others in sides:
            own, others = np.flatnonzero(own), np.flatnonzero(others)
            if len(own) and len(others):
                estimate = _correlations(values[own], values[others], min_dates)
                estimate[own[:, None] == others[None, :]] = -np.inf
                for i, row in zip(own, estimate):
                    out += [(names[i], names[j], r, common) for r, j, common in
                            _best(values, names, i, others, row, n, min_dates)]
        return pd.DataFrame(out, columns=["ticker", "peer", "correlation", "common_dates"])
    return run


def _correlations(a: np.ndarray, b: np.ndarray, min_dates: int) -> np.ndarray:
    """Correlations of all rows of ``a`` with all of ``b``: -inf with too few common
    dates, +inf where rounding leaves the value open."""
    has_a, has_b = np.isfinite(a), np.isfinite(b)
    a, b = _centred(a, has_a), _centred(b, has_b)
    has_a, has_b = has_a.astype(float), has_b.astype(float)
    count = has_a @ has_b.T
    sum_a, sum_b = a @ has_b.T, has_a @ b.T
    square_a, square_b = (a * a) @ has_b.T, has_a @ (b * b).T
    n = np.maximum(count, 1)
    var_a, var_b = square_a - sum_a ** 2 / n, square_b - sum_b ** 2 / n
    open_ = (var_a <= 1e-6 * square_a) | (var_b <= 1e-6 * square_b)
    with np.errstate(divide="ignore", invalid="ignore"):
        r = (a @ b.T - sum_a * sum_b / n) / np.sqrt(var_a * var_b)
    return np.where(count < min_dates, -np.inf, np.where(open_ | ~np.isfinite(r), np.inf, r))


def _centred(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    filled = np.where(known, values, 0.0)
    mean = filled.sum(axis=1) / np.maximum(known.sum(axis=1), 1)
    return np.where(known, filled - mean[:, None], 0.0)


def _best(values: np.ndarray, names: np.ndarray, i: int, others: np.ndarray, estimate: np.ndarray,
          n: int, min_dates: int) -> list[tuple[float, int, int]]:
    """The best ``n`` of ``others`` for row ``i`` by exact correlation, ties by name."""
    settled = estimate[np.isfinite(estimate)]
    floor = np.partition(settled, len(settled) - n)[len(settled) - n] if len(settled) > n else -2
    exact = []
    for j in others[estimate >= floor - _NEAR]:
        both = np.isfinite(values[i]) & np.isfinite(values[j])
        x, y = values[i, both], values[j, both]
        if len(x) < min_dates or x.min() == x.max() or y.min() == y.max():
            continue
        x, y = x - x.mean(), y - y.mean()
        exact.append((float((x * y).sum() / math.sqrt((x * x).sum() * (y * y).sum())), j, len(x)))
    return sorted(exact, key=lambda found: (-found[0], names[found[1]]))[:n]
