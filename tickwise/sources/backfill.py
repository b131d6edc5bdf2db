"""Backfill planning: split watched date ranges into request chunks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.text import normalize_symbol
from tickwise.sources.payloads import parse_bar_responses

BAR_PATH_PREFIX = "/aggs/ticker/"


def plan_backfill(watchlist: DataFrame, chunk_days: int = 91,
                  as_of: str = "2025-12-31") -> DataFrame:
    """Request chunks of at most ``chunk_days`` days for each watched ticker.

    Symbols are trimmed and upper-cased; all entries of a symbol merge into
    one range from the earliest start to the latest end, an open end being
    ``as_of``.  Chunks start at the range start and every ``chunk_days``
    days after; each ends ``chunk_days - 1`` days later or at the range end.
    Columns: ``ticker, chunk_start, chunk_end, path``.
    """
    ranges = (watchlist
              .select(normalize_symbol("ticker").alias("ticker"), "start_date",
                      F.coalesce("end_date", F.to_date(F.lit(as_of))).alias("end_date"))
              .groupBy("ticker")
              .agg(F.min("start_date").alias("first"), F.max("end_date").alias("last"))
              .where(F.col("last") >= F.col("first")))
    chunks = ranges.select(
        "ticker", "last",
        F.explode(F.sequence("first", "last", F.expr(f"INTERVAL {int(chunk_days)} DAYS")))
        .alias("chunk_start"))
    chunks = chunks.withColumn(
        "chunk_end", F.least(F.date_add("chunk_start", chunk_days - 1), F.col("last")))
    path = F.concat(F.lit(BAR_PATH_PREFIX), F.col("ticker"), F.lit("/range/1/day/"),
                    F.date_format("chunk_start", "yyyy-MM-dd"), F.lit("/"),
                    F.date_format("chunk_end", "yyyy-MM-dd"))
    return chunks.select("ticker", "chunk_start", "chunk_end", path.alias("path"))


def backfill_gaps(plan: DataFrame, responses: DataFrame) -> DataFrame:
    """Chunks of a backfill plan with days that no ``ok`` bar response covers.

    A day is covered when a response triaged ``ok`` for the same symbol
    (trimmed and upper-cased) requested a range holding that day.  Days are
    expanded per ticker, a number bounded by the calendar, and matched by
    equi-joins.  Columns: the plan's, plus ``missing_days``.
    """
    covered = (parse_bar_responses(responses).where(F.col("outcome") == "ok")
               .select(normalize_symbol("ticker").alias("ticker"),
                       F.explode(F.sequence("range_start", "range_end")).alias("day"))
               .distinct())
    days = plan.select("ticker", "chunk_start", F.explode(
        F.sequence("chunk_start", "chunk_end")).alias("day"))
    missing = (days.join(covered, ["ticker", "day"], "left_anti")
               .groupBy("ticker", "chunk_start")
               .agg(F.count(F.lit(1)).alias("missing_days")))
    return plan.join(missing, ["ticker", "chunk_start"]).select(*plan.columns, "missing_days")
