"""Queries over the landed watchlist and bucket listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.sources.backfill import backfill_gaps as gaps, plan_backfill
from tickwise.sources.inventory import flatfile_inventory as inventory
from tickwise.sources.landed import read_table
from tickwise.sources.payloads import response_health as health


def backfill_plan(spark: SparkSession, folder: str, chunk_days: int = 91,
                  as_of: str = "2025-12-31") -> DataFrame:
    return plan_backfill(read_table(spark, folder, "watchlist"), chunk_days, as_of)


def flatfile_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return inventory(read_table(spark, folder, "bucket_listing"))


def backfill_gaps(spark: SparkSession, folder: str, chunk_days: int = 91,
                  as_of: str = "2025-12-31") -> DataFrame:
    """Chunks of the watchlist's backfill plan still missing bar responses."""
    plan = plan_backfill(read_table(spark, folder, "watchlist"), chunk_days, as_of)
    return gaps(plan, read_table(spark, folder, "bar_responses"))


def response_health(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome counts and shares of the landed responses per source and month."""
    return health(read_table(spark, folder, "bar_responses"),
                  read_table(spark, folder, "fx_responses"),
                  read_table(spark, folder, "dividend_responses"))
