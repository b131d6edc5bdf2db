"""The monthly report of ad spend in USD beside the purchases credited to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.dates import month_key, utc_date
from tickwise.operators.sizing import maybe_broadcast
from tickwise.plans import ads, events, market
from tickwise.session import new_work_dir

REPORT = ("campaign_id BIGINT, month STRING, campaign_name STRING, spend_usd DOUBLE, "
          "unconverted_days BIGINT, purchases BIGINT, revenue_usd DOUBLE, return_on_spend DOUBLE")


def rates_in_force(fx: DataFrame, base: str = "USD", max_age_days: int = 7) -> DataFrame:
    """``currency, day, rate`` for each day on which a rate is the latest one.

    A rate holds from its date until the day before the next rate of its
    currency, at most ``max_age_days`` days.  Looking up the latest rate of many
    currencies is then one equality join.  Only positive rates count, of several
    on a date the greatest.
    """
    dated = (fx.where((F.col("base_currency") == base) & (F.col("rate") > 0))
             .groupBy(F.col("target_currency").alias("currency"), "date")
             .agg(F.max("rate").alias("rate")))
    ages = F.explode(F.sequence(F.lit(0), F.lit(max_age_days)))
    return (dated.withColumn("age", ages)
            .groupBy("currency", F.date_add("date", F.col("age")).alias("day"))
            .agg(F.min_by("rate", "age").alias("rate")))


def campaign_returns(days: DataFrame, fx: DataFrame, purchases: DataFrame, campaigns: DataFrame,
                     base: str = "USD") -> DataFrame:
    """One row per campaign and month with spend or credited purchases.

    Days whose spend has no rate are counted in ``unconverted_days`` and not in
    ``spend_usd``.  Both sides are summed before they meet.
    """
    rates = maybe_broadcast(rates_in_force(fx.where(F.col("target_currency") != base), base))
    matched = ((F.col("d.currency") == F.col("r.currency")) & (F.col("stat_date") == F.col("day")))
    rate = F.when(F.col("d.currency") == base, F.lit(1.0)).otherwise(F.col("rate"))
    spend = (days.alias("d").join(rates.alias("r"), matched, "left")
             .groupBy("campaign_id", month_key("stat_date").alias("month"))
             .agg(F.sum(F.col("spend_micros") / 1_000_000 / rate).alias("spend_usd"),
                  F.count_if(rate.isNull()).alias("unconverted_days"),
                  F.lit(0).cast("bigint").alias("purchases"), F.lit(0.0).alias("revenue_usd")))
    credited = (purchases.where(F.col("campaign_id").isNotNull())
                .groupBy("campaign_id", month_key(utc_date("occurred_at")).alias("month"))
                .agg(F.lit(0.0).alias("spend_usd"), F.lit(0).cast("bigint").alias("unconverted_days"),
                     F.count(F.lit(1)).alias("purchases"),
                     (F.coalesce(F.sum("amount_micros"), F.lit(0)) / 1_000_000)
                     .alias("revenue_usd")))
    totals = (spend.unionByName(credited).groupBy("campaign_id", "month")
              .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c)
                     for c in ("spend_usd", "unconverted_days", "purchases", "revenue_usd")]))
    names = maybe_broadcast(campaigns.select("campaign_id", "campaign_name"))
    return (totals.join(names, "campaign_id", "left")
            .withColumn("return_on_spend", F.when(F.col("spend_usd") > 0,
                                                  F.col("revenue_usd") / F.col("spend_usd")))
            .select("campaign_id", "month", "campaign_name", "spend_usd", "unconverted_days",
                    "purchases", "revenue_usd", "return_on_spend"))


def campaign_return_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the report partitioned by month and return it."""
    report = campaign_returns(ads.ad_hourly_to_daily(spark, folder),
                              market.cleaned_fx(spark, folder),
                              events.campaign_attribution(spark, folder),
                              events.campaigns(spark, folder))
    location = new_work_dir(spark, "campaign-returns")
    report.hint("rebalance", "month").write.partitionBy("month").parquet(location)
    return spark.read.schema(REPORT).parquet(location).select(*report.columns)
