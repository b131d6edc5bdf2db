"""Advertising metrics: restatements, daily roll-ups, KPIs and the ad star.

Every de-duplication is a ``max_by`` over an explicit ordering, which Spark
aggregates partially before shuffling, so one advertiser holding a large
share of the campaigns does not pile its rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.dates import month_key, utc_date
from tickwise.functions.numeric import safe_ratio

METRICS = ["impressions", "clicks", "conversions", "spend_micros", "conversion_value_micros"]


def latest_restatement(hourly: DataFrame) -> DataFrame:
    """One row per campaign hour: the latest delivered version.

    The latest ``loaded_at`` wins; among different rows loaded at the same
    instant the greatest by impressions, clicks, spend, conversions,
    conversion value, bid and label wins, NULL lowest.  Exact copies are one.
    """
    values = ["account_id", "subaccount_id", "impressions", "clicks", "conversions",
              "spend_micros", "conversion_value_micros", "currency", "bid_micros", "label",
              "loaded_at"]
    # rows still tied after the stated order are told apart by their remaining
    # columns, so the choice never depends on the order rows arrive in
    order = F.struct("loaded_at", "impressions", "clicks", "spend_micros", "conversions",
                     "conversion_value_micros", "bid_micros", "label", "account_id",
                     "subaccount_id", "currency")
    picked = (hourly.groupBy("campaign_id", "hour_start")
              .agg(F.max_by(F.struct(*values), order).alias("r")))
    return picked.select(F.col("r.account_id").alias("account_id"),
                         F.col("r.subaccount_id").alias("subaccount_id"),
                         "campaign_id", "hour_start",
                         *[F.col(f"r.{c}").alias(c) for c in values[2:]])


def latest_daily(daily: DataFrame) -> DataFrame:
    """One row per campaign and day of the daily export: the latest loaded,
    ties by the greatest impressions, clicks, conversions, spend, value."""
    values = ["account_id", "subaccount_id", *METRICS, "currency", "loaded_at"]
    order = F.struct("loaded_at", *METRICS, "account_id", "subaccount_id", "currency")
    return (daily.groupBy("campaign_id", "stat_date")
            .agg(F.max_by(F.struct(*values), order).alias("r"))
            .select("campaign_id", "stat_date", *[F.col(f"r.{c}").alias(c) for c in values]))


def hourly_daily_sums(restated: DataFrame) -> DataFrame:
    """Restated hours summed per campaign and UTC date; NULLs are skipped."""
    return (restated.groupBy("campaign_id", utc_date("hour_start").alias("stat_date"))
            .agg(F.max("account_id").alias("account_id"),
                 F.max("subaccount_id").alias("subaccount_id"),
                 *[F.sum(c).alias(c) for c in METRICS],
                 F.max("currency").alias("currency")))


def hourly_to_daily(restated: DataFrame, daily: DataFrame) -> DataFrame:
    """Campaign days from both feeds; the daily export wins wherever it exists."""
    hourly = hourly_daily_sums(restated)
    authoritative = latest_daily(daily)
    h = hourly.select("campaign_id", "stat_date",
                      F.struct("account_id", "subaccount_id", *METRICS, "currency").alias("h"))
    d = authoritative.select("campaign_id", "stat_date",
                             F.struct("account_id", "subaccount_id", *METRICS, "currency")
                             .alias("d"))
    both = h.join(d, ["campaign_id", "stat_date"], "full_outer")
    chosen = F.when(F.col("d").isNotNull(), F.col("d")).otherwise(F.col("h"))
    return both.select(
        "campaign_id", "stat_date",
        *[chosen[c].alias(c) for c in ["account_id", "subaccount_id", *METRICS, "currency"]],
        F.when(F.col("d").isNotNull(), F.lit("daily")).otherwise(F.lit("hourly")).alias("source"))


def reconcile_hourly_daily(restated: DataFrame, daily: DataFrame) -> DataFrame:
    """Campaign days where the two feeds differ in impressions or spend, or
    where only one feed has the day."""
    hourly = hourly_daily_sums(restated).select(
        "campaign_id", "stat_date", F.col("impressions").alias("hourly_impressions"),
        F.col("spend_micros").alias("hourly_spend_micros"), F.lit(True).alias("_h"))
    days = latest_daily(daily).select(
        "campaign_id", "stat_date", F.col("impressions").alias("daily_impressions"),
        F.col("spend_micros").alias("daily_spend_micros"), F.lit(True).alias("_d"))
    both = hourly.join(days, ["campaign_id", "stat_date"], "full_outer")
    differs = (F.col("_h").isNull() | F.col("_d").isNull()
               | ~F.col("hourly_impressions").eqNullSafe(F.col("daily_impressions"))
               | ~F.col("hourly_spend_micros").eqNullSafe(F.col("daily_spend_micros")))
    return both.where(differs).select("campaign_id", "stat_date", "hourly_impressions",
                                      "daily_impressions", "hourly_spend_micros",
                                      "daily_spend_micros")


def campaign_members(hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """The campaign dimension with its sub-account and account.

    Names come from the campaign's hourly row with the latest ``loaded_at``
    (ties: greatest names by code point) and are kept byte for byte; a
    campaign seen only in the daily export has NULL names.
    """
    names = ["campaign_name", "subaccount_name", "account_name"]
    named = (hourly.groupBy("campaign_id")
             .agg(F.max_by(F.struct(*names, "subaccount_id", "account_id"),
                           F.struct("loaded_at", *names, "subaccount_id", "account_id"))
                  .alias("r"))
             .select("campaign_id", *[F.col(f"r.{c}").alias(c) for c in names],
                     F.col("r.subaccount_id").alias("h_subaccount_id"),
                     F.col("r.account_id").alias("h_account_id")))
    daily_ids = (daily.groupBy("campaign_id")
                 .agg(F.max("subaccount_id").alias("d_subaccount_id"),
                      F.max("account_id").alias("d_account_id")))
    return (named.join(daily_ids, "campaign_id", "full_outer")
            .select("campaign_id", "campaign_name",
                    F.coalesce("h_subaccount_id", "d_subaccount_id").alias("subaccount_id"),
                    "subaccount_name",
                    F.coalesce("h_account_id", "d_account_id").alias("account_id"),
                    "account_name"))


def campaign_kpis(days: DataFrame) -> DataFrame:
    """Click-through, cost per click, conversion rate and return on ad spend;
    NULL when the denominator is zero or NULL or the numerator is NULL."""
    return days.select(
        "campaign_id", "stat_date", "currency", "impressions", "clicks", "conversions",
        "spend_micros",
        safe_ratio("clicks", "impressions").alias("ctr"),
        safe_ratio("spend_micros", "clicks").alias("cpc_micros"),
        safe_ratio("conversions", "clicks").alias("cvr"),
        safe_ratio("conversion_value_micros", "spend_micros").alias("roas"))


ROLLUP_SQL = """
SELECT month, currency,
       CASE WHEN grouping(account_id) = 1 THEN 'total'
            WHEN grouping(subaccount_id) = 1 THEN 'account'
            WHEN grouping(campaign_id) = 1 THEN 'subaccount'
            ELSE 'campaign' END AS level,
       account_id, subaccount_id, campaign_id,
       sum(impressions) AS impressions, sum(clicks) AS clicks,
       sum(conversions) AS conversions, sum(spend_micros) AS spend_micros
FROM {monthly}
GROUP BY month, currency, ROLLUP(account_id, subaccount_id, campaign_id)
"""


def account_rollup(days: DataFrame) -> DataFrame:
    """Monthly totals per currency at the campaign, sub-account, account and
    total levels, from one grouping-sets aggregation."""
    monthly = days.select(month_key("stat_date").alias("month"), "currency", "account_id",
                          "subaccount_id", "campaign_id", "impressions", "clicks",
                          "conversions", "spend_micros")
    return days.sparkSession.sql(ROLLUP_SQL, monthly=monthly)


def spend_pacing(days: DataFrame) -> DataFrame:
    """Cumulative spend by day and the share of the campaign's total so far."""
    upto = (Window.partitionBy("campaign_id").orderBy("stat_date")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    total = Window.partitionBy("campaign_id")
    return days.select(
        "campaign_id", "stat_date", "spend_micros",
        F.sum("spend_micros").over(upto).alias("cumulative_spend_micros"),
        safe_ratio(F.sum("spend_micros").over(upto), F.sum("spend_micros").over(total))
        .alias("pacing"))


def top_campaigns_by_spend(days: DataFrame, n: int = 5) -> DataFrame:
    """Each account's ``n`` biggest-spending campaigns per month and currency."""
    monthly = (days.groupBy("account_id", "currency", month_key("stat_date").alias("month"),
                            "campaign_id")
               .agg(F.sum("spend_micros").alias("spend_micros")))
    w = Window.partitionBy("account_id", "currency", "month").orderBy(
        F.col("spend_micros").desc(), "campaign_id")
    return (monthly.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("account_id", "currency", "month", F.col("rank").cast("int"),
                    "campaign_id", "spend_micros"))


def attach_attributes(restated: DataFrame, history: DataFrame) -> DataFrame:
    """Restated hours with ``version_bid_micros``, ``version_label`` and
    ``status`` of the campaign version with ``valid_from <= hour_start <
    valid_to`` (a NULL ``valid_to`` is open); NULL when none covers the hour.

    The join is an equi-join on the campaign with the interval as a residual
    condition; a campaign has few versions, so each hour meets few rows.
    """
    versions = history.select(
        F.col("campaign_id").alias("_campaign_id"), "valid_from", "valid_to",
        F.col("bid_micros").alias("version_bid_micros"),
        F.col("label").alias("version_label"), "status")
    cond = ((restated["campaign_id"] == versions["_campaign_id"])
            & (versions["valid_from"] <= restated["hour_start"])
            & (versions["valid_to"].isNull() | (restated["hour_start"] < versions["valid_to"])))
    return (restated.join(versions, cond, "left")
            .drop("_campaign_id", "valid_from", "valid_to"))


def attributes_on_fact(restated: DataFrame, history: DataFrame) -> DataFrame:
    """Bid, label and status in force at each campaign hour; the export's own
    bid and label are not used."""
    return (attach_attributes(restated, history)
            .select("campaign_id", "hour_start", "impressions", "clicks", "spend_micros",
                    F.col("version_bid_micros").alias("bid_micros"),
                    F.col("version_label").alias("label"), "status"))


def bid_change_impact(history: DataFrame, hours: DataFrame, days: int = 7) -> DataFrame:
    """Clicks and spend up to ``days`` before and after each change of a campaign's bid.

    ``history`` holds the campaigns' versions and ``hours`` one row per campaign
    hour.  Neither side reaches past the campaign's neighbouring bid changes, so
    an hour counts for two changes at most.  ``click_change`` compares clicks per
    hour; it is NULL when a side has no hours or there were no clicks before.
    """
    order = Window.partitionBy("campaign_id").orderBy("version")
    start, span = F.unix_micros("valid_from"), days * 86_400_000_000
    changes = (history.withColumn("old_bid_micros", F.lag("bid_micros").over(order))
               .where((F.col("version") > 1) & ~F.col("bid_micros").eqNullSafe(F.col("old_bid_micros")))
               .select("campaign_id", "version", F.col("valid_from").alias("changed_at"),
                       "old_bid_micros", F.col("bid_micros").alias("new_bid_micros"),
                       start.alias("_at"),
                       F.greatest(start - span, F.lag(start).over(order)).alias("_from"),
                       F.least(start + span, F.lead(start).over(order)).alias("_to")))
    measures = ["impressions", "clicks", "spend_micros"]
    rows = hours.select(F.col("campaign_id").alias("_campaign_id"),
                        F.unix_micros("hour_start").alias("_hour"), *measures)
    near = ((F.col("campaign_id") == F.col("_campaign_id"))
            & (F.col("_hour") >= F.col("_from")) & (F.col("_hour") < F.col("_to")))
    sides = {"before": F.col("_hour") < F.col("_at"), "after": F.col("_hour") >= F.col("_at")}
    sums = [column for side, within in sides.items() for column in (
        F.count_if(within).alias(f"hours_{side}"),
        *(F.coalesce(F.sum(F.when(within, F.col(m))), F.lit(0)).alias(f"{m}_{side}")
          for m in measures))]
    before, after = (F.col(f"clicks_{side}") / F.when(F.col(f"hours_{side}") > 0,
                                                     F.col(f"hours_{side}")) for side in sides)
    return (changes.join(rows, near, "left")
            .groupBy("campaign_id", "version", "changed_at", "old_bid_micros", "new_bid_micros")
            .agg(*sums).withColumn("click_change", after / F.when(before > 0, before) - 1))
