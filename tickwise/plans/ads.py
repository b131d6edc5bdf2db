"""Advertising jobs: the ad warehouse, campaign history and ad queries.

The ad warehouse keeps five Parquet tables below one location:

* ``dim_campaign``   campaign with its sub-account, account and names
* ``dim_subaccount`` and ``dim_account``, derived from the campaign members
* ``fact_ad_hourly`` restated campaign hours with the bid, label and status
                     in force, partitioned by ``month``
* ``daily_export``   the latest delivered daily export rows, by ``month``
* ``fact_ad_daily``  one row per campaign day, daily export first, by ``month``

A load merges new exports into the months they touch: the months are rebuilt
from stored and new rows, staged, and swapped in with a dynamic partition
overwrite.  Re-delivered rows therefore change nothing, and a daily row
replaces the hourly-derived row of its day when it arrives.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.functions.dates import month_key, utc_date
from tickwise.operators import ads as ad_ops
from tickwise.operators.history import (HISTORY_COLUMNS, TRACKED, distinct_changes,
                                        scd2_history, versioned_changes)
from tickwise.sources.landed import path_exists
from tickwise.session import new_work_dir
from tickwise.sources.landed import read_table

# ---------------------------------------------------------------- queries


def _restated(spark: SparkSession, folder: str) -> DataFrame:
    return ad_ops.latest_restatement(read_table(spark, folder, "ad_hourly"))


def _days(spark: SparkSession, folder: str) -> DataFrame:
    return ad_ops.hourly_to_daily(_restated(spark, folder), read_table(spark, folder, "ad_daily"))


def ad_latest_restatement(spark: SparkSession, folder: str) -> DataFrame:
    return _restated(spark, folder)


def ad_hourly_to_daily(spark: SparkSession, folder: str) -> DataFrame:
    return _days(spark, folder)


def build_ad_star(spark: SparkSession, folder: str) -> DataFrame:
    return ad_ops.campaign_members(read_table(spark, folder, "ad_hourly"),
                                   read_table(spark, folder, "ad_daily"))


def scd2_history_query(spark: SparkSession, folder: str) -> DataFrame:
    return scd2_history(read_table(spark, folder, "campaign_changes"))


def ad_attributes_on_fact(spark: SparkSession, folder: str) -> DataFrame:
    return ad_ops.attributes_on_fact(_restated(spark, folder),
                                     scd2_history(read_table(spark, folder, "campaign_changes")))


def bid_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """What each change of a campaign's bid did to its clicks and spend."""
    return ad_ops.bid_change_impact(scd2_history(read_table(spark, folder, "campaign_changes")),
                                    _restated(spark, folder))


def campaign_daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return ad_ops.campaign_kpis(_days(spark, folder))


def account_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return ad_ops.account_rollup(_days(spark, folder))


def hourly_daily_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return ad_ops.reconcile_hourly_daily(_restated(spark, folder),
                                         read_table(spark, folder, "ad_daily"))


def campaign_spend_pacing(spark: SparkSession, folder: str) -> DataFrame:
    return ad_ops.spend_pacing(_days(spark, folder))


def top_campaigns_by_spend(spark: SparkSession, folder: str) -> DataFrame:
    return ad_ops.top_campaigns_by_spend(_days(spark, folder))


# ---------------------------------------------------------------- ad warehouse

HOURLY_EXPORT_COLUMNS = ["account_id", "subaccount_id", "campaign_id", "hour_start",
                         "impressions", "clicks", "conversions", "spend_micros",
                         "conversion_value_micros", "currency", "bid_micros", "label",
                         "loaded_at"]
HOURLY_FACT_COLUMNS = ["account_id", "subaccount_id", "campaign_id", "hour_start",
                       "impressions", "clicks", "conversions", "spend_micros",
                       "conversion_value_micros", "currency", "export_bid_micros",
                       "export_label", "loaded_at", "bid_micros", "label", "status", "month"]
_METRIC_TYPES = ("impressions BIGINT, clicks BIGINT, conversions BIGINT, spend_micros BIGINT, "
                 "conversion_value_micros BIGINT")
AD_SCHEMAS = {
    "dim_campaign": ("campaign_id BIGINT, campaign_name STRING, subaccount_id BIGINT, "
                     "subaccount_name STRING, account_id BIGINT, account_name STRING, "
                     "names_loaded_at TIMESTAMP"),
    "dim_subaccount": "subaccount_id BIGINT, account_id BIGINT, subaccount_name STRING",
    "dim_account": "account_id BIGINT, account_name STRING",
    "fact_ad_hourly": ("account_id BIGINT, subaccount_id BIGINT, campaign_id BIGINT, "
                       f"hour_start TIMESTAMP, {_METRIC_TYPES}, currency STRING, "
                       "export_bid_micros BIGINT, export_label STRING, loaded_at TIMESTAMP, "
                       "bid_micros BIGINT, label STRING, status STRING, month STRING"),
    "daily_export": ("campaign_id BIGINT, stat_date DATE, account_id BIGINT, "
                     f"subaccount_id BIGINT, {_METRIC_TYPES}, currency STRING, "
                     "loaded_at TIMESTAMP, month STRING"),
    "fact_ad_daily": ("campaign_id BIGINT, stat_date DATE, account_id BIGINT, "
                      f"subaccount_id BIGINT, {_METRIC_TYPES}, currency STRING, source STRING, "
                      "month STRING"),
}
DAILY_FACT_OUTPUT = ["campaign_id", "stat_date", "account_id", "account_name", "subaccount_id",
                     "subaccount_name", "campaign_name", "impressions", "clicks", "conversions",
                     "spend_micros", "conversion_value_micros", "currency", "source"]


class AdWarehouse:
    """The advertising star at one location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def has(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(AD_SCHEMAS[name]).parquet(self.path(name))

    def _stage(self, rows: DataFrame, partition: str | None = None) -> DataFrame:
        staging = f"{self.location}/_staging/{uuid.uuid4().hex[:12]}"
        writer = rows.write.mode("errorifexists")
        if partition:
            writer = writer.partitionBy(partition)
        writer.parquet(staging)
        return self.spark.read.schema(rows.schema).parquet(staging)

    def _replace_months(self, name: str, rows: DataFrame) -> None:
        staged = self._stage(rows, "month")
        (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("month").parquet(self.path(name)))

    def _replace(self, name: str, rows: DataFrame) -> None:
        self._stage(rows).write.mode("overwrite").parquet(self.path(name))

    def load(self, hourly: DataFrame, daily: DataFrame, changes: DataFrame) -> None:
        """Merge one delivery of hourly and daily exports and campaign changes.

        Months with new export rows are rebuilt, and so are those with hours
        that a change not seen before applies to.  New changes are stored last,
        so a load that failed finds them new again.
        """
        log_path = self.path("change_log")
        log = fresh = distinct_changes(changes)
        if self.has("change_log"):
            stored = self.spark.read.schema(log.schema).parquet(log_path)
            fresh = log.join(stored.select("change_id"), "change_id", "left_anti")
            log = stored.unionByName(fresh)
        months = (hourly.select(month_key(utc_date("hour_start")).alias("month"))
                  .unionByName(daily.select(month_key("stat_date").alias("month"))))
        if self.has("fact_ad_hourly"):
            months = months.unionByName(self._changed_months(fresh))
        # a short list, taken before the facts it comes from are replaced
        touched = F.col("month").isin([r.month for r in months.distinct().collect() if r.month])
        self._merge_members(hourly, daily)
        self._merge_hours(hourly, scd2_history(log), touched)
        self._merge_daily_exports(daily, touched)
        self._rebuild_days(touched)
        fresh.write.mode("append").parquet(log_path)

    def _changed_months(self, changes: DataFrame) -> DataFrame:
        """Months of stored hours at or after a change of their campaign."""
        since = changes.groupBy("campaign_id").agg(F.min("changed_at").alias("since"))
        return (self.table("fact_ad_hourly").select("campaign_id", "hour_start", "month")
                .join(since, "campaign_id").where("hour_start >= since").select("month"))

    def _merge_members(self, hourly: DataFrame, daily: DataFrame) -> None:
        """Campaign, sub-account and account members; the latest-loaded
        names win across loads."""
        names = ["campaign_name", "subaccount_name", "account_name"]
        new_members = (hourly.select("campaign_id", *names, "subaccount_id", "account_id",
                                     F.col("loaded_at").alias("names_loaded_at"))
                       .unionByName(daily.select(
                           "campaign_id", *[F.lit(None).cast("string").alias(n) for n in names],
                           "subaccount_id", "account_id",
                           F.lit(None).cast("timestamp").alias("names_loaded_at"))))
        if self.has("dim_campaign"):
            new_members = new_members.unionByName(self.table("dim_campaign")
                                                  .select(*new_members.columns))
        members = (new_members.groupBy("campaign_id")
                   .agg(F.max_by(F.struct(*names, "names_loaded_at"),
                                 F.struct("names_loaded_at", *names)).alias("n"),
                        F.max("subaccount_id").alias("subaccount_id"),
                        F.max("account_id").alias("account_id"))
                   .select("campaign_id", "n.campaign_name", "subaccount_id", "n.subaccount_name",
                           "account_id", "n.account_name", "n.names_loaded_at"))
        self._replace("dim_campaign", members)
        campaigns = self.table("dim_campaign")
        self._replace("dim_subaccount", campaigns.groupBy("subaccount_id").agg(
            F.max("account_id").alias("account_id"),
            F.max_by("subaccount_name", F.struct("names_loaded_at", "subaccount_name"))
            .alias("subaccount_name")))
        self._replace("dim_account", campaigns.groupBy("account_id").agg(
            F.max_by("account_name", F.struct("names_loaded_at", "account_name"))
            .alias("account_name")))

    def _merge_hours(self, hourly: DataFrame, history: DataFrame, touched: Column) -> None:
        """Restated hours of the touched months, stored and new together, with
        the bid, label and status in force at each hour."""
        incoming = hourly.select(*HOURLY_EXPORT_COLUMNS)
        if self.has("fact_ad_hourly"):
            stored = (self.table("fact_ad_hourly").where(touched)
                      .select(*[F.col(f"export_{c}").alias(c) if c in ("bid_micros", "label")
                                else F.col(c) for c in HOURLY_EXPORT_COLUMNS]))
            incoming = incoming.unionByName(stored)
        hours = (ad_ops.attach_attributes(ad_ops.latest_restatement(incoming), history)
                 .withColumnRenamed("bid_micros", "export_bid_micros")
                 .withColumnRenamed("label", "export_label")
                 .withColumnRenamed("version_bid_micros", "bid_micros")
                 .withColumnRenamed("version_label", "label")
                 .withColumn("month", month_key(utc_date("hour_start")))
                 .select(*HOURLY_FACT_COLUMNS))
        self._replace_months("fact_ad_hourly", hours)

    def _merge_daily_exports(self, daily: DataFrame, touched: Column) -> None:
        """The latest delivered daily row per campaign and day of the touched months."""
        exports = daily.select("account_id", "subaccount_id", "campaign_id", "stat_date",
                               *ad_ops.METRICS, "currency", "loaded_at")
        if self.has("daily_export"):
            exports = exports.unionByName(
                self.table("daily_export").where(touched)
                .select(*exports.columns))
        latest = ad_ops.latest_daily(exports).withColumn("month", month_key("stat_date"))
        self._replace_months("daily_export", latest)

    def _rebuild_days(self, touched: Column) -> None:
        """The daily fact of the touched months from the stored hours and exports."""
        month_hours = (self.table("fact_ad_hourly").where(touched)
                       .select(*HOURLY_EXPORT_COLUMNS))
        month_days = self.table("daily_export").where(touched)
        days = (ad_ops.hourly_to_daily(month_hours, month_days.drop("month"))
                .withColumn("month", month_key("stat_date")))
        self._replace_months("fact_ad_daily", days)

    def daily_with_names(self) -> DataFrame:
        names = self.table("dim_campaign").select("campaign_id", "campaign_name",
                                                  "subaccount_name", "account_name")
        return (self.table("fact_ad_daily").join(names, "campaign_id", "left")
                .select(*DAILY_FACT_OUTPUT))


def load_ad_warehouse(spark: SparkSession, folder: str, location: str | None = None) -> AdWarehouse:
    """Load the ad exports of ``folder`` into an ad warehouse."""
    warehouse = AdWarehouse(spark, location or new_work_dir(spark, "ad-warehouse"))
    warehouse.load(read_table(spark, folder, "ad_hourly"), read_table(spark, folder, "ad_daily"),
                   read_table(spark, folder, "campaign_changes"))
    return warehouse


def ad_warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load a fresh ad warehouse and return the daily fact with its names."""
    return load_ad_warehouse(spark, folder).daily_with_names()


# ---------------------------------------------------------------- campaign history

class CampaignHistoryStore:
    """Stored type 2 history of campaigns, kept together with all of their changes.

    Merging a batch reads the stored changes of its campaigns, numbers their
    versions anew and appends these campaigns as a whole, in one write.  A
    change dated before stored versions thus rewrites that campaign's versions.
    What the latest merge wrote of a campaign counts; nothing is deleted, so a
    stopped merge leaves the history as it was.  With several ``buckets``, a merge
    reads only those of its campaigns, at the price of a file per bucket.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int = 1):
        self.spark = spark
        self.path = f"{location.rstrip('/')}/history"
        self.buckets = buckets
        self.merges: int | None = None

    def _merges(self) -> int:
        """The number of the latest merge, looked up once."""
        if self.merges is None:
            self.merges = 0
            if path_exists(self.spark, self.path):
                last = self.spark.read.parquet(self.path).agg(F.max("merge")).first()[0]
                self.merges = last or 0
        return self.merges

    def merge(self, batch: DataFrame) -> None:
        number = self._merges() + 1
        bucket = F.pmod(F.xxhash64("campaign_id"), F.lit(self.buckets)).cast("int")
        changes = batch.select("change_id", "campaign_id", "changed_at", *TRACKED).withColumn(
            "bucket", bucket)
        log = changes
        if number > 1:
            # the schema is known, so no file is opened to find it
            stored = self.spark.read.schema(changes.schema).parquet(self.path)
            named = changes.select(F.col("bucket").alias("_bucket"), F.col("campaign_id").alias("_id"))
            log = changes.unionByName(stored.join(
                F.broadcast(named), (F.col("bucket") == F.col("_bucket"))
                & F.col("campaign_id").eqNullSafe(F.col("_id")), "left_semi"))
        (versioned_changes(log.repartition("campaign_id").distinct())
         .withColumn("merge", F.lit(number))
         .write.mode("append").partitionBy("bucket").parquet(self.path))
        self.merges = number

    def history(self) -> DataFrame:
        latest = F.max("merge").over(Window.partitionBy("campaign_id"))
        return (self.spark.read.parquet(self.path).withColumn("_latest", latest)
                .where("merge = _latest AND version IS NOT NULL").select(*HISTORY_COLUMNS))
