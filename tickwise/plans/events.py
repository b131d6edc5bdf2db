"""Tracking-event queries over a folder of landed tables.

Batch queries apply the ingest rules (late rows aside, first delivery per
event) to the whole ``track_events`` table; the streaming queries run the
same rules micro-batch by micro-batch and return what they stored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.dates import format_date_key
from tickwise.functions.text import normalize_symbol
from tickwise.operators import ads as ad_ops
from tickwise.operators import events as ev
from tickwise.plans.prices import load_from_folder
from tickwise.session import new_work_dir
from tickwise.sources.landed import read_table, stream_table
from tickwise.streaming.events import start_event_ingest, start_windowed_counts

ENRICHED_COLUMNS = ["event_id", "received_at", "event_type", "account_id", "campaign_id",
                    "campaign_name", "subaccount_id", "campaign_account_id"]


def raw_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "track_events")


def ingested(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    return ev.ingest(raw_events(spark, folder), columns=columns)


def campaigns(spark: SparkSession, folder: str) -> DataFrame:
    return ad_ops.campaign_members(read_table(spark, folder, "ad_hourly"),
                                   read_table(spark, folder, "ad_daily"))


# ---------------------------------------------------------------- streams

def ingest_events(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ``track_events`` into a fresh store and return the stored events."""
    location = new_work_dir(spark, "event-ingest")
    query = start_event_ingest(spark, stream_table(spark, folder, "track_events"), location,
                               f"{location}/_checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{location}/events").select(*ev.EVENT_COLUMNS)


def tracking_transform(campaign_members: Callable[[], DataFrame], secret: str = ev.DEFAULT_SECRET):
    """Enrichment with the campaign dimension, then pseudonyms, as stored.

    ``campaign_members`` is called for every batch, so a running stream sees
    campaigns that land later.
    """
    def transform(events: DataFrame) -> DataFrame:
        return ev.pseudonymise(ev.enrich(events, campaign_members()), secret,
                               extra=("campaign_name", "campaign_account_id"))
    return transform


def event_tracking_stream(spark: SparkSession, folder: str,
                          secret: str = ev.DEFAULT_SECRET) -> DataFrame:
    """The whole tracking stream: de-duplicated, late rows aside, enriched,
    pseudonymised and stored by event date."""
    location = new_work_dir(spark, "event-tracking")
    query = start_event_ingest(spark, stream_table(spark, folder, "track_events"), location,
                               f"{location}/_checkpoint",
                               transform=tracking_transform(lambda: campaigns(spark, folder), secret))
    query.awaitTermination()
    return (spark.read.parquet(f"{location}/events")
            .select(*ev.STORED_COLUMNS, "campaign_name", "campaign_account_id"))


def windowed_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the event stream, then count the stored events per five-minute
    window and type with a second stream."""
    location = new_work_dir(spark, "event-windows")
    ingest = start_event_ingest(spark, stream_table(spark, folder, "track_events"), location,
                                f"{location}/_checkpoint")
    ingest.awaitTermination()
    counting = start_windowed_counts(spark, f"{location}/events", location,
                                     f"{location}/_counts_checkpoint")
    counting.awaitTermination()
    return spark.read.parquet(f"{location}/windowed_counts")


# ---------------------------------------------------------------- batch queries

def store_events(spark: SparkSession, folder: str, secret: str = ev.DEFAULT_SECRET) -> DataFrame:
    """Write the ingested events with pseudonyms, partitioned by event date."""
    location = new_work_dir(spark, "event-store")
    (ev.pseudonymise(ingested(spark, folder), secret)
     .write.partitionBy("event_date").parquet(location))
    return spark.read.parquet(location).select(*ev.STORED_COLUMNS)


def enrich_events(spark: SparkSession, folder: str) -> DataFrame:
    events = ingested(spark, folder, ["received_at", "event_type", "account_id", "campaign_id"])
    return ev.enrich(events, campaigns(spark, folder)).select(*ENRICHED_COLUMNS)


def event_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return ev.sessions(ingested(spark, folder, ["anon_id", "occurred_at", "campaign_id"]))


def event_arrival_lateness(spark: SparkSession, folder: str) -> DataFrame:
    return ev.arrival_lateness(raw_events(spark, folder))


def approx_daily_users(spark: SparkSession, folder: str) -> DataFrame:
    return ev.approx_daily_users(ingested(spark, folder, ["account_id", "anon_id"]))


def approx_delivery_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return ev.approx_delay_quantiles(raw_events(spark, folder))


def top_lookup_tickers(spark: SparkSession, folder: str) -> DataFrame:
    return ev.top_lookup_tickers(ingested(spark, folder, ["event_type", "ticker"]))


def campaign_attribution(spark: SparkSession, folder: str) -> DataFrame:
    return ev.last_click_attribution(ingested(
        spark, folder, ["anon_id", "event_type", "campaign_id", "amount_micros"]))


def campaign_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return ev.campaign_funnel(ingested(
        spark, folder, ["anon_id", "event_type", "campaign_id", "amount_micros"]))


def signup_retention(spark: SparkSession, folder: str) -> DataFrame:
    return ev.signup_retention(ingested(spark, folder, ["anon_id", "event_type"]))


def acquisition_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which sites and ads bring new visitors, and what these do in their first 30 days."""
    return ev.acquisition(ingested(
        spark, folder, ["anon_id", "event_type", "page_url", "referrer", "amount_micros"]))


def answer_quotes(lookups: DataFrame, quotes: DataFrame) -> DataFrame:
    """Match quote lookups (ticker trimmed and upper-cased, currency upper-cased)
    with stored quotes of that ticker, date and currency; an event without a
    match gives one row with ``found`` false."""
    asked = lookups.select("event_id", normalize_symbol("ticker").alias("ticker"), "quote_date",
                           F.upper("currency").alias("currency"))
    facts = quotes.select(F.col("ticker_symbol").alias("_ticker"),
                          F.col("date_key").alias("_date_key"),
                          F.col("currency_code").alias("_currency"), "close_price", "fx_rate",
                          F.lit(True).alias("_hit"))
    cond = ((asked["ticker"] == facts["_ticker"])
            & (format_date_key(asked["quote_date"]) == facts["_date_key"])
            & (asked["currency"] == facts["_currency"]))
    return (asked.join(facts, cond, "left")
            .select("event_id", "ticker", "quote_date", "currency",
                    F.coalesce("_hit", F.lit(False)).alias("found"), "close_price", "fx_rate"))


def answer_quote_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Answer every tracked quote lookup from a warehouse loaded for EUR, GBP and USD."""
    lookups = (ingested(spark, folder, ["event_type", "ticker", "quote_date", "currency"])
               .where(F.col("event_type") == "quote_lookup"))
    warehouse = load_from_folder(spark, folder, ("EUR", "GBP", "USD"))
    return answer_quotes(lookups, warehouse.quotes())

