"""Tracking-event operators.

Events are keyed by ``event_id``, which repeats on re-delivery.  A row is
late when it reached the server more than the allowed lateness after its
client time; late rows are set aside, and of the rest each event keeps its
earliest delivery.  Copies of an event carry the same ``occurred_at``, so
they share the UTC ``event_date`` the stored table is partitioned by.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.dates import utc_date
from tickwise.functions.text import normalize_symbol, pseudonym, trim_space
from tickwise.operators.sizing import maybe_broadcast

EVENT_COLUMNS = ["event_id", "account_id", "anon_id", "user_id", "event_type", "occurred_at",
                 "received_at", "campaign_id", "ticker", "quote_date", "currency", "page_url",
                 "referrer", "user_agent", "ip", "email", "amount_micros", "props"]
STORED_COLUMNS = ["event_id", "event_date", "account_id", "anon_id", "user_id", "event_type",
                  "occurred_at", "received_at", "campaign_id", "ticker", "quote_date", "currency",
                  "page_url", "referrer", "user_agent", "ip_hash", "email_hash", "amount_micros",
                  "props"]
DEFAULT_LATENESS_SECONDS = 6 * 3600
DEFAULT_SECRET = "pepper-for-tests"


def delay_seconds(events: DataFrame | None = None) -> Column:
    """Server time minus client time in seconds (negative when the client runs ahead)."""
    return (F.unix_micros("received_at") - F.unix_micros("occurred_at")) / F.lit(1_000_000.0)


def is_late(lateness_seconds: int = DEFAULT_LATENESS_SECONDS) -> Column:
    micros = F.unix_micros("received_at") - F.unix_micros("occurred_at")
    return micros > F.lit(lateness_seconds * 1_000_000)


def late_rows(events: DataFrame, lateness_seconds: int = DEFAULT_LATENESS_SECONDS) -> DataFrame:
    return events.where(is_late(lateness_seconds))


def on_time_rows(events: DataFrame, lateness_seconds: int = DEFAULT_LATENESS_SECONDS) -> DataFrame:
    return events.where(~is_late(lateness_seconds))


def first_deliveries(events: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per event: its earliest delivery, with ``columns`` (all by default).

    Deliveries received at the same instant should be identical; when they
    are not, the greatest row (column by column, NULL lowest) is kept, so the
    choice depends neither on arrival order nor on ``columns``.  Aggregated
    partially before the shuffle, so a hot event id is combined map-side.
    """
    compared = [c for c in events.columns if c != "event_id"]
    kept = [c for c in compared if columns is None or c in columns]
    earliest_first = F.struct((-F.unix_micros("received_at")).alias("t"), F.struct(*compared))
    return (events.groupBy("event_id")
            .agg(F.max_by(F.struct(*kept), earliest_first).alias("e"))
            .select("event_id", *[F.col(f"e.{c}").alias(c) for c in kept]))


def ingest(events: DataFrame, lateness_seconds: int = DEFAULT_LATENESS_SECONDS,
           columns: list[str] | None = None) -> DataFrame:
    """On-time rows, one per event: the batch form of the ingest stream.

    With ``columns``, the result has only those columns, the event id and both
    clocks, of the same rows as without.
    """
    if columns is not None:
        columns = [*columns, "occurred_at", "received_at"]
    rows = first_deliveries(on_time_rows(events, lateness_seconds), columns)
    return rows.select(*[c for c in events.columns if c in rows.columns])


def pseudonymise(events: DataFrame, secret: str = DEFAULT_SECRET,
                 extra: tuple[str, ...] = ()) -> DataFrame:
    """Events as stored: ``event_date`` added, ip and e-mail replaced by keyed
    SHA-256 pseudonyms (e-mail trimmed and lower-cased first).  Columns named
    in ``extra`` are kept after the stored ones."""
    return events.select(
        "event_id", utc_date("occurred_at").alias("event_date"), "account_id", "anon_id",
        "user_id", "event_type", "occurred_at", "received_at", "campaign_id", "ticker",
        "quote_date", "currency", "page_url", "referrer", "user_agent",
        pseudonym(secret, F.col("ip")).alias("ip_hash"),
        pseudonym(secret, F.lower(trim_space("email"))).alias("email_hash"),
        "amount_micros", "props", *extra)


def enrich(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Events with the campaign name, sub-account and advertiser account of
    their campaign; NULL when the event names no known campaign.

    The campaign dimension is broadcast when it is proven small; otherwise
    this is a shuffle join, with adaptive execution splitting skewed keys.
    """
    members = campaigns.select(
        F.col("campaign_id").alias("_campaign_id"), "campaign_name",
        F.col("subaccount_id").alias("_subaccount_id"),
        F.col("account_id").alias("campaign_account_id"))
    members = maybe_broadcast(members)
    joined = events.join(members, events["campaign_id"] == members["_campaign_id"], "left")
    return joined.drop("_campaign_id").withColumnRenamed("_subaccount_id", "subaccount_id")


def arrival_lateness(events: DataFrame) -> DataFrame:
    """Per UTC arrival date: rows, late (over 1 hour), very late (over 1 day)
    and clock-ahead rows."""
    micros = F.unix_micros("received_at") - F.unix_micros("occurred_at")
    return (events.groupBy(utc_date("received_at").alias("received_date"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(micros > F.lit(3600 * 1_000_000)).alias("late_rows"),
                 F.count_if(micros > F.lit(86400 * 1_000_000)).alias("very_late_rows"),
                 F.count_if(micros < 0).alias("clock_ahead_rows")))


def approx_daily_users(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct visitors per UTC date and account, estimated with HyperLogLog++
    (relative standard deviation ``rsd``)."""
    return (events.groupBy(utc_date("occurred_at").alias("event_date"), "account_id")
            .agg(F.approx_count_distinct("anon_id", rsd).cast("double").alias("users")))


def approx_delay_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of delivery delay per event type,
    from mergeable quantile sketches (rank error about 1 / ``accuracy``)."""
    q = F.percentile_approx(delay_seconds(), [0.5, 0.9, 0.99], accuracy)
    return (events.groupBy("event_type").agg(q.alias("q"))
            .select("event_type", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def top_lookup_tickers(events: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most looked-up tickers, spellings normalised, ties by ticker."""
    counts = (events.where((F.col("event_type") == "quote_lookup") & F.col("ticker").isNotNull())
              .groupBy(normalize_symbol("ticker").alias("ticker"))
              .agg(F.count(F.lit(1)).alias("lookups")))
    top = counts.orderBy(F.col("lookups").desc(), "ticker").limit(n)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("lookups").desc(), "ticker")).cast("int"))
    return ranked.select("rank", "ticker", "lookups")


def campaign_funnel(events: DataFrame) -> DataFrame:
    """Impressions, clicks, signups, purchases, distinct clickers and revenue per campaign."""
    kind = F.col("event_type")
    return (events.where(F.col("campaign_id").isNotNull())
            .groupBy("campaign_id")
            .agg(F.count_if(kind == "ad_impression").alias("impressions"),
                 F.count_if(kind == "ad_click").alias("clicks"),
                 F.count_if(kind == "signup").alias("signups"),
                 F.count_if(kind == "purchase").alias("purchases"),
                 F.count_distinct(F.when(kind == "ad_click", F.col("anon_id"))).alias("clickers"),
                 F.coalesce(F.sum(F.when(kind == "purchase", F.col("amount_micros"))),
                            F.lit(0)).cast("bigint").alias("revenue_micros")))


def sessions(events: DataFrame, gap_minutes: int = 30, slice_minutes: int = 60) -> DataFrame:
    """Visitor sessions split where the gap between events exceeds ``gap_minutes``.

    A gap of exactly ``gap_minutes`` continues the session.  Visitors are
    split into time slices of ``slice_minutes`` first: gaps inside a slice
    are found locally, the gap before a slice's first event comes from the
    last event of the visitor's previous non-empty slice (a small per-slice
    table), and session numbers are running counts of session starts.  So
    even a visitor with a large share of all events is sorted slice by
    slice, not in one task.
    """
    gap = gap_minutes * 60 * 1_000_000
    slice_micros = slice_minutes * 60 * 1_000_000
    rows = (events.select("anon_id", "event_id", "occurred_at", "campaign_id")
            .withColumn("_t", F.unix_micros("occurred_at"))
            .withColumn("_slice", F.floor(F.col("_t") / F.lit(slice_micros))))
    edges = rows.groupBy("anon_id", "_slice").agg(F.min("_t").alias("_first"),
                                                  F.max("_t").alias("_last"))
    by_slice = Window.partitionBy("anon_id").orderBy("_slice")
    edges = edges.withColumn("_prev_last", F.lag("_last").over(by_slice))
    local = Window.partitionBy("anon_id", "_slice").orderBy("_t", "event_id")
    flagged = (rows.join(edges.select("anon_id", "_slice", "_prev_last"), ["anon_id", "_slice"])
               .withColumn("_prev", F.coalesce(F.lag("_t").over(local), F.col("_prev_last")))
               .withColumn("_start", (F.col("_prev").isNull()
                                      | (F.col("_t") - F.col("_prev") > F.lit(gap))).cast("int")))
    starts = flagged.groupBy("anon_id", "_slice").agg(F.sum("_start").alias("_n"))
    starts = starts.withColumn("_before", F.coalesce(F.sum("_n").over(
        by_slice.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    numbered = (flagged.join(starts.select("anon_id", "_slice", "_before"), ["anon_id", "_slice"])
                .withColumn("_session", F.col("_before") + F.sum("_start").over(
                    local.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    first_campaign = F.min_by("campaign_id", F.when(
        F.col("campaign_id").isNotNull(), F.struct("occurred_at", "event_id")))
    return (numbered.groupBy("anon_id", "_session")
            .agg(F.min("occurred_at").alias("session_start"),
                 F.max("occurred_at").alias("session_end"),
                 F.count(F.lit(1)).alias("events"),
                 first_campaign.alias("first_campaign_id"))
            .select("anon_id", "session_start", "session_end", "events", "first_campaign_id"))


def last_click_attribution(events: DataFrame, days: int = 7,
                           slice_minutes: int = 24 * 60) -> DataFrame:
    """Credit each purchase to the visitor's latest ad click in the ``days``
    before it (inclusive); ties go to the greater click ``event_id``.

    Time is cut into slices of ``slice_minutes``.  Within a slice, clicks and
    purchases of a visitor are merged in time order and each purchase takes
    the last click before it.  A purchase with no click earlier in its slice
    takes the latest click of the visitor's earlier slices, carried forward
    over a small per-slice table, when it is at most ``days`` old.  No pair
    of events is ever enumerated, and a visitor is processed slice by slice.
    """
    span = days * 86_400_000_000
    slice_micros = slice_minutes * 60 * 1_000_000
    base = events.select("event_id", "anon_id", "occurred_at", "event_type", "campaign_id",
                         "amount_micros")
    clicks = (base.where((F.col("event_type") == "ad_click") & F.col("campaign_id").isNotNull())
              .select("anon_id", "occurred_at",
                      F.struct(F.unix_micros("occurred_at").alias("t"), F.col("event_id"),
                               F.col("campaign_id")).alias("click"),
                      F.lit(0).alias("_kind"), F.lit(None).cast("string").alias("event_id"),
                      F.lit(None).cast("bigint").alias("amount_micros")))
    purchases = (base.where(F.col("event_type") == "purchase")
                 .select("anon_id", "occurred_at",
                         F.lit(None).cast("struct<t:bigint,event_id:string,campaign_id:bigint>")
                         .alias("click"),
                         F.lit(1).alias("_kind"), "event_id", "amount_micros"))
    merged = (clicks.unionByName(purchases)
              .withColumn("_slice", F.floor(F.unix_micros("occurred_at") / F.lit(slice_micros))))
    order = (Window.partitionBy("anon_id", "_slice")
             .orderBy("occurred_at", "_kind", F.col("click.event_id"))
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = (merged.withColumn("_in_slice", F.last("click", ignorenulls=True).over(order))
             .where(F.col("_kind") == 1))
    per_slice = (clicks
                 .withColumn("_slice", F.floor(F.unix_micros("occurred_at") / F.lit(slice_micros)))
                 .groupBy("anon_id", "_slice")
                 .agg(F.max_by("click", F.struct("click.t", "click.event_id")).alias("_last")))
    purchase_slices = local.select("anon_id", "_slice").distinct()
    earlier_slices = (Window.partitionBy("anon_id").orderBy("_slice")
                      .rowsBetween(Window.unboundedPreceding, -1))
    carried = (per_slice.select("anon_id", "_slice", "_last")
               .unionByName(purchase_slices.join(per_slice, ["anon_id", "_slice"], "left_anti")
                            .withColumn("_last", F.lit(None).cast(per_slice.schema["_last"]
                                                                  .dataType)))
               .withColumn("_prev", F.last("_last", ignorenulls=True).over(earlier_slices))
               .select("anon_id", "_slice", "_prev"))
    credited = local.join(carried, ["anon_id", "_slice"], "left")
    t = F.unix_micros("occurred_at")
    earlier = F.when(F.col("_prev").isNotNull() & (F.col("_prev.t") >= t - F.lit(span)),
                     F.col("_prev"))
    winner = F.coalesce(F.col("_in_slice"), earlier)
    return credited.select("event_id", "anon_id", "occurred_at", "amount_micros",
                           winner["campaign_id"].alias("campaign_id"),
                           winner["event_id"].alias("click_event_id"))


def windowed_counts(events: DataFrame, minutes: int = 5) -> DataFrame:
    """Events per ``minutes`` window of event time (aligned to the epoch) and type."""
    return (events.groupBy(F.window("occurred_at", f"{minutes} minutes").alias("w"), "event_type")
            .agg(F.count(F.lit(1)).alias("events"))
            .select(F.col("w.start").alias("window_start"), "event_type", "events"))


def signup_retention(events: DataFrame) -> DataFrame:
    """How many visitors of each week's first sign-ups are active in later weeks.

    A visitor belongs to the week (Monday to Sunday, UTC) of their first sign-up;
    later sign-ups don't count.  Events are reduced to one row per visitor and
    week before the shuffle, so a busy visitor is no heavier than others.
    """
    week = F.to_date(F.date_trunc("week", utc_date("occurred_at").cast("timestamp_ntz")))
    weeks = (events.where(F.col("anon_id").isNotNull())
             .groupBy("anon_id", week.alias("week"))
             .agg(F.max(F.col("event_type").eqNullSafe("signup")).alias("signed_up")))
    cohort = F.min(F.when(F.col("signed_up"), F.col("week"))).over(Window.partitionBy("anon_id"))
    active = (weeks.withColumn("cohort_week", cohort)
              .where(F.col("week") >= F.col("cohort_week"))
              .groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int")
                       .alias("week_number"))
              .agg(F.count(F.lit(1)).alias("active")))
    # everyone is active in the week of the sign-up, so week 0 holds the cohort's size
    size = F.max(F.when(F.col("week_number") == 0, F.col("active"))).over(
        Window.partitionBy("cohort_week"))
    return (active.withColumn("cohort_size", size)
            .select("cohort_week", "week_number", "cohort_size", "active",
                    (F.col("active") / F.col("cohort_size")).alias("retention")))


def visit_source() -> Column:
    """Where a page view came from, lower-cased: ``utm_source`` of ``page_url``, else the
    referrer's host, else ``direct``.  Empty values count as absent."""
    query = F.regexp_extract("page_url", r"^[^?#]*\?([^#]*)", 1)
    campaign = F.regexp_extract(query, "(?:^|&)utm_source=([^&]*)", 1)
    host = F.regexp_extract("referrer", r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?"
                                        r"(\[[^\]]*\]|[^:/?#]*)", 1)
    given = [F.when(value != "", value) for value in (campaign, host)]
    return F.lower(F.coalesce(*given, F.lit("direct")))


def acquisition(events: DataFrame, days: int = 30) -> DataFrame:
    """New visitors per UTC week and source, and those who sign up or buy within ``days``.

    A visitor arrives with the first event (ties by smaller id), which gives the
    week and the source, so each counts in one row.  Arrivals and actions are
    both aggregated before they shuffle or meet, except that each sign-up and
    purchase is compared with its visitor's arrival.
    """
    arrivals = (events.groupBy("anon_id").agg(F.min_by(
        F.struct("occurred_at", "page_url", "referrer"), F.struct("occurred_at", "event_id")).alias("first"))
        .select("anon_id", "first.*")
        .select("anon_id", F.col("occurred_at").alias("arrived"), visit_source().alias("source")))
    actions = (events.where(F.col("event_type").isin("signup", "purchase"))
               .select(F.col("anon_id").alias("_anon_id"), "event_type", "occurred_at", "amount_micros"))
    in_time = (F.col("anon_id").eqNullSafe(F.col("_anon_id"))
               & (F.unix_micros("occurred_at") - F.unix_micros("arrived") <= days * 86_400_000_000))
    bought = F.col("event_type") == "purchase"
    visitors = (arrivals.join(actions, in_time, "left").groupBy("anon_id", "arrived", "source")
                .agg(F.max(F.when(F.col("event_type") == "signup", 1)).alias("signup"),
                     F.max(F.when(bought, 1)).alias("buyer"),
                     F.sum(F.when(bought, F.col("amount_micros"))).alias("revenue")))
    total = lambda column: F.coalesce(F.sum(column), F.lit(0))
    return (visitors.groupBy(F.trunc(utc_date("arrived"), "week").alias("week"), "source")
            .agg(F.count(F.lit(1)).alias("new_visitors"), total("signup").alias("signups"),
                 total("buyer").alias("buyers"), total("revenue").alias("revenue_micros")))
