"""Upkeep of the stored tracking events.

The store keeps pseudonymised events by ``event_date`` and, apart from them,
the late rows that ingestion set aside, as received, by ``received_date``.
Four jobs maintain it: late rows are folded into their days, users are erased
on request, old days are replaced by their totals, and the small files that
streaming leaves are merged.  Each job may be stopped at any point and run again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.dates import utc_date
from tickwise.operators import events as ev
from tickwise.operators.sizing import DEFAULT_BROADCAST_ROWS, has_at_most, maybe_broadcast
from tickwise.plans.partitions import ReplaceablePartitions
from tickwise.sources.inventory import list_files
from tickwise.sources.landed import path_exists

_SHARED = ("account_id BIGINT, anon_id STRING, user_id BIGINT, event_type STRING, "
           "occurred_at TIMESTAMP, received_at TIMESTAMP, campaign_id BIGINT, ticker STRING, "
           "quote_date DATE, currency STRING, page_url STRING, referrer STRING, user_agent STRING")
STORED = (f"event_id STRING, event_date DATE, {_SHARED}, ip_hash STRING, email_hash STRING, "
          "amount_micros BIGINT, props STRING, merged_late BOOLEAN")
LATE = (f"event_id STRING, {_SHARED}, ip STRING, email STRING, amount_micros BIGINT, "
        "props STRING, received_date DATE")
TOTALS = ("event_date DATE, account_id BIGINT, event_type STRING, events BIGINT, visitors BIGINT, "
          "amount_micros BIGINT")
FILE_BYTES = 128 << 20


def _daily_totals(events: DataFrame) -> DataFrame:
    return (events.groupBy("event_date", "account_id", "event_type")
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("anon_id").alias("visitors"),
                 F.coalesce(F.sum("amount_micros"), F.lit(0)).alias("amount_micros")))


class EventStore:
    """Stored events and quarantined late rows below ``location``."""

    def __init__(self, spark: SparkSession, location: str, secret: str = ev.DEFAULT_SECRET):
        self.spark = spark
        self.location = location.rstrip("/")
        self.secret = secret
        self.days = ReplaceablePartitions(spark, f"{self.location}/events", "event_date", STORED)
        self.late = ReplaceablePartitions(spark, f"{self.location}/late_events", "received_date",
                                          LATE)
        self.totals = ReplaceablePartitions(spark, f"{self.location}/daily_totals", "event_date",
                                            TOTALS)

    def load(self, events: DataFrame) -> None:
        """Fill a new store: one row per on-time event, and every late row."""
        stored = ev.pseudonymise(ev.ingest(events), self.secret).withColumn(
            "merged_late", F.lit(False))
        self.add_events(stored.hint("rebalance", "event_date"))
        late = ev.late_rows(events).withColumn("received_date", utc_date("received_at"))
        late.write.mode("append").partitionBy("received_date").parquet(self.late.path)

    def add_events(self, stored: DataFrame) -> None:
        """Append rows in the store's columns to their days."""
        stored.write.mode("append").partitionBy("event_date").parquet(self.days.path)

    def events(self) -> DataFrame:
        """The stored events; ``merged_late`` is true for those that came late."""
        return self.days.read().withColumn("merged_late", F.coalesce("merged_late", F.lit(False)))

    def _recover(self) -> None:
        self.days.recover()
        self.late.recover()
        self.totals.recover()

    # ------------------------------------------------------------ late rows

    def merge_late(self) -> None:
        """Fold the quarantined rows into their days and empty the quarantine.

        Of an event not yet stored, the earliest delivery joins.  Rows are only
        appended, so days without late events keep their files; what a stopped
        run appended already is found stored by the next run.
        """
        self._recover()
        late = self.late.read().drop("received_date")
        missing = late.join(self.days.read().select("event_id"), "event_id", "left_anti")
        joining = ev.pseudonymise(ev.first_deliveries(missing), self.secret)
        self.add_events(joining.withColumn("merged_late", F.lit(True))
                        .hint("rebalance", "event_date"))
        self.late.read().limit(0).write.mode("overwrite").parquet(self.late.path)

    # ------------------------------------------------------------ erasure

    def erase_users(self, users: DataFrame, sightings: DataFrame, request: str) -> None:
        """Erase the events of ``users`` (``user_id``) and of all cookies they used.

        ``sightings`` links cookies to users: rows with ``anon_id`` and
        ``user_id``, such as all received events.  Only days that hold erased
        events are rewritten, in the quarantine too.  ``erasures`` logs the
        number of erased events per day under the name of the request.
        """
        self._recover()
        users = maybe_broadcast(users.select("user_id").where("user_id IS NOT NULL").distinct())
        cookies = (sightings.join(users, "user_id", "left_semi")
                   .select("anon_id").where("anon_id IS NOT NULL").distinct())
        few = has_at_most(cookies, DEFAULT_BROADCAST_ROWS)
        cookies = F.broadcast(cookies) if few else cookies
        # counted and logged first: a stopped run is repeated from the start
        for table, source in ((self.late, "quarantined"), (self.days, "stored")):
            rows = table.read()
            kept = (rows.join(users, "user_id", "left_anti")
                    .join(cookies, "anon_id", "left_anti").select(*rows.columns))
            erased = (rows.groupBy(table.column).agg(F.count(F.lit(1)).alias("before"))
                      .join(kept.groupBy(table.column).agg(F.count(F.lit(1)).alias("after")),
                            table.column, "left")
                      .select(F.col(table.column).alias("event_date"),
                              (F.col("before") - F.coalesce("after", F.lit(0))).alias("events"))
                      .where("events > 0"))
            counts = erased.collect()  # at most one row per calendar day
            if not counts:
                continue
            (self.spark.createDataFrame(counts, erased.schema).coalesce(1).write.mode("overwrite")
             .parquet(f"{self.location}/erasures/request={request}/source={source}"))
            days = [row.event_date for row in counts]
            rest = kept.where(F.col(table.column).isin(days))
            # without a shuffle in the joins, the rows still lie together by day
            table.replace(rest if few else rest.hint("rebalance", table.column), days)

    # ------------------------------------------------------------ retention

    def expire(self, first_kept: dt.date) -> None:
        """Replace all events of days before ``first_kept`` by daily totals.

        A day's totals are written once, before its events go, and never change
        again: a repeated run finds them, and an event that joins an expired day
        later is deleted uncounted.  Late rows received before ``first_kept``
        leave the quarantine.  Files of other days stay as they are.
        """
        self._recover()
        expired = self._days_before(self.days, first_kept)
        counted = self._days_before(self.totals, first_kept)
        uncounted = sorted(set(expired) - set(counted))
        self.totals.replace(_daily_totals(self.days.read().where(F.col("event_date").isin(uncounted)))
                            .repartition("event_date"), uncounted)
        for table, days in ((self.days, expired),
                            (self.late, self._days_before(self.late, first_kept))):
            table.replace(table.read().limit(0), days)

    def _days_before(self, table: ReplaceablePartitions, first_kept: dt.date) -> list[dt.date]:
        """The days before ``first_kept`` that have rows: at most one value per calendar day."""
        if not path_exists(self.spark, table.path):
            return []
        days = table.read().select(table.column).where(F.col(table.column) < F.lit(first_kept))
        return [row[0] for row in days.distinct().collect()]

    def daily_totals(self) -> DataFrame:
        """Events, visitors and amounts per day, account and event type, of expired days too."""
        stored = self.days.read()
        if not path_exists(self.spark, self.totals.path):
            return _daily_totals(stored).withColumn("expired", F.lit(False))
        kept = self.totals.read().select(*self.totals.schema.names)
        days = F.broadcast(kept.select("event_date").distinct())  # a row per calendar day
        return (kept.withColumn("expired", F.lit(True)).unionByName(
            _daily_totals(stored.join(days, "event_date", "left_anti"))
            .withColumn("expired", F.lit(False))))

    # ------------------------------------------------------------ files

    def files(self) -> DataFrame:
        """Per ``event_date``, the number of data files and their bytes."""
        day = F.regexp_extract("object_key", r"event_date=(\d{4,}-\d\d-\d\d)/", 1).cast("date")
        return (list_files(self.spark, self.days.path).groupBy(day.alias("event_date"))
                .agg(F.count(F.lit(1)).alias("files"), F.sum("size_bytes").alias("bytes")))

    def _crowded(self, file_bytes: int) -> Column:
        """Several files where one would do, or files of under a quarter of the wanted size."""
        return (F.col("files") > 1) & ((F.col("bytes") <= file_bytes)
                                       | (F.col("bytes") / F.col("files") < file_bytes / 4))

    def compact(self, file_bytes: int = FILE_BYTES) -> list:
        """Merge the files of days that hold more than needed; returns those days.

        A day ends with one file per ``file_bytes``, its rows spread by event id.
        """
        self._recover()
        merged = []
        while True:
            crowded = self.files().where(self._crowded(file_bytes)).select(
                "event_date", F.ceil(F.col("bytes") / file_bytes).alias("_wanted"))
            days = [row.event_date for row in crowded.select("event_date").collect()]
            if not days:
                return sorted(set(merged))
            share = F.pmod(F.xxhash64("event_id"), F.col("_wanted"))
            rows = (self.days.read().where(F.col("event_date").isin(days))
                    .join(F.broadcast(crowded), "event_date")
                    .repartition("event_date", share))
            self.days.replace(rows.drop("_wanted"), days)
            merged += days
