"""Corrections of stored price facts by later deliveries.

A service can send a bar again with other values, and a day's exchange rate can
be revised.  Each delivery of responses is merged into the price warehouse, so
that every fact shows the latest delivered bar at the latest delivered rate.

Beside the star tables the job keeps what each delivery brought
(``delivered_bars``, ``delivered_rates``), its failed responses
(``rejected_deliveries``) and the facts that it corrected, with old and new
values (``corrections``).  All four are written per delivery number, so sending
a delivery again writes the same files again and changes no fact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import cleaning, star
from tickwise.operators.keys import number_by_buckets
from tickwise.operators.sizing import maybe_broadcast
from tickwise.plans.partitions import ReplaceablePartitions
from tickwise.plans.prices import converted_rows
from tickwise.plans.warehouse import FACT_GRAIN, PriceWarehouse
from tickwise.session import new_work_dir, shared_dir
from tickwise.sources import payloads
from tickwise.sources.landed import read_table

BARS = ("ticker STRING, date DATE, o DOUBLE, h DOUBLE, l DOUBLE, c DOUBLE, v DOUBLE, vw DOUBLE, "
        "fetched_at TIMESTAMP, response_id BIGINT, year INT")
RATES = ("date DATE, base_currency STRING, target_currency STRING, rate DOUBLE, "
         "fetched_at TIMESTAMP, response_id BIGINT")
FACT_COLUMNS = ["fact_key", *FACT_GRAIN, *star.FACT_MEASURES, "year"]


def latest_delivered(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``, the row fetched last, ties by larger ``response_id``, then the greatest."""
    values = [c for c in rows.columns if c not in (*keys, "fetched_at", "response_id")]
    newest = F.max(F.struct("fetched_at", "response_id", *values)).alias("newest")
    return rows.groupBy(*keys).agg(newest).select(*keys, "newest.*")


class PriceCorrections:
    """Merges deliveries into ``warehouse`` for the currency ``target``."""

    def __init__(self, warehouse: PriceWarehouse, target: str = "EUR", base: str = "USD"):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.target = target
        self.base = base
        self.facts = ReplaceablePartitions(
            self.spark, warehouse.path("fact_stock_prices"), "year", star.FACT_SCHEMA,
            tuple(FACT_GRAIN))

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.warehouse.path(name))

    def merge(self, bar_responses: DataFrame, fx_responses: DataFrame, delivery: int) -> list[int]:
        """Merge one delivery and return the years whose stored facts it corrected."""
        self.warehouse.create()
        self.facts.recover()
        self._store(bar_responses, fx_responses, delivery)
        days = self._days_of(delivery).persist()  # a row per calendar day
        try:
            years = [r.year for r in days.select("year").distinct().collect()]
            changes = self._changes(days, F.col("year").isin(years))
        finally:
            days.unpersist()
        corrected = changes.where(F.col("fact_key").isNotNull())
        corrected_years = sorted(r.year for r in corrected.select("year").distinct().collect())
        if corrected_years:
            corrected.write.mode("overwrite").parquet(
                self.warehouse.path(f"corrections/delivery={delivery}"))
        self._write(changes, corrected_years)
        return corrected_years

    def corrections(self) -> DataFrame:
        """Each corrected fact with its delivery, old values (``old_...``) and new values."""
        return self.spark.read.parquet(self.warehouse.path("corrections"))

    def _store(self, bar_responses: DataFrame, fx_responses: DataFrame, delivery: int) -> None:
        # each body is parsed once; the rejects and the rows of a delivery share it
        parsed_bars = payloads.without_ok_bodies(
            payloads.parse_bar_responses(bar_responses)).persist()
        parsed_fx = payloads.without_ok_bodies(payloads.parse_fx_responses(fx_responses)).persist()
        labels = ["response_id", "outcome", "http_status", "error", "body"]
        rejects = [payloads.rejected_responses(parsed).select(F.lit(source).alias("source"), *labels)
                   for source, parsed in (("bars", parsed_bars), ("fx", parsed_fx))]
        bars = cleaning.clean_bars(
            payloads.bar_records(bar_responses, ("fetched_at",), parsed_bars),
            keep=("fetched_at", "response_id"))
        rates = payloads.flatten_fx_series(fx_responses, parsed_fx, ("fetched_at",)).where(
            F.col("date").isNotNull() & F.col("rate").isNotNull() & ~F.isnan("rate"))
        try:
            for name, rows in (("rejected_deliveries", rejects[0].unionByName(rejects[1])),
                               ("delivered_bars", latest_delivered(bars, ["ticker", "date"])
                                .withColumn("year", F.year("date"))),
                               ("delivered_rates", rates)):
                writer = rows.write.mode("overwrite")
                if "year" in rows.columns:
                    writer = writer.partitionBy("year")
                writer.parquet(self.warehouse.path(f"{name}/delivery={delivery}"))
        finally:
            parsed_bars.unpersist()
            parsed_fx.unpersist()

    def _rates(self) -> DataFrame:
        return self._read("delivered_rates", f"{RATES}, delivery INT").where(
            (F.col("base_currency") == self.base) & (F.col("target_currency") == self.target))

    def _days_of(self, delivery: int) -> DataFrame:
        """Dates for which the delivery brought a bar or a rate."""
        this = F.col("delivery") == delivery
        return (self._read("delivered_bars", f"{BARS}, delivery INT").where(this).select("date")
                .unionByName(self._rates().where(this).select("date"))
                .distinct().withColumn("year", F.year("date")))

    def _changes(self, days: DataFrame, in_years: Column) -> DataFrame:
        """New and differing facts of ``days``: new values, and the stored key
        and values (``old_...``), which are NULL for a fact not yet stored."""
        dates = maybe_broadcast(days.select("date"))
        delivered = self._read("delivered_bars", f"{BARS}, delivery INT").where(in_years)
        bars = latest_delivered(delivered.join(dates, "date", "left_semi")
                                .drop("delivery", "year"), ["ticker", "date"])
        rates = latest_delivered(self._rates().drop("delivery"),
                                 ["date", "base_currency", "target_currency"])
        converted = converted_rows(bars.drop("fetched_at", "response_id"),
                                   rates.drop("fetched_at", "response_id"), self.target, self.base)
        converted = converted.persist()  # read for each dimension and for the facts
        try:
            self.warehouse.load_dimensions(converted)
            fresh = self.warehouse.keyed_facts(converted, self.target)
            stored = self.facts.read().where(in_years).select(
                "fact_key", *FACT_GRAIN, *[F.col(c).alias(f"old_{c}") for c in star.FACT_MEASURES])
            same = F.lit(True)
            for column in star.FACT_MEASURES:
                same = same & F.col(column).eqNullSafe(F.col(f"old_{column}"))
            # fixed by a checkpoint, since the stored facts change afterwards
            shared_dir(self.spark)
            return (fresh.join(stored, FACT_GRAIN, "left")
                    .where(F.col("fact_key").isNull() | ~same).checkpoint())
        finally:
            converted.unpersist()

    def _write(self, changes: DataFrame, corrected_years: list[int]) -> None:
        """Append new facts to years without corrections; rebuild the other years."""
        new = (changes.where(F.col("fact_key").isNull())
               .select(*FACT_GRAIN, *star.FACT_MEASURES, "year"))
        start = self.warehouse.max_key("fact_stock_prices", "fact_key")
        count = new.count()
        self.warehouse.reserve_keys("fact_stock_prices", start, count)
        added = number_by_buckets(new, "fact_key", start, total=count).select(*FACT_COLUMNS)
        if count and corrected_years:
            added = added.persist()  # numbered once for both writes
        rebuilt = F.col("year").isin(corrected_years)
        try:
            if count:
                self.warehouse.append("fact_stock_prices", added.where(~rebuilt))
            if corrected_years:
                corrected = changes.where(F.col("fact_key").isNotNull()).select(*FACT_COLUMNS)
                kept = (self.facts.read().where(rebuilt)
                        .join(corrected.select("fact_key"), "fact_key", "left_anti"))
                content = (kept.select(*FACT_COLUMNS).unionByName(corrected)
                           .unionByName(added.where(rebuilt)))
                self.facts.replace(content.hint("rebalance", "year"), corrected_years)
        finally:
            added.unpersist()


def delivery_number(cuts: list[int]) -> Column:
    """The delivery of a response: how many of ``cuts`` (microseconds) lie at or before its fetch."""
    number = F.lit(0)
    for cut in cuts:
        number = number + F.coalesce(F.unix_micros("fetched_at") >= cut, F.lit(False)).cast("int")
    return number


def price_corrections_merge(spark: SparkSession, folder: str, deliveries: int = 3) -> DataFrame:
    """Merge the landed responses in the order of their fetch and return the facts as quotes."""
    bars = read_table(spark, folder, "bar_responses")
    fx = read_table(spark, folder, "fx_responses")
    shares = [i / deliveries for i in range(1, deliveries)]
    cuts = (bars.select("fetched_at").unionByName(fx.select("fetched_at"))
            .agg(F.percentile_approx(F.unix_micros("fetched_at"), shares)).first()[0]) or []
    job = PriceCorrections(PriceWarehouse(spark, new_work_dir(spark, "price-corrections")))
    number = delivery_number(cuts)
    for delivery in range(deliveries):
        job.merge(bars.where(number == delivery), fx.where(number == delivery), delivery)
    return job.warehouse.quotes()
