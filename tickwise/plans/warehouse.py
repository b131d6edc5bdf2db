"""The price warehouse: four Parquet tables below one location.

``dim_date``, ``dim_ticker`` and ``dim_currency`` are small append-only
tables; ``fact_stock_prices`` is partitioned by ``year``.  Tables are created
empty with their schema when absent and never dropped.  Dimensions are
written before facts, so a failed load leaves unused members rather than
facts without members.  One writer at a time is assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import star
from tickwise.operators.keys import number_by_buckets, number_in_order
from tickwise.sources.landed import path_exists

SCHEMAS = {
    "dim_date": star.DIM_DATE_SCHEMA,
    "dim_ticker": star.DIM_TICKER_SCHEMA,
    "dim_currency": star.DIM_CURRENCY_SCHEMA,
    "fact_stock_prices": star.FACT_SCHEMA,
}
PARTITIONS = {"fact_stock_prices": ["year"]}
FACT_GRAIN = ["date_key", "ticker_key", "currency_key"]


class PriceWarehouse:
    """Star tables of daily prices converted to one or more currencies."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self.last_fact_count: int | None = None

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    # ------------------------------------------------------------ tables

    def create(self) -> None:
        """Create each table that is absent; stored data stays as it is."""
        for name, schema in SCHEMAS.items():
            if not path_exists(self.spark, self.path(name)):
                empty = self.spark.createDataFrame([], schema)
                writer = empty.write.mode("ignore")
                if name in PARTITIONS:
                    writer = writer.partitionBy(*PARTITIONS[name])
                writer.parquet(self.path(name))

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def append(self, name: str, rows: DataFrame) -> None:
        columns = [f.name for f in self.spark.createDataFrame([], SCHEMAS[name]).schema]
        rows = rows.select(*columns)
        if name == "fact_stock_prices":
            # sorted files let Parquet statistics skip rows in lookups; the writer sorts
            # by partition anew, and so undoes an order that does not begin with it
            rows = rows.sortWithinPartitions(*PARTITIONS[name], *FACT_GRAIN)
        writer = rows.write.mode("append")
        if name in PARTITIONS:
            writer = writer.partitionBy(*PARTITIONS[name])
        writer.parquet(self.path(name))

    def max_key(self, name: str, key: str) -> int:
        """The largest key handed out for ``name``: its high-water mark when
        one is kept, else the largest stored key."""
        mark = f"{self.location}/_keys/{name}"
        if path_exists(self.spark, mark):
            return int(self.spark.read.parquet(mark).first()["high_water"])
        value = self.table(name).agg(F.max(key)).first()[0]
        return int(value or 0)

    def reserve_keys(self, name: str, start: int, count: int) -> None:
        """Record that keys up to ``start + count`` are taken, before the rows
        carrying them are written; a failed write leaves a gap, never a reuse.
        This spares each load a scan of the fact table's key column."""
        (self.spark.createDataFrame([(start + count,)], "high_water BIGINT")
         .coalesce(1).write.mode("overwrite").parquet(f"{self.location}/_keys/{name}"))

    # ------------------------------------------------------------ loads

    def load_dimensions(self, converted: DataFrame) -> None:
        """Append members not yet stored; stored members and keys never change.

        Input without a ``ticker`` column is refused before anything is
        written; input without ``target_currency`` leaves the currency
        dimension alone.
        """
        if "ticker" not in converted.columns:
            raise ValueError("cannot load dimensions: the input has no 'ticker' column")
        if "date" not in converted.columns:
            raise ValueError("cannot load dimensions: the input has no 'date' column")
        new_dates = star.date_members(converted).join(
            self.table("dim_date").select("date_key"), "date_key", "left_anti")
        self.append("dim_date", new_dates)

        new_tickers = star.ticker_members(converted).join(
            self.table("dim_ticker").select("ticker_symbol"), "ticker_symbol", "left_anti")
        start = self.max_key("dim_ticker", "ticker_key")
        self.append("dim_ticker",
                    number_in_order(new_tickers, ["ticker_symbol"], "ticker_key", start))

        if "target_currency" in converted.columns:
            new_codes = star.currency_members(converted).join(
                self.table("dim_currency").select("currency_code"), "currency_code", "left_anti")
            start = self.max_key("dim_currency", "currency_key")
            self.append("dim_currency", number_in_order(
                new_codes, ["load_order", "currency_code"], "currency_key", start))

    def keyed_facts(self, converted: DataFrame, target: str | None = None) -> DataFrame:
        return star.fact_rows(converted, self.table("dim_date"), self.table("dim_ticker"),
                              self.table("dim_currency"), target)

    def load_facts(self, converted: DataFrame, target: str | None = None,
                   mode: str = "append") -> int:
        """Append converted rows as facts with new keys after the stored ones, and
        return their number.

        The currency is ``target``, or each row's ``target_currency``.  Rows
        with a ``load_order`` column get keys as if each order were loaded in
        turn.  ``append`` stores every row, so a rerun stores its rows again.
        ``new_only`` stores one row per date, ticker and currency key not yet
        stored (NULL keys compare equal): the row of the earliest-fetched
        response when ``fetched_at`` and ``response_id`` are present.
        """
        facts = self.keyed_facts(converted, target)
        cached = []
        if mode == "new_only":
            facts = self.first_per_grain(facts).persist()
            cached.append(facts)
            # the stored side is cut to the years of the new rows (a short list),
            # since partition pruning does not reach through an anti-join
            years = [r[0] for r in facts.select("year").distinct().collect()]
            kept_years = F.col("year").isin([y for y in years if y is not None])
            if None in years:
                kept_years = kept_years | F.col("year").isNull()
            stored = (self.table("fact_stock_prices").where(kept_years).select(*FACT_GRAIN))
            cond = [facts[c].eqNullSafe(stored[c]) for c in FACT_GRAIN]
            facts = facts.join(stored, cond, "left_anti")
        elif mode != "append":
            raise ValueError(f"unknown load mode {mode!r}")
        major = "load_order" if "load_order" in facts.columns else None
        facts = facts.select(*FACT_GRAIN, *star.FACT_MEASURES, "year",
                             *([major] if major else [])).persist()
        cached.append(facts)
        try:
            start = self.max_key("fact_stock_prices", "fact_key")
            count = facts.count()
            keyed = number_by_buckets(facts, "fact_key", start, major=major, total=count)
            self.reserve_keys("fact_stock_prices", start, count)
            self.append("fact_stock_prices", keyed)
            return count
        finally:
            for frame in cached:
                frame.unpersist()

    @staticmethod
    def first_per_grain(facts: DataFrame) -> DataFrame:
        order = [c for c in ("fetched_at", "response_id") if c in facts.columns]
        value_cols = [*star.FACT_MEASURES, "year"]
        pick = F.min_by(F.struct(*value_cols), F.struct(*order, *value_cols))
        # group keys may be NULL; groupBy keeps NULL as its own group
        return (facts.groupBy(*FACT_GRAIN).agg(pick.alias("f"))
                .select(*FACT_GRAIN, *[F.col(f"f.{c}").alias(c) for c in value_cols]))

    # ------------------------------------------------------------ reads

    def fact_count(self) -> int:
        return self.table("fact_stock_prices").count()

    def quotes(self) -> DataFrame:
        """Every fact whose three keys resolve, with readable members."""
        return star.star_quotes(self.table("fact_stock_prices"), self.table("dim_date"),
                                self.table("dim_ticker"), self.table("dim_currency"))

    def lookup(self, ticker: str, date: str, currency: str) -> DataFrame:
        return star.lookup_quote(self.table("fact_stock_prices"), self.table("dim_date"),
                                 self.table("dim_ticker"), self.table("dim_currency"),
                                 ticker, date, currency)
