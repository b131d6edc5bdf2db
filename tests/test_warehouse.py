"""The price warehouse: dimensions, keys, facts, lookups and the incremental stream."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from tickwise.operators.keys import number_by_buckets, number_in_order
from tickwise.plans.prices import converted_rows, load_price_warehouse
from tickwise.plans.warehouse import PriceWarehouse
from tickwise.streaming.prices import price_batch_loader

D1, D2 = dt.date(2023, 1, 1), dt.date(2023, 1, 2)
BARS = "date DATE, ticker STRING, o DOUBLE, h DOUBLE, l DOUBLE, c DOUBLE, v DOUBLE, vw DOUBLE"
FX = "date DATE, base_currency STRING, target_currency STRING, rate DOUBLE"


def fresh(spark) -> PriceWarehouse:
    warehouse = PriceWarehouse(spark, tempfile.mkdtemp(prefix="wh-", dir="/tmp"))
    warehouse.create()
    return warehouse


def sample(spark, tickers=("AAPL",)):
    bars = spark.createDataFrame(
        [(d, t, o, o + 20, o - 5, o + 10, 1000.0, None) for t in tickers
         for d, o in ((D1, 100.0), (D2, 200.0))], BARS)
    rates = spark.createDataFrame([(D1, "USD", "EUR", 0.9), (D2, "USD", "EUR", 0.95)], FX)
    return converted_rows(bars, rates, "EUR")


def test_load_then_lookup_returns_the_converted_quote(spark):
    warehouse = fresh(spark)
    rows = sample(spark)
    warehouse.load_dimensions(rows)
    warehouse.load_facts(rows, "EUR")
    found = warehouse.lookup("AAPL", "2023-01-01", "EUR").collect()
    assert len(found) == 1 and found[0].open_price == pytest.approx(90.0)
    assert warehouse.lookup("x' OR '1'='1", "2023-01-01", "EUR").count() == 0
    assert warehouse.lookup("aapl", "2023-01-01", "EUR").count() == 0


def test_append_repeats_facts_and_new_only_does_not(spark):
    rows = sample(spark)
    appended, kept = fresh(spark), fresh(spark)
    for _ in range(2):
        for warehouse, mode in ((appended, "append"), (kept, "new_only")):
            warehouse.load_dimensions(rows)
            warehouse.load_facts(rows, "EUR", mode)
    assert appended.fact_count() == 4 and kept.fact_count() == 2
    assert appended.table("dim_ticker").count() == 1
    keys = [r.fact_key for r in appended.table("fact_stock_prices").collect()]
    assert sorted(keys) == [1, 2, 3, 4]


def test_ticker_keys_follow_symbol_order_within_each_load(spark):
    warehouse = fresh(spark)
    warehouse.load_dimensions(sample(spark, ("MSFT", "AAPL")))
    warehouse.load_dimensions(sample(spark, ("AMZN", "MSFT")))
    keys = {r.ticker_symbol: r.ticker_key for r in warehouse.table("dim_ticker").collect()}
    assert keys == {"AAPL": 1, "MSFT": 2, "AMZN": 3}


def test_input_without_ticker_is_refused_before_any_write(spark):
    warehouse = fresh(spark)
    with pytest.raises(ValueError):
        warehouse.load_dimensions(sample(spark).drop("ticker"))
    assert warehouse.table("dim_date").count() == 0


def test_unknown_members_keep_a_null_key_and_drop_out_of_quotes(spark):
    warehouse = fresh(spark)
    rows = sample(spark)
    warehouse.load_dimensions(rows.where(F.col("date") == D1))
    warehouse.load_facts(rows, "EUR")
    facts = warehouse.table("fact_stock_prices").collect()
    assert sorted(r.date_key is None for r in facts) == [False, True]
    assert warehouse.quotes().count() == 1


def test_multi_currency_load_numbers_facts_after_the_stored_keys(spark):
    location = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    bodies = spark.createDataFrame(
        [(1, "A", D1, D1, dt.datetime(2023, 1, 2), 200,
          json.dumps({"results": [{"t": 1672531200000, "o": 1, "h": 1, "l": 1, "c": 1}] * 1}),
          None)],
        "response_id BIGINT, ticker STRING, range_start DATE, range_end DATE, "
        "fetched_at TIMESTAMP, http_status INT, body STRING, error STRING")
    fx_bodies = spark.createDataFrame(
        [(7, "timeseries", "USD", None, None, None, dt.datetime(2023, 1, 2), 200,
          json.dumps({"base": "USD", "rates": {"2023-01-01": {"EUR": 0.9, "GBP": 0.8}}}), None)],
        "response_id BIGINT, endpoint STRING, base STRING, symbols ARRAY<STRING>, "
        "range_start DATE, range_end DATE, fetched_at TIMESTAMP, http_status INT, "
        "body STRING, error STRING")
    warehouse = load_price_warehouse(spark, bodies.unionByName(bodies.withColumn(
        "response_id", F.lit(2).cast("bigint"))), fx_bodies, location, ("EUR", "GBP"))
    rows = (warehouse.table("fact_stock_prices")
            .join(warehouse.table("dim_currency"), "currency_key").collect())
    by_currency = {c: sorted(r.fact_key for r in rows if r.currency_code == c)
                   for c in ("EUR", "GBP")}
    assert by_currency == {"EUR": [1, 2], "GBP": [3, 4]}


def test_a_load_keeps_odd_rows_and_counts_what_is_stored(spark):
    # made-up responses: a bar delivered twice, one without a rate or volume, and a broken body
    def response(number, body):
        return number, "A", D1, D2, dt.datetime(2023, 1, 3), 200, body, None

    bar = {"t": 1672531200000, "o": 1, "h": 1, "l": 1, "c": 1, "v": 5}
    without_rate = {"t": 1672617600000, "o": 2, "h": 2, "l": 2, "c": 2}
    bars = spark.createDataFrame(
        [response(1, json.dumps({"results": [bar, without_rate]})),
         response(2, json.dumps({"results": [bar]})), response(3, '{"results": [')],
        "response_id BIGINT, ticker STRING, range_start DATE, range_end DATE, "
        "fetched_at TIMESTAMP, http_status INT, body STRING, error STRING")
    rates = spark.createDataFrame(
        [(7, "timeseries", "USD", 200, '{"base": "USD", "rates": {"2023-01-01": {"EUR": 0.5}}}', None),
         (8, "timeseries", "USD", 200, '{"base": "USD", "rates": {"2023-01-01": {"EUR": 0.25}}}', None),
         (9, "timeseries", "USD", 500, "no service", "down")],
        "response_id BIGINT, endpoint STRING, base STRING, http_status INT, body STRING, error STRING")
    location = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    for loads in (1, 2):
        warehouse = load_price_warehouse(spark, bars, rates, location, ("EUR", "USD"))
        assert warehouse.last_fact_count == warehouse.fact_count() == 8 * loads
    quotes = [(r.date_key, r.currency_code, r.open_price, r.volume, r.fx_rate)
              for r in warehouse.quotes().collect()]
    assert sorted(quotes, key=repr) == sorted(2 * [
        *2 * [("2023-01-01", "EUR", 0.5, 5.0, 0.5), ("2023-01-01", "EUR", 0.25, 5.0, 0.25),
              ("2023-01-01", "USD", 1.0, 5.0, 1.0)],
        ("2023-01-02", "EUR", None, None, 1.0), ("2023-01-02", "USD", 2.0, None, 1.0)], key=repr)
    rejects = spark.read.parquet(f"{location}/rejected_responses").select("response_id", "body")
    assert sorted(map(tuple, rejects.distinct().collect())) == [(3, '{"results": ['), (9, "no service")]


def test_stored_facts_lie_in_the_order_of_their_keys(spark):
    warehouse = fresh(spark)
    rows = [(i, f"2023-01-{20 - i:02}", 1, 1, *[1.0] * 6, 2023) for i in range(10)]
    facts = spark.createDataFrame(rows, warehouse.table("fact_stock_prices").schema).coalesce(1)
    warehouse.append("fact_stock_prices", facts)
    dates = [r.date_key for r in warehouse.table("fact_stock_prices").collect()]
    assert len(dates) == 10 and dates == sorted(dates)


def test_bucket_numbering_is_dense_and_repeatable(spark):
    df = spark.createDataFrame([(i % 7, f"x{i % 5}") for i in range(200)], "a INT, b STRING")
    first = number_by_buckets(df, "k", 10, rows_per_bucket=30)
    keys = sorted(r.k for r in first.collect())
    assert keys == list(range(11, 211))
    again = number_by_buckets(df, "k", 10, rows_per_bucket=30)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))


def test_ordered_numbering_follows_the_key_over_many_partitions(spark):
    df = spark.createDataFrame([(f"s{i:04d}",) for i in range(500)], "s STRING").repartition(7)
    numbered = number_in_order(df, ["s"], "k", 3)
    assert {r.s: r.k for r in numbered.collect()} == {f"s{i:04d}": i + 4 for i in range(500)}


def test_replayed_micro_batch_adds_no_facts(spark):
    warehouse = fresh(spark)
    fx = spark.createDataFrame(
        [(7, "timeseries", "USD", None, None, None, dt.datetime(2023, 1, 2), 200,
          json.dumps({"base": "USD", "rates": {"2023-01-01": {"EUR": 0.9}}}), None)],
        "response_id BIGINT, endpoint STRING, base STRING, symbols ARRAY<STRING>, "
        "range_start DATE, range_end DATE, fetched_at TIMESTAMP, http_status INT, "
        "body STRING, error STRING")
    batch = spark.createDataFrame(
        [(1, "A", D1, D1, dt.datetime(2023, 1, 3), 200,
          json.dumps({"results": [{"t": 1672531200000, "o": 1, "h": 1, "l": 1, "c": 1, "v": 5}]}),
          None),
         (2, "A", D1, D1, dt.datetime(2023, 1, 2), 200,
          json.dumps({"results": [{"t": 1672531200000, "o": 2, "h": 2, "l": 2, "c": 2, "v": 9}]}),
          None)],
        "response_id BIGINT, ticker STRING, range_start DATE, range_end DATE, "
        "fetched_at TIMESTAMP, http_status INT, body STRING, error STRING")
    load = price_batch_loader(warehouse, fx, "EUR")
    load(batch, 0)
    load(batch, 0)
    facts = warehouse.quotes().collect()
    assert len(facts) == 1 and facts[0].volume == 9.0


def test_creating_tables_again_keeps_stored_rows(spark):
    warehouse = fresh(spark)
    rows = sample(spark)
    warehouse.load_dimensions(rows)
    warehouse.load_facts(rows, "EUR")
    warehouse.create()
    PriceWarehouse(spark, warehouse.location).create()
    assert warehouse.fact_count() == 2 and warehouse.table("dim_ticker").count() == 1
