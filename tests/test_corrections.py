"""Merging later deliveries of bars and rates into stored facts."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tickwise.plans.corrections import PriceCorrections, price_corrections_merge
from tickwise.plans.partitions import ReplaceablePartitions
from tickwise.plans.warehouse import PriceWarehouse
from tickwise.session import new_work_dir
from tickwise.sources.inventory import list_files

BAR_RESPONSE = ("response_id BIGINT, ticker STRING, fetched_at TIMESTAMP, http_status INT, "
                "body STRING, error STRING")
FX_RESPONSE = ("response_id BIGINT, endpoint STRING, base STRING, fetched_at TIMESTAMP, "
               "http_status INT, body STRING, error STRING")


def _at(hour: int) -> dt.datetime:
    return dt.datetime(2025, 3, 1, hour, tzinfo=dt.timezone.utc)


def _bars(spark, *responses):
    """Made-up bar responses from ``(response_id, ticker, hour, {date: close})``."""
    rows = []
    for number, ticker, hour, closes in responses:
        results = [{"t": int(dt.datetime.fromisoformat(f"{day}T00:00:00+00:00").timestamp() * 1000),
                    "o": close, "h": close, "l": close, "c": close, "v": 10.0, "vw": close}
                   for day, close in closes.items()]
        rows.append((number, ticker, _at(hour), 200, json.dumps({"results": results}), None))
    return spark.createDataFrame(rows, BAR_RESPONSE)


def _rates(spark, *responses):
    """Made-up rate responses from ``(response_id, hour, {date: rate})``."""
    rows = [(number, "timeseries", "USD", _at(hour), 200,
             json.dumps({"base": "USD", "rates": {day: {"EUR": rate} for day, rate in days.items()}}),
             None) for number, hour, days in responses]
    return spark.createDataFrame(rows, FX_RESPONSE)


def _closes(job):
    return {(r.ticker_symbol, r.date_key): (r.close_price, r.fx_rate)
            for r in job.warehouse.quotes().collect()}


def _files(spark, job, year):
    listed = list_files(spark, job.warehouse.path("fact_stock_prices")).collect()
    return {(r.object_key, r.last_modified) for r in listed if f"year={year}/" in r.object_key}


def test_each_body_of_a_delivery_is_read_once(spark):
    reads = spark.sparkContext.accumulator(0)

    def read(body):
        reads.add(1)
        return body

    counted = F.udf(read).asNondeterministic()("body")
    merged = PriceCorrections(PriceWarehouse(spark, new_work_dir(spark, "corrections-test")))
    # made-up responses; the last two are broken
    bars = _bars(spark, (1, "AAA", 1, {"2023-05-02": 10.0}), (2, "BBB", 1, {"2023-05-02": 7.0}))
    broken = bars.withColumns({"response_id": F.col("response_id") + 2, "body": F.lit("{")})
    merged.merge(bars.unionByName(broken).coalesce(1).withColumn("body", counted),
                 _rates(spark, (1, 1, {"2023-05-02": 0.5})), 0)
    assert reads.value == 4
    assert _closes(merged) == {("AAA", "2023-05-02"): (5.0, 0.5), ("BBB", "2023-05-02"): (3.5, 0.5)}
    rejects = spark.read.parquet(merged.warehouse.path("rejected_deliveries"))
    assert sorted((r.response_id, r.body) for r in rejects.collect()) == [(3, "{"), (4, "{")]


@pytest.fixture
def job(spark):
    merged = PriceCorrections(PriceWarehouse(spark, new_work_dir(spark, "corrections-test")))
    merged.merge(_bars(spark, (1, "AAA", 1, {"2023-05-02": 10.0, "2024-05-02": 20.0}),
                       (2, "BBB", 1, {"2024-05-02": 7.0})),
                 _rates(spark, (1, 1, {"2023-05-02": 0.5})), 0)
    return merged


def _second(spark):
    return (_bars(spark, (3, "AAA", 2, {"2024-05-02": 30.0, "2024-05-03": 40.0})),
            _rates(spark, (2, 2, {"2024-05-02": 0.5})))


def test_later_bars_and_rates_correct_only_their_year(spark, job):
    assert _closes(job) == {("AAA", "2023-05-02"): (5.0, 0.5), ("AAA", "2024-05-02"): (None, 1.0),
                            ("BBB", "2024-05-02"): (None, 1.0)}
    untouched = _files(spark, job, 2023)
    keys = {r.fact_key for r in job.facts.read().collect()}
    assert job.merge(*_second(spark), 1) == [2024]
    assert _closes(job) == {("AAA", "2023-05-02"): (5.0, 0.5), ("AAA", "2024-05-02"): (15.0, 0.5),
                            ("BBB", "2024-05-02"): (3.5, 0.5), ("AAA", "2024-05-03"): (None, 1.0)}
    assert _files(spark, job, 2023) == untouched
    after = [r.fact_key for r in job.facts.read().collect()]
    assert keys < set(after) and len(after) == len(set(after)) == 4
    logged = {(r.old_close_price, r.close_price) for r in job.corrections().collect()}
    assert logged == {(None, 15.0), (None, 3.5)}


def test_a_repeated_or_older_delivery_changes_nothing(spark, job):
    job.merge(*_second(spark), 1)
    before, files = _closes(job), _files(spark, job, 2024)
    assert job.merge(*_second(spark), 1) == []
    older = _bars(spark, (0, "AAA", 0, {"2024-05-02": 99.0}))
    assert job.merge(older, _rates(spark, (0, 0, {"2024-05-02": 9.0})), 2) == []
    assert _closes(job) == before and _files(spark, job, 2024) == files
    assert job.corrections().count() == 2


def test_a_stopped_merge_is_finished_by_the_next(spark, job, monkeypatch):
    def stop(self, values):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(ReplaceablePartitions, "_apply", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            job.merge(*_second(spark), 1)
    assert job.merge(*_second(spark), 1) == []
    assert _closes(job)[("BBB", "2024-05-02")] == (3.5, 0.5)
    assert job.facts.read().count() == 4


def test_failed_responses_are_kept_apart(spark, job):
    refused = spark.createDataFrame([(9, "AAA", _at(3), 429, None, "refused")], BAR_RESPONSE)
    job.merge(refused, _rates(spark), 5)
    kept = spark.read.parquet(job.warehouse.path("rejected_deliveries")).collect()
    assert [(r.source, r.response_id, r.delivery) for r in kept] == [("bars", 9, 5)]


def test_any_number_of_deliveries_gives_the_same_facts(spark, data_root):
    folder = f"{data_root}/odd"
    one = price_corrections_merge(spark, folder, 1)
    three = price_corrections_merge(spark, folder, 3)
    assert one.count() > 0
    assert one.exceptAll(three).isEmpty() and three.exceptAll(one).isEmpty()
