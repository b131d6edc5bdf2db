"""One run from a backfill plan to stored quotes, with services that refuse first."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from tickwise.plans.watchlist import load_watchlist, rate_requests
from tickwise.session import new_work_dir
from tickwise.sources import fetch
from tickwise.sources.fetch import request_key

CHUNKS = "ticker STRING, chunk_start DATE, chunk_end DATE, path STRING"


def _plan(spark, *chunks):
    return spark.createDataFrame(
        [(ticker, start, end, f"/aggs/ticker/{ticker}/range/1/day/{start}/{end}")
         for ticker, start, end in chunks], CHUNKS)


def _refusing(answers: dict, seen: str):
    """A made-up service: status 429 at first, then the answer for the path, else 404."""
    def call(path, params):
        try:
            os.makedirs(f"{seen}/{request_key(path, params)}")
            return 429, None, "too many requests"
        except FileExistsError:
            body = answers.get(path)
            return (200, json.dumps(body), None) if body else (404, None, "unknown")
    return call


def test_refused_requests_are_sent_again_and_loaded(spark, tmp_path):
    day = dt.date(2025, 1, 2)
    plan = _plan(spark, ("AAA", day, day), ("GONE", day, day))
    bar = {"t": 1735776000000, "o": 1.0, "h": 4.0, "l": 1.0, "c": 2.0, "v": 5.0, "vw": 2.0}
    bars = _refusing({f"/aggs/ticker/AAA/range/1/day/{day}/{day}": {"results": [bar]}},
                     str(tmp_path))
    rates = _refusing({f"/{day}..{day}": {"base": "USD", "rates": {str(day): {"EUR": 0.5}}}},
                      str(tmp_path))
    location = new_work_dir(spark, "watchlist-test")
    warehouse = load_watchlist(spark, plan, bars, rates, location)
    assert [(r.ticker_symbol, r.date_key, r.close_price) for r in warehouse.quotes().collect()] == [
        ("AAA", "2025-01-02", 1.0)]
    assert warehouse.last_fact_count == 1
    landed = spark.read.parquet(f"{location}/landed_bars").collect()
    assert sorted(r.http_status for r in landed) == [200, 404, 429, 429]
    assert len({r.response_id for r in landed}) == 4
    rejected = spark.read.parquet(f"{location}/rejected_responses").groupBy("source").count()
    assert {(r.source, r["count"]) for r in rejected.collect()} == {("bars", 3), ("fx", 1)}
    # a second run loads only its own responses, and nothing that is stored already
    again = load_watchlist(spark, plan, bars, rates, location, mode="new_only")
    assert again.last_fact_count == 1
    assert spark.read.parquet(f"{location}/landed_bars").select(
        F.count_distinct("response_id")).first()[0] == 6


def test_tasks_follow_the_number_of_requests(spark, monkeypatch):
    monkeypatch.setattr(fetch, "REQUESTS_PER_TASK", 10)
    requests = spark.range(60).coalesce(1).select(
        F.concat(F.lit("/"), "id").alias("path"), F.create_map(F.lit("a"), F.lit("b")).alias("params"))
    landing = new_work_dir(spark, "landing-test")
    landed = fetch.land_responses(requests, lambda path, params: (200, path, None), landing)
    assert landed.select("path").distinct().count() == landed.count() == 60
    assert landed.groupBy(F.input_file_name()).count().count() == 6


def test_rate_requests_cover_each_day_once(spark):
    plan = _plan(spark, ("AAA", dt.date(2024, 2, 29), dt.date(2024, 3, 5)),
                 ("BBB", dt.date(2028, 2, 1), dt.date(2028, 3, 1)))
    days = [r.day for r in rate_requests(plan).select(
        F.explode(F.sequence("range_start", "range_end")).alias("day")).collect()]
    assert sorted(days) == [dt.date(2024, 2, 29) + dt.timedelta(days=i) for i in range(len(days))]
    assert max(days) == dt.date(2028, 3, 1)
