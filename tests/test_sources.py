"""Listings, backfill plans and the fetch stage."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest

from tickwise.sources import fetch
from tickwise.sources.backfill import plan_backfill
from tickwise.sources.inventory import flatfile_inventory, list_files


def test_inventory_of_a_folder_tree_skips_markers_and_empty_files(spark):
    root = tempfile.mkdtemp(prefix="bucket-", dir="/tmp")
    files = {"equities/daily_bars/2024/01/2024-01-02.csv.gz": b"abc",
             "equities/daily_bars/2024/01/2024-01-03.csv.gz": b"abcdef",
             "equities/daily_bars/2024/02/2024-02-01.csv.gz": b"x",
             "equities/daily_bars/2024/02/_SUCCESS": b"",
             "equities/daily_bars/2024/02/.part.tmp": b"zz",
             "equities/daily_bars/2024/02/empty.csv.gz": b"",
             "fx/daily_rates/readme.txt": b"notes"}
    for key, content in files.items():
        path = os.path.join(root, key)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(content)
    rows = {(r.dataset, r.month): (r.files, r.total_bytes)
            for r in flatfile_inventory(list_files(spark, root)).collect()}
    assert rows == {("equities/daily_bars", "2024-01"): (2, 9),
                    ("equities/daily_bars", "2024-02"): (1, 1),
                    ("fx/daily_rates", None): (1, 5)}


def test_backfill_merges_spellings_and_clips_the_last_chunk(spark):
    watch = spark.createDataFrame(
        [("aapl ", dt.date(2023, 1, 1), dt.date(2023, 3, 1)),
         ("AAPL", dt.date(2023, 2, 1), None),
         ("MSFT", dt.date(2023, 5, 1), dt.date(2023, 4, 1))],
        "ticker STRING, start_date DATE, end_date DATE")
    rows = plan_backfill(watch, chunk_days=200, as_of="2023-12-31").collect()
    assert [(r.ticker, r.chunk_start, r.chunk_end) for r in rows] == [
        ("AAPL", dt.date(2023, 1, 1), dt.date(2023, 7, 19)),
        ("AAPL", dt.date(2023, 7, 20), dt.date(2023, 12, 31))]
    assert rows[0].path == "/aggs/ticker/AAPL/range/1/day/2023-01-01/2023-07-19"


def test_fetch_lands_one_response_per_request(spark):
    root = tempfile.mkdtemp(prefix="service-", dir="/tmp")
    params = {"adjusted": "true", "limit": "50000", "sort": "asc"}
    key = fetch.request_key("/aggs/ticker/A/range/1/day/2023-01-01/2023-01-02", params)
    os.makedirs(os.path.join(root, f"request_key={key}"))
    # a made-up canned answer of the bar service
    with open(os.path.join(root, f"request_key={key}", "part-0.txt"), "w") as fh:
        fh.write('{"status":"OK","results":[]}\n')
    plan = spark.createDataFrame(
        [("A", dt.date(2023, 1, 1), dt.date(2023, 1, 2),
          "/aggs/ticker/A/range/1/day/2023-01-01/2023-01-02"),
         ("B", dt.date(2023, 1, 1), dt.date(2023, 1, 2),
          "/aggs/ticker/B/range/1/day/2023-01-01/2023-01-02"),
         ("C", None, None, None)],
        "ticker STRING, chunk_start DATE, chunk_end DATE, path STRING")
    landed = fetch.fetch_responses(fetch.bar_requests(plan), fetch.FileTransport(root), 2)
    rows = {r.ticker: (r.http_status, r.body, r.error) for r in landed.collect()}
    assert rows == {"A": (200, '{"status":"OK","results":[]}', None),
                    "B": (404, None, "not found"), "C": (None, None, "request has no path")}


def test_rate_limited_calls_are_retried_then_answered(monkeypatch):
    import io
    import urllib.error

    calls = []

    class Reply(io.BytesIO):
        status = 200

        def __enter__(self):
            return self

        def __exit__(self, *exc):
            return False

    def fake_urlopen(url, timeout):
        calls.append(url)
        if len(calls) < 3:
            raise urllib.error.HTTPError(url, 429, "slow down", {}, io.BytesIO(b"{}"))
        return Reply(b'{"status":"OK"}')

    monkeypatch.setattr(fetch.urllib.request, "urlopen", fake_urlopen)
    # the key below is made up for the test
    transport = fetch.HttpTransport("https://bars.example", api_key="made-up-key", retries=2,
                                    backoff_seconds=0.0)
    assert transport("/aggs", {"sort": "asc"}) == (200, '{"status":"OK"}', None)
    assert len(calls) == 3 and all("apiKey=made-up-key" in url for url in calls)


def test_dividend_pages_follow_cursors_to_the_end(spark):
    root = tempfile.mkdtemp(prefix="dividends-", dir="/tmp")
    # made-up listing of three pages chained by cursors
    pages = {None: ("c1", ["a"]), "c1": ("c2", ["b", "c"]), "c2": (None, ["d"])}
    for cursor, (following, ids) in pages.items():
        params = {"cursor": cursor} if cursor else {}
        folder = os.path.join(root, f"request_key={fetch.request_key('/dividends', params)}")
        os.makedirs(folder)
        next_url = f"https://dividends.example/v3?cursor={following}" if following else None
        body = {"results": [{"id": i} for i in ids], "next_url": next_url}
        with open(os.path.join(folder, "part-0.txt"), "w") as fh:
            fh.write(json.dumps(body) + "\n")
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    landed = fetch.fetch_dividend_pages("/dividends", fetch.FileTransport(root),
                                        os.path.join(landing, "pages"), spark)
    rows = sorted((r.page, r.cursor, r.http_status) for r in landed.collect())
    assert rows == [(0, None, 200), (1, "c1", 200), (2, "c2", 200)]


def test_a_failed_dividend_page_does_not_end_the_listing_quietly(spark, tmp_path):
    def down(path, params):
        return 500, None, "out of order"

    with pytest.raises(RuntimeError, match="page 0"):
        fetch.fetch_dividend_pages("/dividends", down, f"{tmp_path}/landed", spark)


def test_a_table_kept_as_a_folder_of_part_files_streams_whole(spark):
    from tickwise.sources.landed import stream_table

    root = tempfile.mkdtemp(prefix="landed-", dir="/tmp")
    rows = spark.createDataFrame([(i, f"T{i % 3}") for i in range(30)],
                                 "response_id BIGINT, ticker STRING")
    rows.repartition(3).write.parquet(os.path.join(root, "bar_responses.parquet"))
    seen = os.path.join(root, "seen")
    query = (stream_table(spark, root, "bar_responses", max_files_per_trigger=1)
             .writeStream.format("parquet").option("path", seen)
             .option("checkpointLocation", os.path.join(root, "_checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.read.parquet(seen).count() == 30


def test_many_answers_lie_in_few_files_and_are_found_by_key(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="answers-", dir="/tmp"), "bars")
    # made-up bodies, some with line breaks and letters beyond ASCII
    bodies = {f"/bars/{i}": '{"n": %d,\n "name": "Zürich\\n"}' % i * (1 + i % 3) for i in range(600)}
    rows = [(fetch.request_key(path, {"a": "b"}), body) for path, body in bodies.items()]
    rows.append((fetch.request_key("/none", {"a": "b"}), None))
    fetch.write_answers(spark.createDataFrame(rows, "request_key STRING, body STRING"), root)
    files = [name for _, _, names in os.walk(root) for name in names if name.startswith("part-")]
    assert len(files) <= 256
    service = fetch.FileTransport(root)
    assert {path: service(path, {"a": "b"}) for path in bodies} == {
        path: (200, body, None) for path, body in bodies.items()}
    for path in ("/none", "/bars/600", "/bars/-1"):
        assert service(path, {"a": "b"}) == (404, None, "not found")
