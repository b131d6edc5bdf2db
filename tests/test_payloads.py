"""Triage and flattening of landed responses."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tickwise.sources import payloads
from tickwise.sources.fetch import HttpTransport

BAR_SCHEMA = ("response_id BIGINT, ticker STRING, range_start DATE, range_end DATE, "
              "fetched_at TIMESTAMP, http_status INT, body STRING, error STRING")
FX_SCHEMA = ("response_id BIGINT, endpoint STRING, base STRING, symbols ARRAY<STRING>, "
             "range_start DATE, range_end DATE, fetched_at TIMESTAMP, http_status INT, "
             "body STRING, error STRING")
FETCHED = dt.datetime(2023, 1, 3, 12, 0)


def bar_response(spark, rows):
    data = [(i, t, dt.date(2023, 1, 1), dt.date(2023, 1, 2), FETCHED, s, b, e)
            for i, (t, s, b, e) in enumerate(rows)]
    return spark.createDataFrame(data, BAR_SCHEMA)


def test_two_bar_records_give_two_rows(spark):
    body = json.dumps({"status": "OK", "results": [
        {"t": 1672531200000, "o": 100, "h": 105, "l": 99, "c": 104, "v": 5000, "vw": 102},
        {"t": 1672617600000, "o": 104, "h": 110, "l": 101, "c": 108, "v": 6000, "vw": 105}]})
    rows = payloads.flatten_daily_bars(bar_response(spark, [("AAPL", 200, body, None)])).collect()
    assert [(r.date, r.ticker, r.o, r.c, r.vw) for r in rows] == [
        (dt.date(2023, 1, 1), "AAPL", 100.0, 104.0, 102.0),
        (dt.date(2023, 1, 2), "AAPL", 104.0, 108.0, 105.0)]


def test_failed_request_gives_typed_empty_result_and_a_label(spark):
    df = bar_response(spark, [("AAPL", None, None, "ConnectTimeout")])
    flat = payloads.flatten_daily_bars(df)
    assert flat.count() == 0
    assert flat.columns == ["response_id", "date", "ticker", "o", "h", "l", "c", "v", "vw"]
    labels = payloads.triage_responses(bars=df).collect()
    assert [(r.outcome, r.error) for r in labels] == [("transport_error", "ConnectTimeout")]


def test_outcomes_follow_the_first_rule_that_holds(spark):
    ok = json.dumps({"status": "DELAYED", "results": [{"t": 0, "o": 1, "h": 1, "l": 1, "c": 1}]})
    rows = [("A", 200, ok, None), ("B", 200, '{"status":"OK","results":[]}', None),
            ("C", 200, '{"status":"OK"}', None), ("D", 200, '{"results":[{"o":1', None),
            ("E", 429, '{"status":"ERROR"}', "too many"), ("F", 200, '{"results":{"o":1}}', None),
            ("G", 200, "[1, 2]", None), ("H", 200, '{"results":[{"o":1}]} trailing', None),
            ("I", 200, ok + "\n", None)]
    labels = {r.response_id: r.outcome for r in
              payloads.triage_responses(bars=bar_response(spark, rows)).collect()}
    assert labels == {0: "ok", 1: "no_results", 2: "no_results", 3: "malformed",
                      4: "http_error", 5: "no_results", 6: "malformed", 7: "malformed",
                      8: "ok"}


def test_delayed_status_keeps_rows_and_missing_vwap_is_null(spark):
    body = json.dumps({"status": "DELAYED", "results": [{"t": 0, "o": 1, "h": 2, "l": 1, "c": 2}]})
    row = payloads.flatten_daily_bars(bar_response(spark, [("X", 200, body, None)])).first()
    assert row.vw is None and row.date == dt.date(1970, 1, 1)


def test_bar_dates_are_utc_whatever_the_session_zone(spark):
    body = json.dumps({"results": [{"t": 1672531200000, "o": 1, "h": 1, "l": 1, "c": 1},
                                   {"t": 1672617599999, "o": 1, "h": 1, "l": 1, "c": 1},
                                   {"t": -1, "o": 1, "h": 1, "l": 1, "c": 1}]})
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        dates = sorted(r.date for r in payloads.flatten_daily_bars(
            bar_response(spark, [("X", 200, body, None)])).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert dates == [dt.date(1969, 12, 31), dt.date(2023, 1, 1), dt.date(2023, 1, 1)]


def test_fx_series_gives_one_row_per_day_and_currency(spark):
    body = json.dumps({"base": "USD", "rates": {"2023-01-01": {"EUR": 0.93, "GBP": 0.82},
                                                "2023-01-02": {"EUR": 0.94, "GBP": 0.83}}})
    df = spark.createDataFrame(
        [(1, "timeseries", "USD", ["EUR", "GBP"], None, None, FETCHED, 200, body, None),
         (2, "timeseries", "CHF", None, None, None, FETCHED, 200,
          '{"rates":{"2023-01-01":{"EUR":null}}}', None)], FX_SCHEMA)
    rows = sorted(tuple(r) for r in payloads.flatten_fx_series(df).collect())
    assert rows == [
        (1, dt.date(2023, 1, 1), "USD", "EUR", 0.93), (1, dt.date(2023, 1, 1), "USD", "GBP", 0.82),
        (1, dt.date(2023, 1, 2), "USD", "EUR", 0.94), (1, dt.date(2023, 1, 2), "USD", "GBP", 0.83),
        (2, dt.date(2023, 1, 1), "CHF", "EUR", None)]


def test_first_rates_keep_document_order(spark):
    rates = {c: i / 10 for i, c in enumerate(["ZAR", "AUD", "USD", "BRL", "CHF", "EUR", "GBP"])}
    body = json.dumps({"base": "EUR", "date": "2023-01-02", "rates": rates})
    df = spark.createDataFrame(
        [(1, "latest", "EUR", None, None, None, FETCHED, 200, body, None)], FX_SCHEMA)
    rows = payloads.first_rates(df).orderBy("position").collect()
    assert [(r.position, r.target_currency) for r in rows] == [
        (0, "ZAR"), (1, "AUD"), (2, "USD"), (3, "BRL"), (4, "CHF")]


def test_dividend_dates_that_do_not_exist_become_null(spark):
    body = json.dumps({"results": [{"id": "a", "ticker": "X", "cash_amount": 0.5,
                                    "ex_dividend_date": "2024-02-30", "pay_date": "2024-03-01"}]})
    df = spark.createDataFrame([(1, None, FETCHED, 200, body, None)],
                               "response_id BIGINT, cursor STRING, fetched_at TIMESTAMP, "
                               "http_status INT, body STRING, error STRING")
    row = payloads.flatten_dividends(df).first()
    assert row.ex_dividend_date is None and row.pay_date == dt.date(2024, 3, 1)
    assert payloads.first_dividend(df).first().cash_amount == 0.5


def test_transport_errors_never_carry_the_api_key():
    # the key below is made up for the test
    transport = HttpTransport("http://127.0.0.1:9", api_key="dummy-key-123", timeout=0.2,
                              retries=1, backoff_seconds=0.01)
    status, body, error = transport("/x", {})
    assert status is None and body is None
    assert "dummy-key-123" not in error


def test_only_one_strict_json_object_is_ok(spark):
    # made-up bodies, all but the first damaged on purpose
    good = '{"status": "OK", "results": [{"t": 1, "c": 2.5}]}'
    bodies = [good, good + good, good + " junk}", good.replace('"', "'"), good.replace("2.5", "NaN"),
              '{"status": "OK", "results": "[1, 2]"}']
    rows = spark.createDataFrame([(i, 200, b, None) for i, b in enumerate(bodies)],
                                 "response_id BIGINT, http_status INT, body STRING, error STRING")
    found = {r.response_id: r.outcome for r in payloads.triage_responses(bars=rows).collect()}
    assert found == {0: "ok", 1: "malformed", 2: "malformed", 3: "malformed", 4: "malformed", 5: "no_results"}


def test_flattening_bars_parses_no_body_in_a_filter(spark):
    responses = spark.createDataFrame(
        [], "response_id BIGINT, ticker STRING, http_status INT, body STRING, error STRING")
    plan = payloads.bar_records(responses)._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Filter" in line and "from_json" in line]
