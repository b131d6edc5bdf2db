"""Cleaning, conversion and the FX operators."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from tickwise.operators import cleaning, fx as fx_ops

D1, D2, D3 = dt.date(2023, 1, 1), dt.date(2023, 1, 2), dt.date(2023, 1, 3)
FX = "date DATE, base_currency STRING, target_currency STRING, rate DOUBLE"
BARS = "date DATE, ticker STRING, o DOUBLE, h DOUBLE, l DOUBLE, c DOUBLE, v DOUBLE, vw DOUBLE"


def test_clean_bars_keeps_only_complete_rows(spark):
    df = spark.createDataFrame(
        [("2023-01-01", "AAPL", 100, 105, 99, 104.0, 1000), (None, "AAPL", 101, 106, 100, 105.0, 1000),
         ("2023-01-03", None, 102, 107, 101, None, 1000)],
        "date STRING, ticker STRING, o BIGINT, h BIGINT, l BIGINT, c DOUBLE, v BIGINT")
    rows = cleaning.clean_bars(df.withColumn("vw", df.v * 0.0)).collect()
    assert [r.date for r in rows] == [D1]


def test_nan_counts_as_missing(spark):
    df = spark.createDataFrame([(D1, "A", 1.0, 1.0, 1.0, float("nan"), 1.0, 1.0),
                                (D1, "B", 1.0, 1.0, 1.0, 1.0, float("nan"), 1.0)], BARS)
    rows = cleaning.clean_bars(df).collect()
    assert [(r.ticker, r.v) for r in rows] == [("B", None)]
    assert cleaning.clean_bars(cleaning.clean_bars(df)).collect() == rows


def test_clean_fx_drops_incomplete_rows_and_exact_repeats(spark):
    df = spark.createDataFrame(
        [(D1, "USD", "EUR", 0.93), (D2, "USD", None, 0.94), (None, "USD", "EUR", None),
         (D1, "USD", "EUR", 0.93), (D1, "USD", "EUR", 0.91)], FX)
    rows = sorted(tuple(r) for r in cleaning.clean_fx(df).collect())
    assert rows == [(D1, "USD", "EUR", 0.91), (D1, "USD", "EUR", 0.93)]


def test_conversion_multiplies_each_price_by_the_days_rate(spark):
    bars = spark.createDataFrame([(D1, "AAPL", 100.0, 120.0, 95.0, 110.0, None, None),
                                  (D2, "AAPL", 200.0, 220.0, 195.0, 210.0, None, None)], BARS)
    rates = spark.createDataFrame([(D1, "USD", "EUR", 0.9), (D2, "USD", "EUR", 0.95),
                                   (D1, "CHF", "EUR", 1.5)], FX)
    rows = {r.date: r for r in fx_ops.convert_prices(bars, rates, "EUR").collect()}
    assert rows[D1].converted_open == pytest.approx(90.0)
    assert rows[D2].converted_close == pytest.approx(199.5)
    assert rows[D1].converted_low == pytest.approx(85.5)


def test_a_day_without_rate_keeps_the_bar_with_null_prices_and_rate_one(spark):
    bars = spark.createDataFrame([(D3, "AAPL", 1.0, 1.0, 1.0, 1.0, 5.0, 1.0)], BARS)
    rates = spark.createDataFrame([(D1, "USD", "EUR", 0.9)], FX)
    row = fx_ops.convert_prices(bars, rates).first()
    assert row.rate == 1.0 and row.converted_open is None and row.converted_close is None


def test_several_rates_on_a_day_repeat_the_bar(spark):
    bars = spark.createDataFrame([(D1, "AAPL", 1.0, 1.0, 1.0, 1.0, 5.0, 1.0)], BARS)
    rates = cleaning.clean_fx(spark.createDataFrame(
        [(D1, "USD", "EUR", 0.90), (D1, "USD", "EUR", 0.90), (D1, "USD", "EUR", 0.91)], FX))
    assert fx_ops.convert_prices(bars, rates).count() == 2


def test_invert_twice_returns_the_rates_and_zero_gives_null(spark):
    df = spark.createDataFrame([(D1, "USD", "EUR", 0.93), (D1, "USD", "XXX", 0.0)], FX)
    once = {r.target_currency: r.rate for r in fx_ops.invert_fx(df).collect()}
    assert once["USD"] in (1 / 0.93, None) and None in once.values()
    twice = {r.target_currency: r.rate for r in fx_ops.invert_fx(fx_ops.invert_fx(df)).collect()}
    assert twice["EUR"] == pytest.approx(0.93)


def test_fill_fx_gaps_matches_a_brute_force_search(spark):
    # made-up rates with gaps of several lengths and a repeated day
    rate_days = {D1: [0.9], dt.date(2023, 1, 5): [0.91, 0.92], dt.date(2023, 1, 20): [0.95]}
    rows = [(d, "USD", "EUR", r) for d, rs in rate_days.items() for r in rs]
    rates = spark.createDataFrame(rows, FX)
    bar_days = [D1 + dt.timedelta(days=i) for i in range(0, 30, 2)]
    bars = spark.createDataFrame([(d,) for d in bar_days], "date DATE")
    got = sorted(tuple(r) for r in fx_ops.fill_fx_gaps(bars, rates, max_age_days=7).collect())
    want = []
    for x in bar_days:
        near = [d for d in rate_days if x - dt.timedelta(days=7) <= d <= x]
        if near:
            d = max(near)
            want += [(x, d, r) for r in rate_days[d]]
        else:
            want.append((x, None, None))
    assert got == sorted(want, key=lambda t: (t[0], t[1] or D1, t[2] or 0))


def test_cross_rates_divide_the_two_usd_quotes(spark):
    df = spark.createDataFrame([(D1, "USD", "EUR", 0.9), (D1, "USD", "GBP", 0.8),
                                (D1, "USD", "JPY", 0.0)], FX)
    rows = {(r.base_currency, r.target_currency): r.rate
            for r in fx_ops.fx_cross_rates(df).collect()}
    assert rows == {("EUR", "GBP"): pytest.approx(0.8 / 0.9), ("GBP", "EUR"): pytest.approx(0.9 / 0.8)}


def test_triangulated_rates_reach_every_connected_pair(spark):
    # a made-up chain A-B-C-D with one inverted quote and an isolated pair E-F
    quotes = [(D1, "A", "B", 2.0), (D1, "C", "B", 4.0), (D1, "C", "D", 3.0), (D1, "E", "F", 5.0)]
    got = {(r.base_currency, r.target_currency): (r.rate, r.hops)
           for r in fx_ops.fx_triangulated_rates(spark.createDataFrame(quotes, FX)).collect()}
    graph: dict[str, dict[str, float]] = {}
    for _, b, t, r in quotes:
        graph.setdefault(b, {})[t] = r
        graph.setdefault(t, {})[b] = 1 / r
    want = {}
    for start in graph:
        seen, frontier = {start: (1.0, 0)}, [start]
        while frontier:
            nxt = []
            for node in frontier:
                for other, r in graph[node].items():
                    if other not in seen:
                        seen[other] = (seen[node][0] * r, seen[node][1] + 1)
                        nxt.append(other)
            frontier = nxt
        want.update({(start, k): v for k, v in seen.items() if k != start})
    assert set(got) == set(want)
    for pair, (rate, hops) in want.items():
        assert got[pair][1] == hops and math.isclose(got[pair][0], rate, rel_tol=1e-12)


def test_earliest_bars_keep_every_row_tied_on_the_boundary(spark):
    rows = [(D1, "A", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0)] * 2 + [(D2, "A", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0)] * 2
    rows += [(D3, "A", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0), (D1, "a", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, BARS)
    kept = cleaning.earliest_bars(df, n=3).collect()
    assert sorted((r.ticker, r.date) for r in kept) == [("A", D1), ("A", D1), ("A", D2), ("A", D2),
                                                        ("a", D1)]


def test_restriction_is_exact_and_inclusive(spark):
    df = spark.createDataFrame([(D1, "A", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0),
                                (D3, "A", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0),
                                (D1, "a", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0)], BARS)
    assert cleaning.restrict_range_and_symbols(df, ["A"], "2023-01-01", "2023-01-03").count() == 2
    assert cleaning.restrict_range_and_symbols(df, [], "2023-01-01", "2023-01-03").count() == 0
    assert cleaning.restrict_range_and_symbols(df, ["A"], "2023-01-03", "2023-01-01").count() == 0


def test_strict_date_parsing_fails_where_lenient_parsing_gives_null(spark):
    from tickwise.functions import parse_date, parse_date_strict

    df = spark.createDataFrame([("2024-02-30",)], "d STRING")
    assert df.select(parse_date("d")).first()[0] is None
    with pytest.raises(Exception):
        df.select(parse_date_strict("d")).collect()


def test_conversion_may_take_the_latest_rate_within_a_maximum_age(spark):
    bars = spark.createDataFrame([(D3, "AAPL", 10.0, 10.0, 10.0, 10.0, 5.0, 1.0),
                                  (dt.date(2023, 1, 20), "AAPL", 10.0, 10.0, 10.0, 10.0, 5.0, 1.0)],
                                 BARS)
    rates = spark.createDataFrame([(D1, "USD", "EUR", 0.9)], FX)
    rows = {r.date: r for r in fx_ops.convert_prices(bars, rates, max_rate_age_days=7).collect()}
    assert rows[D3].converted_open == pytest.approx(9.0) and rows[D3].rate == 0.9
    assert rows[dt.date(2023, 1, 20)].converted_open is None
    assert rows[dt.date(2023, 1, 20)].rate == 1.0
