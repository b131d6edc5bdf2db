"""Reports compared with brute-force versions on small made-up tables."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from tickwise.operators import bars as bar_ops
from tickwise.operators import risk
from tickwise.operators.events import acquisition, signup_retention
from tickwise.plans.campaign_returns import campaign_returns

DAY = dt.date(2024, 12, 1)


def test_closest_peers_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    market = rng.normal(size=90)
    series = {f"T{i:02}": market * (i % 4) + rng.normal(size=90) for i in range(14)}
    series["COPY"] = series["T01"]          # ties with T01 for every other ticker
    series["FLAT"] = np.zeros(90)           # constant: no peers
    rows = [(name, DAY + dt.timedelta(days=d), float(r)) for name, values in series.items()
            for d, r in enumerate(values) if not (name == "T02" and d < 31)
            and not (name == "T03" and d % 5 == 0)]
    have = {}
    for name, day, ret in rows:
        have.setdefault(name, {})[day] = ret
    expected = {}
    for a in have:
        found = []
        for b in have:
            common = sorted(set(have[a]) & set(have[b]))
            x, y = ([have[n][d] for d in common] for n in (a, b))
            if a != b and len(common) >= 60 and len(set(x)) > 1 and len(set(y)) > 1:
                found.append((-round(float(np.corrcoef(x, y)[0, 1]), 9), b, len(common)))
        for rank, (r, peer, common) in enumerate(sorted(found)[:5], 1):
            expected[a, rank] = (peer, -r, common)
    table = spark.createDataFrame(rows, "ticker STRING, date DATE, ret DOUBLE")
    got = {(r.ticker, r.rank): (r.peer, round(r.correlation, 9), r.common_dates)
           for r in risk.closest_peers(table, block_tickers=4).collect()}
    assert got == expected and "T02" not in {a for a, _ in got}


def test_yearly_risk_equals_brute_force(spark):
    closes = {"A": [10, 12, 9, 9, 11, 0, 8, 7], "B": [5, 5, 6, 7, 8, 9, 10, 11], "C": [3]}
    rows = [(t, dt.date(2024, 12, 28) + dt.timedelta(days=i), float(c))
            for t, values in closes.items() for i, c in enumerate(values)]
    bars = spark.createDataFrame(rows, "ticker STRING, date DATE, c DOUBLE")
    returns = {t: {i: v[i] / v[i - 1] - 1 for i in range(1, len(v)) if v[i] > 0 and v[i - 1] > 0}
               for t, v in closes.items()}
    days = {i: np.mean([r[i] for r in returns.values() if i in r]) for i in range(1, 8)}
    got = {(r.ticker, r.year): r for r in
           risk.yearly_risk(bars, bar_ops.daily_returns(bars)).collect()}
    assert set(got) == {("A", 2024), ("A", 2025), ("B", 2024), ("B", 2025)} - {
        (t, y) for t in "AB" for y, part in ((2024, range(4)), (2025, range(4, 8)))
        if sum(i in returns[t] for i in part) < 2}
    for (ticker, year), row in got.items():
        part = range(4) if year == 2024 else range(4, 8)
        own = [i for i in part if i in returns[ticker]]
        r, m = [returns[ticker][i] for i in own], [days[i] for i in own]
        assert row.n_returns == len(own)
        assert row.volatility == pytest.approx(np.std(r, ddof=1) * math.sqrt(252))
        assert row.beta == pytest.approx(np.cov(r, m)[0, 1] / np.var(m, ddof=1))
        positive = [c for i, c in enumerate(closes[ticker]) if i in part and c > 0]
        assert row.max_drawdown == pytest.approx(
            max(1 - c / max(positive[:i + 1]) for i, c in enumerate(positive)))


def test_retention_counts_first_signups_by_utc_week(spark):
    def at(day, hour=12):  # day 1 is Monday, 2 June 2025
        return dt.datetime(2025, 6, 1, hour, tzinfo=dt.timezone.utc) + dt.timedelta(days=day)

    rows = [("v", "page_view", at(-3)), ("v", "signup", at(7, 23)), ("v", "signup", at(8, 0)),
            ("v", "page_view", at(22)), ("w", "signup", at(1, 0)), ("w", "page_view", at(2)),
            ("x", "page_view", at(1)), (None, "signup", at(1))]
    events = spark.createDataFrame(rows, "anon_id STRING, event_type STRING, occurred_at TIMESTAMP")
    got = {tuple(r) for r in signup_retention(events).collect()}
    monday = dt.date(2025, 6, 2)
    assert got == {(monday, 0, 2, 2, 1.0), (monday, 1, 2, 1, 0.5), (monday, 3, 2, 1, 0.5)}


def test_campaign_returns_use_the_latest_rate_of_seven_days(spark):
    spend = spark.createDataFrame(
        [(1, dt.date(2025, 1, 8), 2_000_000, "EUR"), (1, dt.date(2025, 1, 9), 5_000_000, "EUR"),
         (1, dt.date(2025, 1, 9), 3_000_000, "USD"), (2, dt.date(2025, 1, 3), 1_000_000, None)],
        "campaign_id BIGINT, stat_date DATE, spend_micros BIGINT, currency STRING")
    fx = spark.createDataFrame(
        [(dt.date(2025, 1, 1), "USD", "EUR", 0.5), (dt.date(2025, 1, 1), "USD", "EUR", 0.4),
         (dt.date(2025, 1, 2), "USD", "EUR", -1.0), (dt.date(2025, 1, 9), "EUR", "USD", 2.0)],
        "date DATE, base_currency STRING, target_currency STRING, rate DOUBLE")
    bought = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)
    purchases = spark.createDataFrame(
        [(1, bought, 4_000_000), (1, bought, None), (None, bought, 9)],
        "campaign_id BIGINT, occurred_at TIMESTAMP, amount_micros BIGINT")
    names = spark.createDataFrame([(1, "Spring")], "campaign_id BIGINT, campaign_name STRING")
    got = {tuple(r) for r in campaign_returns(spend, fx, purchases, names).collect()}
    assert got == {(1, "2025-01", "Spring", 7.0, 1, 0, 0.0, 0.0),
                   (1, "2025-02", "Spring", 0.0, 0, 2, 4.0, None),
                   (2, "2025-01", None, 0.0, 1, 0, 0.0, None)}


def test_visitors_count_once_with_the_source_of_their_first_event(spark):
    monday = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)
    at = lambda days, seconds=0: monday + dt.timedelta(days=days, seconds=seconds)
    page = "https://shop.example/a"
    rows = [  # made-up events
        ("b", "v1", "page_view", at(0), page + "?utm_source=late", None, None),
        ("a", "v1", "page_view", at(0), page + "?x=1&utm_source=News%20A&utm_source=b#utm_source=c", "https://r.example/", None),
        ("c", "v1", "purchase", at(30), page, None, 5),
        ("d", "v1", "purchase", at(30, 1), page, None, 7),
        ("e", "v2", "signup", at(0, -1), page + "?utm_source=&y=2", "https://me@Search.Example:8080/q?a=b", None),
        ("f", "v2", "purchase", at(3), page, None, None),
        ("g", "v2", "purchase", at(4), page, None, 9),
        ("h", "v3", "page_view", at(6), page + "?my_utm_source=x", "", None),
        ("i", "v4", "page_view", at(7), None, None, None)]
    events = spark.createDataFrame(rows, "event_id STRING, anon_id STRING, event_type STRING, occurred_at TIMESTAMP, "
                                         "page_url STRING, referrer STRING, amount_micros BIGINT")
    day = lambda days: (monday + dt.timedelta(days=days)).date()
    assert {tuple(r) for r in acquisition(events).collect()} == {
        (day(0), "news%20a", 1, 0, 1, 5), (day(-7), "search.example", 1, 1, 1, 9),
        (day(0), "direct", 1, 0, 0, 0), (day(7), "direct", 1, 0, 0, 0)}
