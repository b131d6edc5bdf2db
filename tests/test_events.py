"""Tracking-event operators checked against brute-force versions."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from tickwise.operators import events as ev
from tickwise.operators.dividends import total_return_index
from tickwise.sources.landed import read_table

EVENTS = ("event_id STRING, anon_id STRING, occurred_at TIMESTAMP, event_type STRING, "
          "campaign_id BIGINT, amount_micros BIGINT")
T0 = dt.datetime(2025, 10, 1)


def made_up_events(seed: int, visitors: int = 6, per_visitor: int = 40):
    # invented click streams with exact 30-minute gaps, equal instants and 7-day edges
    rnd = random.Random(seed)
    rows = []
    for v in range(visitors):
        t = T0 + dt.timedelta(minutes=rnd.randint(0, 600))
        for i in range(per_visitor):
            step = rnd.choice([0, 5, 30, 31, 60 * 24, 60 * 24 * 7, 60 * 24 * 7 + 1])
            t = t + dt.timedelta(minutes=step)
            kind = rnd.choice(["ad_click", "purchase", "page_view", "ad_impression"])
            campaign = rnd.choice([None, 1, 2, 3])
            amount = rnd.randint(1, 9) if kind == "purchase" else None
            rows.append((f"e{v}-{i:03d}", f"v{v}", t, kind, campaign, amount))
    return rows


@pytest.mark.parametrize("slice_minutes", [7, 60, 24 * 60])
def test_sessions_match_a_sequential_scan(spark, slice_minutes):
    rows = made_up_events(1)
    got = sorted((r.anon_id, r.session_start, r.session_end, r.events, r.first_campaign_id)
                 for r in ev.sessions(spark.createDataFrame(rows, EVENTS),
                                      slice_minutes=slice_minutes).collect())
    want = []
    for visitor in sorted({r[1] for r in rows}):
        mine = sorted((r for r in rows if r[1] == visitor), key=lambda r: (r[2], r[0]))
        current = [mine[0]]
        for prev, row in zip(mine, mine[1:]):
            if row[2] - prev[2] > dt.timedelta(minutes=30):
                want.append(current)
                current = []
            current.append(row)
        want.append(current)
    expected = []
    for s in want:
        with_campaign = [r for r in s if r[4] is not None]
        first = min(with_campaign, key=lambda r: (r[2], r[0]))[4] if with_campaign else None
        expected.append((s[0][1], s[0][2], s[-1][2], len(s), first))
    assert got == sorted(expected)


@pytest.mark.parametrize("slice_minutes", [60, 24 * 60, 3 * 24 * 60 + 7, 7 * 24 * 60])
def test_attribution_matches_a_search_over_all_clicks(spark, slice_minutes):
    rows = made_up_events(2, visitors=4, per_visitor=60)
    got = {r.event_id: (r.campaign_id, r.click_event_id) for r in
           ev.last_click_attribution(spark.createDataFrame(rows, EVENTS),
                                     slice_minutes=slice_minutes).collect()}
    want = {}
    for p in (r for r in rows if r[3] == "purchase"):
        clicks = [c for c in rows if c[3] == "ad_click" and c[4] is not None and c[1] == p[1]
                  and p[2] - dt.timedelta(days=7) <= c[2] <= p[2]]
        best = max(clicks, key=lambda c: (c[2], c[0])) if clicks else None
        want[p[0]] = (best[4], best[0]) if best else (None, None)
    assert got == want


def test_daily_users_stay_within_five_percent(spark, data_root):
    events = ev.ingest(read_table(spark, f"{data_root}/sf0.1", "track_events"))
    approx = ev.approx_daily_users(events)
    exact = (events.groupBy(F.to_date("occurred_at").alias("event_date"), "account_id")
             .agg(F.count_distinct("anon_id").alias("exact")))
    joined = approx.join(exact, ["event_date", "account_id"]).collect()
    assert len(joined) == approx.count() == exact.count()
    assert all(abs(r.users - r.exact) <= 0.05 * r.exact for r in joined)


def test_delay_quantiles_have_rank_error_below_one_percent(spark, data_root):
    events = read_table(spark, f"{data_root}/sf0.01", "track_events")
    got = {r.event_type: r for r in ev.approx_delay_quantiles(events).collect()}
    delays = (events.select("event_type", ev.delay_seconds().alias("d"))
              .groupBy("event_type").agg(F.sort_array(F.collect_list("d")).alias("ds")).collect())
    for row in delays:
        ds, n = row.ds, len(row.ds)

        def exact(rank: float) -> float:
            return ds[max(0, min(n - 1, math.ceil(rank * n) - 1))]

        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            value = getattr(got[row.event_type], name)
            assert exact(q - 0.01) <= value <= exact(q + 0.01)


def test_total_return_index_chains_closes_and_dividends(spark):
    bars = spark.createDataFrame(
        [("A", dt.date(2024, 1, d), c) for d, c in ((2, 10.0), (3, 11.0), (4, 0.0), (5, 12.0))]
        + [("B", dt.date(2024, 1, 2), 5.0), ("B", dt.date(2024, 1, 3), 5.0)],
        "ticker STRING, date DATE, c DOUBLE")
    divs = spark.createDataFrame(
        [("A", "USD", dt.date(2024, 1, 3), 0.5), ("A", "USD", dt.date(2024, 1, 3), 0.25),
         ("B", "EUR", dt.date(2024, 1, 3), 9.0), ("B", "USD", dt.date(2024, 1, 3), None)],
        "ticker STRING, currency STRING, ex_dividend_date DATE, cash_amount DOUBLE")
    got = {(r.ticker, r.date.day): r.tr_index for r in total_return_index(bars, divs).collect()}
    assert got[("A", 2)] == 100.0
    assert got[("A", 3)] == 100.0 * ((11.0 + 0.75) / 10.0)
    assert got[("A", 4)] == got[("A", 3)] * (0.0 / 11.0)
    assert got[("A", 5)] is None
    assert got[("B", 3)] == 100.0


def test_narrow_ingest_keeps_the_same_copy(spark):
    """Two made-up copies received at once: the greater row wins, whatever is asked for."""
    at = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
    rows = spark.createDataFrame(
        [("e", "a", at, at, 9), ("e", "b", at, at, 1)],
        "event_id STRING, anon_id STRING, occurred_at TIMESTAMP, received_at TIMESTAMP, "
        "campaign_id BIGINT")
    narrow = ev.ingest(rows, columns=["campaign_id"])
    assert narrow.columns == ["event_id", "occurred_at", "received_at", "campaign_id"]
    assert narrow.first().campaign_id == ev.ingest(rows).first().campaign_id == 1
