"""Bars on one price basis and the strategy test, against direct computations."""

from __future__ import annotations

import datetime as dt
import math
from statistics import mean, median

import numpy as np

from tickwise.operators import rebasing
from tickwise.operators.bars import canonical_daily_bars

DAY = dt.date(2025, 1, 1)


def test_older_bars_follow_every_later_rebasing(spark):
    # (ticker, response, first day, last day, price basis); made up for this test
    fetched = [("A", 1, 0, 20, 1.0), ("A", 2, 10, 30, 0.5), ("A", 3, 28, 40, 0.25), ("A", 4, 25, 45, 0.1),
               ("B", 5, 0, 9, 1.0), ("B", 6, 4, 12, 1.005), ("a", 7, 0, 9, 3.0)]
    rows = []
    for ticker, response, first, last, basis in fetched:
        for d in range(first, last):
            c = 0.0 if (ticker, response, d) == ("A", 2, 15) else (100.0 + d) * basis
            rows.append((ticker, DAY + dt.timedelta(days=d), c, c, c, c, None if d == 3 else 10.0, None,
                         response, dt.datetime(2025, 6, 10 - response // 4)))  # ties go by response
    order = {r[8]: (r[9], r[8]) for r in rows}
    ratios = {}
    for ticker, response, *_ in fetched:
        found = []
        for row in rows:
            if row[8] == response and row[5] > 0:
                old = [(order[o[8]], o[5]) for o in rows
                       if o[:2] == row[:2] and o[5] > 0 and order[o[8]] < order[response]]
                found += [row[5] / max(old)[1]] if old else []
        if len(found) >= 5 and abs(median(found) - 1) > 0.01:
            ratios[ticker, response] = median(found)
    assert ratios
    newest = {}
    for row in rows:
        if row[:2] not in newest or order[row[8]] > order[newest[row[:2]][8]]:
            newest[row[:2]] = row
    expected = {key: math.prod(r for (t, o), r in ratios.items() if t == key[0] and order[o] > order[row[8]])
                for key, row in newest.items()}
    bars = spark.createDataFrame(rows, "ticker STRING, date DATE, o DOUBLE, h DOUBLE, l DOUBLE, c DOUBLE, v DOUBLE, "
                                       "vw DOUBLE, response_id BIGINT, fetched_at TIMESTAMP")
    got = rebasing.adjust_prices(canonical_daily_bars(bars), rebasing.response_ratios(bars)).collect()
    assert len(got) == len(expected)
    for r in got:
        factor, row = expected[r.ticker, r.date], newest[r.ticker, r.date]
        assert math.isclose(r.factor, factor) and math.isclose(r.c, row[5] * factor)
        assert r.v is None if row[6] is None else math.isclose(r.v, row[6] / factor)


def test_momentum_equals_a_direct_computation(spark):
    rng = np.random.default_rng(3)
    closes = {(f"T{t:02}", m): float(rng.uniform(5, 50)) for t in range(16) for m in range(14)
              if not (t == 3 and m == 9) and not (t > 10 and m < 5)}
    closes |= {("TIE", m): closes["T00", m] for m in range(14)}
    month = lambda m: dt.date(2024 + (m + 6) // 12, (m + 6) % 12 + 1, 28)
    rows = [(t, month(m), c) for (t, m), c in closes.items()]
    rows += [(t, day.replace(day=5), 1.0) for t, day, _ in rows] + [("T01", dt.date(2026, 1, 3), -1.0)]
    expected, value = [], 100.0
    for m in range(14):
        past = sorted((-(closes[t, m - 1] / closes[t, m - 7] - 1), t) for t in {t for t, _ in closes}
                      if (t, m - 1) in closes and (t, m - 7) in closes)
        if past:
            rets = [closes[t, m] / closes[t, m - 1] - 1 if (t, m) in closes else 0.0 for _, t in past]
            value *= 1 + mean(rets[:10])
            expected.append((month(m).strftime("%Y-%m"), len(past), min(10, len(past)), mean(rets), mean(rets[:10]), value))
    got = sorted(rebasing.momentum_backtest(spark.createDataFrame(rows, "ticker STRING, date DATE, c DOUBLE")).collect())
    assert len(got) == len(expected) > 5
    for a, b in zip(got, expected):
        assert a[:3] == b[:3] and np.allclose(a[3:], b[3:])
