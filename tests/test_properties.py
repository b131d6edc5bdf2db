"""Properties over generated inputs: cleaning is idempotent, conversion with
one rate per day keeps every bar, and reloading dimensions changes nothing."""

from __future__ import annotations

import datetime as dt
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tickwise.operators import cleaning, fx as fx_ops
from tickwise.plans.prices import converted_rows
from tickwise.plans.warehouse import PriceWarehouse

BARS = "date DATE, ticker STRING, o DOUBLE, h DOUBLE, l DOUBLE, c DOUBLE, v DOUBLE, vw DOUBLE"
FX = "date DATE, base_currency STRING, target_currency STRING, rate DOUBLE"
DAYS = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(6)]

maybe_price = st.one_of(st.none(), st.just(float("nan")), st.floats(-5, 500, allow_nan=False))
bar_rows = st.lists(st.tuples(st.one_of(st.none(), st.sampled_from(DAYS)),
                              st.one_of(st.none(), st.sampled_from(["A", "a", "B ", "C"])),
                              maybe_price, maybe_price, maybe_price, maybe_price,
                              maybe_price, maybe_price), max_size=25)
fx_rows = st.lists(st.tuples(st.one_of(st.none(), st.sampled_from(DAYS)),
                             st.sampled_from(["USD", "EUR", None]),
                             st.sampled_from(["EUR", "GBP", None]),
                             st.one_of(st.none(), st.sampled_from([0.0, 0.9, 0.91, -1.0]))),
                   max_size=25)
SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=bar_rows, rates=fx_rows)
def test_cleaning_twice_equals_cleaning_once(spark, rows, rates):
    bars = spark.createDataFrame(rows, BARS)
    once = cleaning.clean_bars(bars)
    assert sorted(map(repr, once.collect())) == sorted(map(repr, cleaning.clean_bars(once).collect()))
    fx = spark.createDataFrame(rates, FX)
    once_fx = cleaning.clean_fx(fx)
    assert (sorted(map(repr, once_fx.collect()))
            == sorted(map(repr, cleaning.clean_fx(once_fx).collect())))


@SETTINGS
@given(rows=bar_rows, day_rates=st.dictionaries(st.sampled_from(DAYS), st.floats(0.5, 2.0)))
def test_one_rate_per_day_keeps_every_bar(spark, rows, day_rates):
    bars = cleaning.clean_bars(spark.createDataFrame(rows, BARS))
    rates = spark.createDataFrame([(d, "USD", "EUR", r) for d, r in day_rates.items()], FX)
    converted = fx_ops.convert_prices(bars, rates)
    assert converted.count() == bars.count()
    for row in converted.collect():
        assert (row.converted_open is None) == (row.date not in day_rates)


@SETTINGS
@given(rows=bar_rows)
def test_reloading_dimensions_adds_nothing_and_keeps_keys(spark, rows):
    bars = cleaning.clean_bars(spark.createDataFrame(rows, BARS))
    rates = spark.createDataFrame([(DAYS[0], "USD", "EUR", 0.9)], FX)
    warehouse = PriceWarehouse(spark, tempfile.mkdtemp(prefix="wh-", dir="/tmp"))
    warehouse.create()
    converted = converted_rows(bars, rates, "EUR")
    warehouse.load_dimensions(converted)
    first = {n: sorted(map(repr, warehouse.table(n).collect()))
             for n in ("dim_date", "dim_ticker", "dim_currency")}
    warehouse.load_dimensions(converted)
    again = {n: sorted(map(repr, warehouse.table(n).collect()))
             for n in ("dim_date", "dim_ticker", "dim_currency")}
    assert first == again
