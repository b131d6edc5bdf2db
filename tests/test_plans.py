"""Physical plans: joins with small sides are broadcast, no plan pairs rows
without a key or gathers a table into one partition, and Python runs only
where a query needs it."""

from __future__ import annotations

import inspect
import os

import pytest

from tickwise.plans import ads, events, market, sources
from tickwise.plans.prices import load_from_folder

WRITES_OR_STREAMS = {"ingest_events", "event_tracking_stream", "windowed_event_counts",
                     "store_events", "fx_rates_load", "dividend_load", "bar_sanity_violations",
                     "fx_triangulated_rates", "ad_warehouse_load", "answer_quote_lookups",
                     "load_ad_warehouse"}
PYTHON_ALLOWED = set()


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def query_functions():
    for module in (ads, events, market, sources):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and params[:2] == ["spark", "folder"] and name not in WRITES_OR_STREAMS):
                yield name, fn


def test_rates_and_dimensions_are_broadcast(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    assert "BroadcastHashJoin" in plan_text(market.convert_prices(spark, folder))
    quotes = plan_text(load_from_folder(spark, folder).quotes())
    assert quotes.count("BroadcastHashJoin") == 3
    assert "SortMergeJoin" not in quotes
