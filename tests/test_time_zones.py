"""Dates of instants are UTC dates whatever the session time zone."""

from __future__ import annotations

import os

import pytest

from tickwise.plans import ads, events, market, sources

QUERIES = {
    "flatten_daily_bars": market.flatten_daily_bars,
    "ad_hourly_to_daily": ads.ad_hourly_to_daily,
    "event_arrival_lateness": events.event_arrival_lateness,
    "approx_daily_users": events.approx_daily_users,
    "event_sessions": events.event_sessions,
    "response_health": sources.response_health,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_results_do_not_depend_on_the_session_zone(spark, data_root, name):
    folder = os.path.join(data_root, "sf0.01")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = QUERIES[name](spark, folder).collect()
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        new_york = QUERIES[name](spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert sorted(map(tuple, utc), key=repr) == sorted(map(tuple, new_york), key=repr)
