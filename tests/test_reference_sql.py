"""Each query with reference SQL returns what DuckDB returns for that SQL,
on the small scale tables and on the copy with nulls and repeated rows."""

from __future__ import annotations

import os

import pytest

from tests.helpers import assert_same_rows, duckdb_rows, spark_rows
from tickwise.plans import ads, events, market, prices, sources
from tickwise.plans.reference_sql import REFERENCE_SQL
from tickwise.streaming import prices as price_streams

QUERIES = {
    "triage_responses": market.triage_responses,
    "flatten_daily_bars": market.flatten_daily_bars,
    "flatten_fx_series": market.flatten_fx_series,
    "flatten_fx_snapshot": market.flatten_fx_snapshot,
    "first_rates": market.first_rates,
    "flatten_dividends": market.flatten_dividends,
    "first_dividend": market.first_dividend,
    "summarize_responses": market.summarize_responses,
    "clean_bars": market.clean_bars,
    "clean_fx": market.clean_fx,
    "select_fx_pair": market.select_fx_pair,
    "convert_prices": market.convert_prices,
    "invert_fx": market.invert_fx,
    "conflicting_rates": market.conflicting_rates,
    "fx_cross_rates": market.fx_cross_rates,
    "fill_fx_gaps": market.fill_fx_gaps,
    "fx_volatility": market.fx_volatility,
    "earliest_bars": market.earliest_bars,
    "restrict_range_and_symbols": market.restrict_range_and_symbols,
    "canonical_daily_bars": market.canonical_daily_bars,
    "daily_returns": market.daily_returns,
    "moving_average_close": market.moving_average_close,
    "monthly_ohlc": market.monthly_ohlc,
    "latest_close": market.latest_close,
    "missing_trading_days": market.missing_trading_days,
    "bar_sanity_violations": market.bar_sanity_violations,
    "top_movers": market.top_movers,
    "converted_period_return": market.converted_period_return,
    "ticker_coverage": market.ticker_coverage,
    "dividend_yield": market.dividend_yield,
    "fx_rates_load": market.fx_rates_load,
    "dividend_load": market.dividend_load,
    "build_dim_date": prices.build_dim_date,
    "build_dim_ticker": prices.build_dim_ticker,
    "build_dim_currency": prices.build_dim_currency,
    "duplicate_keys": prices.duplicate_keys,
    "price_warehouse_load": prices.price_warehouse_load,
    "assign_surrogate_keys": prices.assign_surrogate_keys,
    "price_warehouse_incremental": price_streams.price_warehouse_incremental,
    "ad_latest_restatement": ads.ad_latest_restatement,
    "ad_hourly_to_daily": ads.ad_hourly_to_daily,
    "build_ad_star": ads.build_ad_star,
    "scd2_history": ads.scd2_history_query,
    "ad_attributes_on_fact": ads.ad_attributes_on_fact,
    "campaign_daily_kpis": ads.campaign_daily_kpis,
    "ad_warehouse_load": ads.ad_warehouse_load,
    "account_rollup": ads.account_rollup,
    "hourly_daily_reconciliation": ads.hourly_daily_reconciliation,
    "campaign_spend_pacing": ads.campaign_spend_pacing,
    "top_campaigns_by_spend": ads.top_campaigns_by_spend,
    "event_arrival_lateness": events.event_arrival_lateness,
    "campaign_funnel": events.campaign_funnel,
    "top_lookup_tickers": events.top_lookup_tickers,
    "event_sessions": events.event_sessions,
    "campaign_attribution": events.campaign_attribution,
    "enrich_events": events.enrich_events,
    "store_events": events.store_events,
    "ingest_events": events.ingest_events,
    "event_tracking_stream": events.event_tracking_stream,
    "answer_quote_lookups": events.answer_quote_lookups,
    "windowed_event_counts": events.windowed_event_counts,
    "backfill_plan": sources.backfill_plan,
    "flatfile_inventory": sources.flatfile_inventory,
    "backfill_gaps": sources.backfill_gaps,
    "response_health": sources.response_health,
}
FOLDERS = ["sf0.01", "odd"]


def test_every_reference_has_a_query():
    assert set(REFERENCE_SQL) <= set(QUERIES)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference_sql(spark, data_root, name, folder):
    path = os.path.join(data_root, folder)
    expected = duckdb_rows(path, REFERENCE_SQL[name])
    actual = spark_rows(QUERIES[name](spark, path))
    assert_same_rows(actual, expected)
