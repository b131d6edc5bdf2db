"""Reference SQL (DuckDB dialect) stating what the queries return.

Each constant is one complete statement over the landed tables registered as
views under their own names.  The tests run them with DuckDB and compare the
results with the Spark queries.  Shared steps (triage, flattening, cleaning,
ingest rules) are common table expressions reused by several statements.
"""

from __future__ import annotations

# ---------------------------------------------------------------- shared steps

_JSON_OBJECT = ("CASE WHEN json_valid(body) THEN CASE WHEN json_type(body::JSON) = 'OBJECT' "
                "THEN body::JSON END END")

BAR_TRIAGE_CTE = f"""
bars_parsed AS (
  SELECT response_id, ticker, fetched_at, http_status, error, {_JSON_OBJECT} AS j
  FROM bar_responses
),
bars_labelled AS (
  SELECT *, CASE WHEN http_status IS NULL THEN 'transport_error'
                 WHEN http_status <> 200 THEN 'http_error'
                 WHEN j IS NULL THEN 'malformed'
                 WHEN coalesce(json_type(j, '$.results'), '') <> 'ARRAY'
                      OR json_array_length(j, '$.results') = 0 THEN 'no_results'
                 ELSE 'ok' END AS outcome
  FROM bars_parsed
)"""

FX_TRIAGE_CTE = f"""
fx_parsed AS (
  SELECT response_id, endpoint, base, http_status, error, {_JSON_OBJECT} AS j
  FROM fx_responses
),
fx_labelled AS (
  SELECT *, CASE WHEN http_status IS NULL THEN 'transport_error'
                 WHEN http_status <> 200 THEN 'http_error'
                 WHEN j IS NULL THEN 'malformed'
                 WHEN coalesce(json_type(j, '$.rates'), '') <> 'OBJECT'
                      OR len(json_keys(j, '$.rates')) = 0 THEN 'no_results'
                 ELSE 'ok' END AS outcome
  FROM fx_parsed
)"""

DIVIDEND_TRIAGE_CTE = f"""
div_parsed AS (
  SELECT response_id, http_status, error, {_JSON_OBJECT} AS j FROM dividend_responses
),
div_labelled AS (
  SELECT *, CASE WHEN http_status IS NULL THEN 'transport_error'
                 WHEN http_status <> 200 THEN 'http_error'
                 WHEN j IS NULL THEN 'malformed'
                 WHEN coalesce(json_type(j, '$.results'), '') <> 'ARRAY'
                      OR json_array_length(j, '$.results') = 0 THEN 'no_results'
                 ELSE 'ok' END AS outcome
  FROM div_parsed
)"""

BAR_ROWS_CTE = BAR_TRIAGE_CTE + """,
bar_elements AS (
  SELECT response_id, ticker, fetched_at,
         unnest(from_json(json_extract(j, '$.results'),
                '[{"t":"BIGINT","o":"DOUBLE","h":"DOUBLE","l":"DOUBLE","c":"DOUBLE","v":"DOUBLE","vw":"DOUBLE"}]')) AS r
  FROM bars_labelled WHERE outcome = 'ok'
),
bar_rows AS (
  SELECT response_id, DATE '1970-01-01' + CAST(floor(r.t / 86400000) AS INTEGER) AS date,
         ticker, r.o AS o, r.h AS h, r.l AS l, r.c AS c, r.v AS v, r.vw AS vw, fetched_at
  FROM bar_elements
),
clean_bar_rows AS (
  SELECT * FROM bar_rows
  WHERE date IS NOT NULL AND ticker IS NOT NULL AND o IS NOT NULL AND h IS NOT NULL
    AND l IS NOT NULL AND c IS NOT NULL
    AND NOT isnan(o) AND NOT isnan(h) AND NOT isnan(l) AND NOT isnan(c)
),
clean_bars AS (
  SELECT date, ticker, o, h, l, c, CASE WHEN isnan(v) THEN NULL ELSE v END AS v,
         CASE WHEN isnan(vw) THEN NULL ELSE vw END AS vw
  FROM clean_bar_rows
),
canonical AS (
  SELECT ticker, date, o, h, l, c, v, vw, response_id FROM clean_bar_rows
  QUALIFY row_number() OVER (PARTITION BY ticker, date
                             ORDER BY fetched_at DESC, response_id DESC) = 1
)"""

FX_ROWS_CTE = FX_TRIAGE_CTE + """,
fx_days AS (
  SELECT response_id, coalesce(json_extract_string(j, '$.base'), base) AS base_currency,
         d.key AS day, d.value AS per_currency
  FROM fx_labelled, json_each(json_extract(j, '$.rates')) AS d
  WHERE endpoint = 'timeseries' AND outcome = 'ok'
),
fx_series AS (
  SELECT response_id, TRY_CAST(day AS DATE) AS date, base_currency,
         c.key AS target_currency, TRY_CAST(c.value::VARCHAR AS DOUBLE) AS rate
  FROM fx_days, json_each(per_currency) AS c
),
clean_fx AS (
  SELECT DISTINCT date, base_currency, target_currency, rate FROM fx_series
  WHERE date IS NOT NULL AND base_currency IS NOT NULL AND target_currency IS NOT NULL
    AND rate IS NOT NULL AND NOT isnan(rate)
)"""

MARKET_CTE = "WITH " + BAR_ROWS_CTE + "," + FX_ROWS_CTE[1:]

INGEST_CTE = """
WITH on_time AS (
  SELECT * FROM track_events
  WHERE epoch_us(received_at) - epoch_us(occurred_at) <= 21600000000
),
ingested AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY event_id
      ORDER BY received_at, account_id DESC NULLS LAST, anon_id DESC NULLS LAST, user_id DESC NULLS LAST, event_type DESC NULLS LAST, occurred_at DESC NULLS LAST, received_at DESC NULLS LAST, campaign_id DESC NULLS LAST, ticker DESC NULLS LAST, quote_date DESC NULLS LAST, currency DESC NULLS LAST, page_url DESC NULLS LAST, referrer DESC NULLS LAST, user_agent DESC NULLS LAST, ip DESC NULLS LAST, email DESC NULLS LAST, amount_micros DESC NULLS LAST, props DESC NULLS LAST) AS rn
    FROM on_time)
  WHERE rn = 1
)"""

ADS_CTE = """
WITH restated AS (
  SELECT account_id, subaccount_id, campaign_id, hour_start, impressions, clicks, conversions,
         spend_micros, conversion_value_micros, currency, bid_micros, label, loaded_at
  FROM ad_hourly
  QUALIFY row_number() OVER (
    PARTITION BY campaign_id, hour_start
    ORDER BY loaded_at DESC NULLS LAST, impressions DESC NULLS LAST, clicks DESC NULLS LAST,
             spend_micros DESC NULLS LAST, conversions DESC NULLS LAST,
             conversion_value_micros DESC NULLS LAST, bid_micros DESC NULLS LAST,
             label DESC NULLS LAST, account_id DESC NULLS LAST, subaccount_id DESC NULLS LAST,
             currency DESC NULLS LAST) = 1
),
hourly_days AS (
  SELECT campaign_id, CAST(hour_start AT TIME ZONE 'UTC' AS DATE) AS stat_date,
         max(account_id) AS account_id, max(subaccount_id) AS subaccount_id,
         sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
         sum(conversions)::BIGINT AS conversions, sum(spend_micros)::BIGINT AS spend_micros,
         sum(conversion_value_micros)::BIGINT AS conversion_value_micros,
         max(currency) AS currency
  FROM restated GROUP BY ALL
),
daily_latest AS (
  SELECT * FROM ad_daily
  QUALIFY row_number() OVER (
    PARTITION BY campaign_id, stat_date
    ORDER BY loaded_at DESC NULLS LAST, impressions DESC NULLS LAST, clicks DESC NULLS LAST,
             conversions DESC NULLS LAST, spend_micros DESC NULLS LAST,
             conversion_value_micros DESC NULLS LAST, account_id DESC NULLS LAST,
             subaccount_id DESC NULLS LAST, currency DESC NULLS LAST) = 1
),
days AS (
  SELECT coalesce(d.campaign_id, h.campaign_id) AS campaign_id,
         coalesce(d.stat_date, h.stat_date) AS stat_date,
         CASE WHEN d.campaign_id IS NOT NULL THEN d.account_id ELSE h.account_id END AS account_id,
         CASE WHEN d.campaign_id IS NOT NULL THEN d.subaccount_id ELSE h.subaccount_id END
           AS subaccount_id,
         CASE WHEN d.campaign_id IS NOT NULL THEN d.impressions ELSE h.impressions END
           AS impressions,
         CASE WHEN d.campaign_id IS NOT NULL THEN d.clicks ELSE h.clicks END AS clicks,
         CASE WHEN d.campaign_id IS NOT NULL THEN d.conversions ELSE h.conversions END
           AS conversions,
         CASE WHEN d.campaign_id IS NOT NULL THEN d.spend_micros ELSE h.spend_micros END
           AS spend_micros,
         CASE WHEN d.campaign_id IS NOT NULL THEN d.conversion_value_micros
              ELSE h.conversion_value_micros END AS conversion_value_micros,
         CASE WHEN d.campaign_id IS NOT NULL THEN d.currency ELSE h.currency END AS currency,
         CASE WHEN d.campaign_id IS NOT NULL THEN 'daily' ELSE 'hourly' END AS source
  FROM hourly_days h FULL OUTER JOIN daily_latest d
    ON h.campaign_id = d.campaign_id AND h.stat_date = d.stat_date
),
history AS (
  SELECT campaign_id, CAST(row_number() OVER w AS INTEGER) AS version,
         changed_at AS valid_from, lead(changed_at) OVER w AS valid_to,
         status, bid_micros, label, campaign_name,
         lead(changed_at) OVER w IS NULL AS is_current
  FROM (
    SELECT *, lag(change_id) OVER p AS prev_id,
           lag(status) OVER p AS p_status, lag(bid_micros) OVER p AS p_bid,
           lag(label) OVER p AS p_label, lag(campaign_name) OVER p AS p_name
    FROM (SELECT DISTINCT change_id, campaign_id, changed_at, status, bid_micros, label,
                          campaign_name FROM campaign_changes)
    WINDOW p AS (PARTITION BY campaign_id ORDER BY changed_at, change_id))
  WHERE prev_id IS NULL OR status IS DISTINCT FROM p_status OR bid_micros IS DISTINCT FROM p_bid
     OR label IS DISTINCT FROM p_label OR campaign_name IS DISTINCT FROM p_name
  WINDOW w AS (PARTITION BY campaign_id ORDER BY changed_at, change_id)
),
campaigns AS (
  SELECT coalesce(n.campaign_id, d.campaign_id) AS campaign_id, n.campaign_name,
         coalesce(n.subaccount_id, d.subaccount_id) AS subaccount_id, n.subaccount_name,
         coalesce(n.account_id, d.account_id) AS account_id, n.account_name
  FROM (SELECT campaign_id, campaign_name, subaccount_name, account_name, subaccount_id,
               account_id
        FROM ad_hourly
        QUALIFY row_number() OVER (PARTITION BY campaign_id
                                   ORDER BY loaded_at DESC, campaign_name DESC,
                                            subaccount_name DESC, account_name DESC,
                                            subaccount_id DESC, account_id DESC) = 1) n
  FULL OUTER JOIN (SELECT campaign_id, max(subaccount_id) AS subaccount_id,
                          max(account_id) AS account_id FROM ad_daily GROUP BY 1) d
    ON n.campaign_id = d.campaign_id
)"""

# ---------------------------------------------------------------- responses

TRIAGE_RESPONSES_SQL = ("WITH " + BAR_TRIAGE_CTE + "," + FX_TRIAGE_CTE[1:] + ","
                        + DIVIDEND_TRIAGE_CTE[1:] + """
SELECT 'bars' AS source, response_id, outcome, error FROM bars_labelled
UNION ALL SELECT 'fx', response_id, outcome, error FROM fx_labelled
UNION ALL SELECT 'dividends', response_id, outcome, error FROM div_labelled""")

FLATTEN_DAILY_BARS_SQL = "WITH " + BAR_ROWS_CTE + """
SELECT response_id, date, ticker, o, h, l, c, v, vw FROM bar_rows"""

FLATTEN_FX_SERIES_SQL = "WITH " + FX_ROWS_CTE + """
SELECT response_id, date, base_currency, target_currency, rate FROM fx_series"""

FLATTEN_FX_SNAPSHOT_SQL = "WITH " + FX_TRIAGE_CTE + """
SELECT response_id, TRY_CAST(json_extract_string(j, '$.date') AS DATE) AS date,
       coalesce(json_extract_string(j, '$.base'), base) AS base_currency,
       r.key AS target_currency, TRY_CAST(r.value::VARCHAR AS DOUBLE) AS rate
FROM fx_labelled, json_each(json_extract(j, '$.rates')) AS r
WHERE endpoint = 'latest' AND outcome = 'ok'"""

FIRST_RATES_SQL = "WITH " + FX_TRIAGE_CTE + """
SELECT response_id, CAST(r.rowid AS INTEGER) AS position, r.key AS target_currency,
       TRY_CAST(r.value::VARCHAR AS DOUBLE) AS rate
FROM fx_labelled, json_each(json_extract(j, '$.rates')) AS r
WHERE endpoint = 'latest' AND outcome = 'ok' AND r.rowid < 5"""

_DIVIDEND_FIELDS = """
       json_extract_string(r.value, '$.id') AS id,
       json_extract_string(r.value, '$.ticker') AS ticker,
       TRY_CAST(json_extract_string(r.value, '$.cash_amount') AS DOUBLE) AS cash_amount,
       json_extract_string(r.value, '$.currency') AS currency,
       json_extract_string(r.value, '$.dividend_type') AS dividend_type,
       TRY_CAST(json_extract_string(r.value, '$.frequency') AS INTEGER) AS frequency,
       TRY_CAST(json_extract_string(r.value, '$.declaration_date') AS DATE) AS declaration_date,
       TRY_CAST(json_extract_string(r.value, '$.ex_dividend_date') AS DATE) AS ex_dividend_date,
       TRY_CAST(json_extract_string(r.value, '$.record_date') AS DATE) AS record_date,
       TRY_CAST(json_extract_string(r.value, '$.pay_date') AS DATE) AS pay_date"""

FLATTEN_DIVIDENDS_SQL = "WITH " + DIVIDEND_TRIAGE_CTE + """
SELECT response_id, CAST(r.rowid AS INTEGER) AS position,""" + _DIVIDEND_FIELDS + """
FROM div_labelled, json_each(json_extract(j, '$.results')) AS r
WHERE outcome = 'ok'"""

FIRST_DIVIDEND_SQL = "WITH " + DIVIDEND_TRIAGE_CTE + """
SELECT response_id, json_extract_string(j, '$.results[0].ticker') AS ticker,
       TRY_CAST(json_extract_string(j, '$.results[0].cash_amount') AS DOUBLE) AS cash_amount,
       TRY_CAST(json_extract_string(j, '$.results[0].ex_dividend_date') AS DATE)
         AS ex_dividend_date,
       TRY_CAST(json_extract_string(j, '$.results[0].pay_date') AS DATE) AS pay_date
FROM div_labelled WHERE outcome = 'ok'"""

SUMMARIZE_RESPONSES_SQL = "WITH " + BAR_TRIAGE_CTE + "," + DIVIDEND_TRIAGE_CTE[1:] + """,
responses AS (
  SELECT 'bars' AS source, b.response_id, b.http_status, b.j FROM bars_labelled b
  UNION ALL SELECT 'dividends', d.response_id, d.http_status, d.j FROM div_labelled d
)
SELECT source, response_id, http_status,
       CASE WHEN j IS NOT NULL THEN json_extract_string(j, '$.status') END AS status,
       CASE WHEN j IS NOT NULL THEN coalesce(json_extract_string(j, '$.request_id'), 'N/A')
            ELSE 'N/A' END AS request_id,
       CAST(CASE WHEN j IS NOT NULL AND json_type(j, '$.results') = 'ARRAY'
                 THEN json_array_length(j, '$.results') ELSE 0 END AS INTEGER) AS result_count
FROM responses"""

# ---------------------------------------------------------------- cleaning and FX

CLEAN_BARS_SQL = MARKET_CTE + "\nSELECT date, ticker, o, h, l, c, v, vw FROM clean_bars"

CLEAN_FX_SQL = "WITH " + FX_ROWS_CTE + "\nSELECT date, base_currency, target_currency, rate FROM clean_fx"

SELECT_FX_PAIR_SQL = "WITH " + FX_ROWS_CTE + """
SELECT date, rate FROM clean_fx WHERE base_currency = 'USD' AND target_currency = 'EUR'"""

CONVERT_PRICES_SQL = MARKET_CTE + """
SELECT b.date, b.ticker, b.o, b.h, b.l, b.c, b.v, b.vw, coalesce(p.rate, 1.0) AS rate,
       b.o * p.rate AS converted_open, b.c * p.rate AS converted_close,
       b.h * p.rate AS converted_high, b.l * p.rate AS converted_low
FROM clean_bars b
LEFT JOIN (SELECT date, rate FROM clean_fx
           WHERE base_currency = 'USD' AND target_currency = 'EUR') p ON b.date = p.date"""

INVERT_FX_SQL = "WITH " + FX_ROWS_CTE + """
SELECT date, target_currency AS base_currency, base_currency AS target_currency,
       CASE WHEN rate = 0 THEN NULL ELSE 1.0 / rate END AS rate
FROM clean_fx"""

CONFLICTING_RATES_SQL = "WITH " + FX_ROWS_CTE + """
SELECT date, base_currency, target_currency, count(DISTINCT rate) AS n_rates,
       min(rate) AS min_rate, max(rate) AS max_rate
FROM clean_fx GROUP BY ALL HAVING count(DISTINCT rate) >= 2"""

FX_CROSS_RATES_SQL = "WITH " + FX_ROWS_CTE + """,
q AS (SELECT date, target_currency, rate FROM clean_fx
      WHERE base_currency = 'USD' AND rate <> 0)
SELECT x.date, x.target_currency AS base_currency, y.target_currency AS target_currency,
       y.rate / x.rate AS rate
FROM q x JOIN q y ON x.date = y.date AND x.target_currency <> y.target_currency"""

FILL_FX_GAPS_SQL = MARKET_CTE + """,
pair AS (SELECT date, rate FROM clean_fx WHERE base_currency = 'USD' AND target_currency = 'EUR'),
bar_dates AS (SELECT DISTINCT date FROM clean_bars),
chosen AS (
  SELECT b.date, (SELECT max(p.date) FROM pair p
                  WHERE p.date <= b.date AND p.date >= b.date - 7) AS rate_date
  FROM bar_dates b
)
SELECT c.date, c.rate_date, p.rate FROM chosen c LEFT JOIN pair p ON p.date = c.rate_date"""

FX_VOLATILITY_SQL = "WITH " + FX_ROWS_CTE + """,
used AS (
  SELECT date, target_currency, min(rate) AS rate FROM clean_fx
  WHERE base_currency = 'USD' AND rate > 0 GROUP BY ALL HAVING count(DISTINCT rate) = 1
),
rets AS (
  SELECT target_currency, date,
         ln(rate / lag(rate) OVER (PARTITION BY target_currency ORDER BY date)) AS r
  FROM used
)
SELECT target_currency, strftime(date, '%Y-%m') AS month, count(*) AS n_returns,
       stddev_samp(r) AS stdev
FROM rets WHERE r IS NOT NULL GROUP BY ALL"""

RESTRICT_RANGE_AND_SYMBOLS_SQL = MARKET_CTE + """
SELECT * FROM clean_bars
WHERE ticker IN (SELECT upper(regexp_replace(ticker, '^\\s+|\\s+$', '', 'g')) FROM watchlist)
  AND date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'"""

EARLIEST_BARS_SQL = MARKET_CTE + """,
per_day AS (SELECT ticker, date, count(*) AS n FROM clean_bars GROUP BY ALL),
kept AS (
  SELECT ticker, date FROM per_day
  QUALIFY coalesce(sum(n) OVER (PARTITION BY ticker ORDER BY date
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) < 50000
)
SELECT b.* FROM clean_bars b SEMI JOIN kept k ON b.ticker = k.ticker AND b.date = k.date"""

# ---------------------------------------------------------------- bar analytics

CANONICAL_DAILY_BARS_SQL = MARKET_CTE + "\nSELECT * FROM canonical"

DAILY_RETURNS_SQL = MARKET_CTE + """,
prev AS (
  SELECT ticker, date, c, lag(date) OVER w AS prev_date, lag(c) OVER w AS prev_c
  FROM canonical WINDOW w AS (PARTITION BY ticker ORDER BY date)
)
SELECT ticker, date, prev_date,
       CASE WHEN prev_c > 0 AND c > 0 THEN c / prev_c - 1 END AS ret,
       CASE WHEN prev_c > 0 AND c > 0 THEN ln(c / prev_c) END AS log_ret
FROM prev WHERE prev_date IS NOT NULL"""

MOVING_AVERAGE_CLOSE_SQL = MARKET_CTE + """
SELECT ticker, date, avg(c) OVER w AS ma20, CAST(count(c) OVER w AS INTEGER) AS n_days
FROM canonical
WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)"""

MONTHLY_OHLC_SQL = MARKET_CTE + """
SELECT ticker, strftime(date, '%Y-%m') AS month, arg_min(o, date) AS open, max(h) AS high,
       min(l) AS low, arg_max(c, date) AS close, sum(v) AS volume,
       CAST(count(*) AS INTEGER) AS days
FROM canonical GROUP BY ALL"""

LATEST_CLOSE_SQL = MARKET_CTE + """
SELECT ticker, max(date) AS date, arg_max(c, date) AS close FROM canonical GROUP BY ticker"""

MISSING_TRADING_DAYS_SQL = MARKET_CTE + """,
cal AS (SELECT DISTINCT date FROM canonical),
spans AS (SELECT ticker, min(date) AS first, max(date) AS last FROM canonical GROUP BY 1)
SELECT s.ticker, c.date FROM spans s JOIN cal c ON c.date > s.first AND c.date < s.last
WHERE NOT EXISTS (SELECT 1 FROM canonical b WHERE b.ticker = s.ticker AND b.date = c.date)"""

BAR_SANITY_VIOLATIONS_SQL = MARKET_CTE + """,
rules AS (
  SELECT *, unnest([
    CASE WHEN h < greatest(o, c) THEN 'high_below_body' END,
    CASE WHEN l > least(o, c) THEN 'low_above_body' END,
    CASE WHEN least(o, h, l, c) <= 0 THEN 'non_positive_price' END,
    CASE WHEN v < 0 THEN 'negative_volume' END,
    CASE WHEN vw < l OR vw > h THEN 'vwap_outside_range' END]) AS rule
  FROM clean_bars
)
SELECT ticker, date, rule, o, h, l, c, v, vw FROM rules WHERE rule IS NOT NULL"""

TOP_MOVERS_SQL = MARKET_CTE + """,
prev AS (
  SELECT ticker, date, c, lag(c) OVER w AS prev_c, lag(date) OVER w AS prev_date
  FROM canonical WINDOW w AS (PARTITION BY ticker ORDER BY date)
),
r AS (
  SELECT date, ticker, c / prev_c - 1 AS ret FROM prev
  WHERE prev_date IS NOT NULL AND prev_c > 0 AND c > 0
),
up AS (
  SELECT date, 'up' AS direction,
         CAST(row_number() OVER (PARTITION BY date ORDER BY ret DESC, ticker) AS INTEGER) AS rank,
         ticker, ret FROM r
),
down AS (
  SELECT date, 'down' AS direction,
         CAST(row_number() OVER (PARTITION BY date ORDER BY ret, ticker) AS INTEGER) AS rank,
         ticker, ret FROM r
)
SELECT * FROM up WHERE rank <= 5 UNION ALL SELECT * FROM down WHERE rank <= 5"""

TICKER_COVERAGE_SQL = MARKET_CTE + """,
cal AS (SELECT DISTINCT date FROM canonical),
spans AS (SELECT ticker, min(date) AS first_date, max(date) AS last_date, count(*) AS bar_days
          FROM canonical GROUP BY 1),
gaps AS (
  SELECT s.ticker, count(*) AS missing_days FROM spans s
  JOIN cal c ON c.date > s.first_date AND c.date < s.last_date
  WHERE NOT EXISTS (SELECT 1 FROM canonical b WHERE b.ticker = s.ticker AND b.date = c.date)
  GROUP BY 1
),
fetched AS (SELECT ticker, count(*) AS responses,
                   count(*) FILTER (WHERE outcome <> 'ok') AS failed_responses
            FROM bars_labelled GROUP BY 1)
SELECT coalesce(s.ticker, f.ticker) AS ticker, s.first_date, s.last_date,
       coalesce(s.bar_days, 0) AS bar_days, coalesce(g.missing_days, 0) AS missing_days,
       coalesce(f.responses, 0) AS responses, coalesce(f.failed_responses, 0) AS failed_responses
FROM spans s LEFT JOIN gaps g ON s.ticker = g.ticker
FULL OUTER JOIN fetched f ON s.ticker = f.ticker"""

CONVERTED_PERIOD_RETURN_SQL = MARKET_CTE + """,
single AS (
  SELECT date, target_currency AS currency, min(rate) AS rate FROM clean_fx
  WHERE base_currency = 'USD' AND target_currency IN ('EUR', 'GBP') AND year(date) = 2025
  GROUP BY ALL HAVING count(DISTINCT rate) = 1
),
valued AS (
  SELECT ticker, date, 'USD' AS currency, c * 1.0 AS value FROM canonical WHERE year(date) = 2025
  UNION ALL
  SELECT b.ticker, b.date, s.currency, b.c * s.rate FROM canonical b JOIN single s
    ON b.date = s.date WHERE year(b.date) = 2025
)
SELECT ticker, currency, min(date) AS first_date, max(date) AS last_date,
       CASE WHEN arg_min(value, date) = 0 THEN NULL
            ELSE arg_max(value, date) / arg_min(value, date) - 1 END AS ret
FROM valued GROUP BY ALL HAVING count(*) >= 2"""

DIVIDEND_YIELD_SQL = ("WITH " + DIVIDEND_TRIAGE_CTE + "," + BAR_ROWS_CTE[1:] + """,
divs AS (
  SELECT DISTINCT""" + _DIVIDEND_FIELDS + """
  FROM div_labelled, json_each(json_extract(j, '$.results')) AS r WHERE outcome = 'ok'
),
usable AS (
  SELECT * FROM divs
  WHERE ex_dividend_date IS NOT NULL AND cash_amount IS NOT NULL AND currency = 'USD'
),
matched AS (
  SELECT u.id, u.ticker, u.ex_dividend_date, u.cash_amount,
         (SELECT max(b.date) FROM canonical b
          WHERE b.ticker = u.ticker AND b.date < u.ex_dividend_date) AS bar_date
  FROM usable u
)
SELECT m.id, m.ticker, m.ex_dividend_date,
       CASE WHEN b.c <> 0 THEN m.bar_date END AS close_date,
       CASE WHEN b.c <> 0 THEN b.c END AS close,
       CASE WHEN b.c <> 0 THEN m.cash_amount / b.c END AS yield
FROM matched m LEFT JOIN canonical b ON b.ticker = m.ticker AND b.date = m.bar_date""")

FX_RATES_LOAD_SQL = "WITH " + FX_ROWS_CTE + """,
snapshots AS (
  SELECT TRY_CAST(json_extract_string(j, '$.date') AS DATE) AS date,
         coalesce(json_extract_string(j, '$.base'), base) AS base_currency,
         r.key AS target_currency, TRY_CAST(r.value::VARCHAR AS DOUBLE) AS rate
  FROM fx_labelled, json_each(json_extract(j, '$.rates')) AS r
  WHERE endpoint = 'latest' AND outcome = 'ok'
),
rows AS (
  SELECT date, base_currency, target_currency, rate FROM fx_series
  UNION ALL SELECT * FROM snapshots
)
SELECT DISTINCT * FROM rows
WHERE date IS NOT NULL AND base_currency IS NOT NULL AND target_currency IS NOT NULL
  AND rate IS NOT NULL AND NOT isnan(rate)"""

DIVIDEND_LOAD_SQL = "WITH " + DIVIDEND_TRIAGE_CTE + """
SELECT DISTINCT""" + _DIVIDEND_FIELDS + """
FROM div_labelled, json_each(json_extract(j, '$.results')) AS r WHERE outcome = 'ok'"""

# ---------------------------------------------------------------- price star

BUILD_DIM_DATE_SQL = MARKET_CTE + """
SELECT DISTINCT strftime(date, '%Y-%m-%d') AS date_key, CAST(year(date) AS INTEGER) AS year,
       CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day
FROM clean_bars"""

BUILD_DIM_TICKER_SQL = MARKET_CTE + """
SELECT row_number() OVER (ORDER BY ticker) AS ticker_key, ticker AS ticker_symbol,
       'USD' AS listing_currency
FROM (SELECT DISTINCT ticker FROM clean_bars)"""

BUILD_DIM_CURRENCY_SQL = MARKET_CTE + """
SELECT row_number() OVER (ORDER BY code) AS currency_key, code AS currency_code
FROM (VALUES ('EUR'), ('GBP')) AS t(code)
WHERE EXISTS (SELECT 1 FROM clean_bars)"""

DUPLICATE_KEYS_SQL = CONVERT_PRICES_SQL.replace(
    "SELECT b.date, b.ticker,", "SELECT strftime(date, '%Y-%m-%d') AS date_key, "
    "ticker AS ticker_symbol, 'EUR' AS currency_code, count(*) AS n FROM (\nSELECT b.date, b.ticker,",
    1) + ")\nGROUP BY ALL HAVING count(*) >= 2"

PRICE_WAREHOUSE_LOAD_SQL = CONVERT_PRICES_SQL.replace(
    "SELECT b.date, b.ticker,", "SELECT strftime(date, '%Y-%m-%d') AS date_key, "
    "ticker AS ticker_symbol, 'EUR' AS currency_code, converted_open AS open_price, "
    "converted_high AS high_price, converted_low AS low_price, converted_close AS close_price, "
    "v AS volume, rate AS fx_rate FROM (\nSELECT b.date, b.ticker,", 1) + ")"

PRICE_WAREHOUSE_INCREMENTAL_SQL = MARKET_CTE + """,
converted AS (
  SELECT b.date, b.ticker, b.fetched_at, b.response_id,
         b.o * p.rate AS open_price, b.h * p.rate AS high_price, b.l * p.rate AS low_price,
         b.c * p.rate AS close_price,
         CASE WHEN isnan(b.v) THEN NULL ELSE b.v END AS volume, coalesce(p.rate, 1.0) AS fx_rate
  FROM clean_bar_rows b
  LEFT JOIN (SELECT date, rate FROM clean_fx
             WHERE base_currency = 'USD' AND target_currency = 'EUR') p ON b.date = p.date
)
SELECT strftime(date, '%Y-%m-%d') AS date_key, ticker AS ticker_symbol, 'EUR' AS currency_code,
       open_price, high_price, low_price, close_price, volume, fx_rate
FROM converted
QUALIFY row_number() OVER (
  PARTITION BY date, ticker
  ORDER BY fetched_at, response_id, open_price NULLS FIRST, high_price NULLS FIRST,
           low_price NULLS FIRST, close_price NULLS FIRST, volume NULLS FIRST,
           fx_rate NULLS FIRST) = 1"""

ASSIGN_SURROGATE_KEYS_SQL = MARKET_CTE + """,
per_target AS (
  SELECT 0 AS load_order, 'EUR' AS currency_code, b.date FROM clean_bars b
  LEFT JOIN (SELECT date FROM clean_fx WHERE base_currency = 'USD' AND target_currency = 'EUR') p
    ON b.date = p.date
  UNION ALL
  SELECT 1, 'GBP', b.date FROM clean_bars b
  LEFT JOIN (SELECT date FROM clean_fx WHERE base_currency = 'USD' AND target_currency = 'GBP') p
    ON b.date = p.date
)
SELECT row_number() OVER (ORDER BY load_order, date) AS fact_key, currency_code FROM per_target"""

# ---------------------------------------------------------------- advertising

AD_LATEST_RESTATEMENT_SQL = ADS_CTE + "\nSELECT * FROM restated"

AD_HOURLY_TO_DAILY_SQL = ADS_CTE + "\nSELECT * FROM days"

BUILD_AD_STAR_SQL = ADS_CTE + "\nSELECT * FROM campaigns"

SCD2_HISTORY_SQL = ADS_CTE + "\nSELECT * FROM history"

AD_ATTRIBUTES_ON_FACT_SQL = ADS_CTE + """
SELECT r.campaign_id, r.hour_start, r.impressions, r.clicks, r.spend_micros, h.bid_micros,
       h.label, h.status
FROM restated r LEFT JOIN history h
  ON r.campaign_id = h.campaign_id AND h.valid_from <= r.hour_start
 AND (h.valid_to IS NULL OR r.hour_start < h.valid_to)"""

AD_WAREHOUSE_LOAD_SQL = ADS_CTE + """
SELECT d.campaign_id, d.stat_date, d.account_id, c.account_name, d.subaccount_id,
       c.subaccount_name, c.campaign_name, d.impressions, d.clicks, d.conversions,
       d.spend_micros, d.conversion_value_micros, d.currency, d.source
FROM days d LEFT JOIN campaigns c ON d.campaign_id = c.campaign_id"""

CAMPAIGN_DAILY_KPIS_SQL = ADS_CTE + """
SELECT campaign_id, stat_date, currency, impressions, clicks, conversions, spend_micros,
       CASE WHEN impressions <> 0 THEN clicks / impressions END AS ctr,
       CASE WHEN clicks <> 0 THEN spend_micros / clicks END AS cpc_micros,
       CASE WHEN clicks <> 0 THEN conversions / clicks END AS cvr,
       CASE WHEN spend_micros <> 0 THEN conversion_value_micros / spend_micros END AS roas
FROM days"""

ACCOUNT_ROLLUP_SQL = ADS_CTE + """
SELECT strftime(stat_date, '%Y-%m') AS month, currency,
       CASE WHEN grouping(account_id) = 1 THEN 'total'
            WHEN grouping(subaccount_id) = 1 THEN 'account'
            WHEN grouping(campaign_id) = 1 THEN 'subaccount' ELSE 'campaign' END AS level,
       account_id, subaccount_id, campaign_id,
       sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
       sum(conversions)::BIGINT AS conversions, sum(spend_micros)::BIGINT AS spend_micros
FROM days
GROUP BY GROUPING SETS ((1, 2), (1, 2, account_id), (1, 2, account_id, subaccount_id),
                        (1, 2, account_id, subaccount_id, campaign_id))"""

HOURLY_DAILY_RECONCILIATION_SQL = ADS_CTE + """
SELECT coalesce(h.campaign_id, d.campaign_id) AS campaign_id,
       coalesce(h.stat_date, d.stat_date) AS stat_date,
       h.impressions AS hourly_impressions, d.impressions AS daily_impressions,
       h.spend_micros AS hourly_spend_micros, d.spend_micros AS daily_spend_micros
FROM hourly_days h FULL OUTER JOIN daily_latest d
  ON h.campaign_id = d.campaign_id AND h.stat_date = d.stat_date
WHERE h.campaign_id IS NULL OR d.campaign_id IS NULL
   OR h.impressions IS DISTINCT FROM d.impressions
   OR h.spend_micros IS DISTINCT FROM d.spend_micros"""

CAMPAIGN_SPEND_PACING_SQL = ADS_CTE + """
SELECT campaign_id, stat_date, spend_micros,
       sum(spend_micros) OVER (PARTITION BY campaign_id ORDER BY stat_date
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT
         AS cumulative_spend_micros,
       CASE WHEN sum(spend_micros) OVER (PARTITION BY campaign_id) = 0 THEN NULL
            ELSE sum(spend_micros) OVER (PARTITION BY campaign_id ORDER BY stat_date
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                 / sum(spend_micros) OVER (PARTITION BY campaign_id) END AS pacing
FROM days"""

TOP_CAMPAIGNS_BY_SPEND_SQL = ADS_CTE + """,
monthly AS (
  SELECT account_id, currency, strftime(stat_date, '%Y-%m') AS month, campaign_id,
         sum(spend_micros)::BIGINT AS spend_micros
  FROM days GROUP BY ALL
)
SELECT account_id, currency, month,
       CAST(row_number() OVER (PARTITION BY account_id, currency, month
                               ORDER BY spend_micros DESC, campaign_id) AS INTEGER) AS rank,
       campaign_id, spend_micros
FROM monthly QUALIFY rank <= 5"""

# ---------------------------------------------------------------- events

EVENT_ARRIVAL_LATENESS_SQL = """
SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS received_date, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(occurred_at) > 3600000000)
         AS late_rows,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(occurred_at) > 86400000000)
         AS very_late_rows,
       count(*) FILTER (WHERE occurred_at > received_at) AS clock_ahead_rows
FROM track_events GROUP BY 1"""

CAMPAIGN_FUNNEL_SQL = INGEST_CTE + """
SELECT campaign_id,
       count(*) FILTER (WHERE event_type = 'ad_impression') AS impressions,
       count(*) FILTER (WHERE event_type = 'ad_click') AS clicks,
       count(*) FILTER (WHERE event_type = 'signup') AS signups,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       count(DISTINCT anon_id) FILTER (WHERE event_type = 'ad_click') AS clickers,
       coalesce(sum(amount_micros) FILTER (WHERE event_type = 'purchase'), 0)::BIGINT
         AS revenue_micros
FROM ingested WHERE campaign_id IS NOT NULL GROUP BY campaign_id"""

TOP_LOOKUP_TICKERS_SQL = INGEST_CTE + """,
counts AS (
  SELECT upper(regexp_replace(ticker, '^\\s+|\\s+$', '', 'g')) AS ticker, count(*) AS lookups
  FROM ingested WHERE event_type = 'quote_lookup' AND ticker IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY lookups DESC, ticker) AS INTEGER) AS rank, ticker,
       lookups
FROM counts QUALIFY rank <= 20"""

EVENT_SESSIONS_SQL = INGEST_CTE + """,
gaps AS (
  SELECT *, CASE WHEN lag(occurred_at) OVER w IS NULL
                   OR epoch_us(occurred_at) - epoch_us(lag(occurred_at) OVER w) > 1800000000
                 THEN 1 ELSE 0 END AS starts
  FROM ingested WINDOW w AS (PARTITION BY anon_id ORDER BY occurred_at, event_id)
),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY anon_id ORDER BY occurred_at, event_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM gaps
)
SELECT anon_id, min(occurred_at) AS session_start, max(occurred_at) AS session_end,
       count(*) AS events,
       arg_min(campaign_id, (occurred_at, event_id)) FILTER (WHERE campaign_id IS NOT NULL)
         AS first_campaign_id
FROM numbered GROUP BY anon_id, session"""

CAMPAIGN_ATTRIBUTION_SQL = INGEST_CTE + """,
purchases AS (SELECT event_id, anon_id, occurred_at, amount_micros FROM ingested
              WHERE event_type = 'purchase'),
clicks AS (SELECT event_id, anon_id, occurred_at, campaign_id FROM ingested
           WHERE event_type = 'ad_click' AND campaign_id IS NOT NULL),
ranked AS (
  SELECT p.event_id, p.anon_id, p.occurred_at, p.amount_micros, c.campaign_id,
         c.event_id AS click_event_id,
         row_number() OVER (PARTITION BY p.event_id
                            ORDER BY c.occurred_at DESC NULLS LAST, c.event_id DESC NULLS LAST)
           AS rn
  FROM purchases p LEFT JOIN clicks c
    ON c.anon_id = p.anon_id AND c.occurred_at <= p.occurred_at
   AND c.occurred_at >= p.occurred_at - INTERVAL 7 DAY
)
SELECT event_id, anon_id, occurred_at, amount_micros, campaign_id, click_event_id
FROM ranked WHERE rn = 1"""

ENRICH_EVENTS_SQL = INGEST_CTE + "," + ADS_CTE.replace("WITH restated", "restated", 1) + """
SELECT e.event_id, e.received_at, e.event_type, e.account_id, e.campaign_id, c.campaign_name,
       c.subaccount_id, c.account_id AS campaign_account_id
FROM ingested e LEFT JOIN campaigns c ON e.campaign_id = c.campaign_id"""

STORE_EVENTS_SQL = INGEST_CTE + """
SELECT event_id, CAST(occurred_at AT TIME ZONE 'UTC' AS DATE) AS event_date, account_id,
       anon_id, user_id, event_type, occurred_at, received_at, campaign_id, ticker, quote_date,
       currency, page_url, referrer, user_agent,
       sha256('pepper-for-tests' || ip) AS ip_hash,
       sha256('pepper-for-tests' || lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')))
         AS email_hash,
       amount_micros, props
FROM ingested"""

INGEST_EVENTS_SQL = INGEST_CTE + "\nSELECT * FROM ingested"

EVENT_TRACKING_STREAM_SQL = INGEST_CTE + "," + ADS_CTE.replace("WITH restated", "restated", 1) + """
SELECT e.event_id, CAST(e.occurred_at AT TIME ZONE 'UTC' AS DATE) AS event_date, e.account_id,
       e.anon_id, e.user_id, e.event_type, e.occurred_at, e.received_at, e.campaign_id, e.ticker,
       e.quote_date, e.currency, e.page_url, e.referrer, e.user_agent,
       sha256('pepper-for-tests' || e.ip) AS ip_hash,
       sha256('pepper-for-tests' || lower(regexp_replace(e.email, '^\\s+|\\s+$', '', 'g')))
         AS email_hash,
       e.amount_micros, e.props, c.campaign_name, c.account_id AS campaign_account_id
FROM ingested e LEFT JOIN campaigns c ON e.campaign_id = c.campaign_id"""

_QUOTES_ALL_CURRENCIES = """,
usd_rates AS (
  SELECT date, base_currency, target_currency, rate FROM clean_fx
  WHERE base_currency = 'USD' AND target_currency IN ('EUR', 'GBP')
),
quotes AS (
  SELECT strftime(b.date, '%Y-%m-%d') AS date_key, b.ticker AS ticker_symbol,
         k.code AS currency_code, b.c * r.rate AS close_price, coalesce(r.rate, 1.0) AS fx_rate
  FROM clean_bars b CROSS JOIN (VALUES ('EUR'), ('GBP')) AS k(code)
  LEFT JOIN usd_rates r ON r.date = b.date AND r.target_currency = k.code
  UNION ALL
  SELECT strftime(date, '%Y-%m-%d'), ticker, 'USD', c * 1.0, 1.0 FROM clean_bars
)"""

WINDOWED_EVENT_COUNTS_SQL = INGEST_CTE + """
SELECT time_bucket(INTERVAL 5 MINUTE, occurred_at, TIMESTAMPTZ '1970-01-01 00:00:00+00')
         AS window_start, event_type, count(*) AS events
FROM ingested GROUP BY ALL"""

# ---------------------------------------------------------------- sources

BACKFILL_PLAN_SQL = """
WITH ranges AS (
  SELECT upper(regexp_replace(ticker, '^\\s+|\\s+$', '', 'g')) AS ticker,
         min(start_date) AS first, max(coalesce(end_date, DATE '2025-12-31')) AS last
  FROM watchlist GROUP BY 1
),
chunks AS (
  SELECT ticker, last, CAST(unnest(generate_series(first, last, INTERVAL 91 DAY)) AS DATE)
           AS chunk_start
  FROM ranges WHERE last >= first
)
SELECT ticker, chunk_start, least(CAST(chunk_start + 90 AS DATE), last) AS chunk_end,
       '/aggs/ticker/' || ticker || '/range/1/day/' || strftime(chunk_start, '%Y-%m-%d') || '/'
         || strftime(least(CAST(chunk_start + 90 AS DATE), last), '%Y-%m-%d') AS path
FROM chunks"""

FLATFILE_INVENTORY_SQL = """
WITH files AS (
  SELECT *, string_split(object_key, '/') AS parts FROM bucket_listing
  WHERE NOT ends_with(object_key, '/') AND size_bytes > 0
    AND NOT starts_with(parse_filename(object_key), '_')
    AND NOT starts_with(parse_filename(object_key), '.')
)
SELECT CASE WHEN len(parts) >= 2 THEN parts[1] || '/' || parts[2] ELSE object_key END AS dataset,
       CASE WHEN regexp_full_match(coalesce(parts[3], ''), '[0-9]{4}')
             AND regexp_full_match(coalesce(parts[4], ''), '[0-9]{2}')
            THEN parts[3] || '-' || parts[4] END AS month,
       count(*) AS files, sum(size_bytes)::BIGINT AS total_bytes,
       max(last_modified) AS last_modified
FROM files GROUP BY 1, 2"""

BACKFILL_GAPS_SQL = "WITH " + BAR_TRIAGE_CTE + "," + BACKFILL_PLAN_SQL.strip()[5:].replace(
    "\nSELECT ticker, chunk_start, least", ",\nplanned AS (SELECT ticker, chunk_start, least", 1
) + """),
covered AS (
  SELECT DISTINCT upper(regexp_replace(b.ticker, '^\\s+|\\s+$', '', 'g')) AS ticker,
         CAST(unnest(generate_series(r.range_start, r.range_end, INTERVAL 1 DAY)) AS DATE) AS day
  FROM bars_labelled b JOIN bar_responses r USING (response_id) WHERE b.outcome = 'ok'
),
days AS (
  SELECT ticker, chunk_start,
         CAST(unnest(generate_series(chunk_start, chunk_end, INTERVAL 1 DAY)) AS DATE) AS day
  FROM planned
),
missing AS (
  SELECT d.ticker, d.chunk_start, count(*) AS missing_days FROM days d
  WHERE NOT EXISTS (SELECT 1 FROM covered c WHERE c.ticker = d.ticker AND c.day = d.day)
  GROUP BY ALL
)
SELECT p.ticker, p.chunk_start, p.chunk_end, p.path, m.missing_days
FROM planned p JOIN missing m USING (ticker, chunk_start)"""

RESPONSE_HEALTH_SQL = ("WITH " + BAR_TRIAGE_CTE + "," + FX_TRIAGE_CTE[1:] + ","
                       + DIVIDEND_TRIAGE_CTE[1:] + """,
fetched AS (
  SELECT 'bars' AS source, response_id, fetched_at FROM bar_responses
  UNION ALL SELECT 'fx', response_id, fetched_at FROM fx_responses
  UNION ALL SELECT 'dividends', response_id, fetched_at FROM dividend_responses
),
labels AS (
  SELECT 'bars' AS source, response_id, outcome FROM bars_labelled
  UNION ALL SELECT 'fx', response_id, outcome FROM fx_labelled
  UNION ALL SELECT 'dividends', response_id, outcome FROM div_labelled
),
counts AS (
  SELECT source, strftime(fetched_at AT TIME ZONE 'UTC', '%Y-%m') AS month, outcome,
         count(*) AS responses
  FROM labels JOIN fetched USING (source, response_id) GROUP BY ALL
)
SELECT *, responses / sum(responses) OVER (PARTITION BY source, month) AS share FROM counts""")

ANSWER_QUOTE_LOOKUPS_SQL = (MARKET_CTE + _QUOTES_ALL_CURRENCIES + "," + INGEST_CTE.replace(
    "\nWITH on_time", "\non_time", 1) + """,
lookups AS (
  SELECT event_id, upper(regexp_replace(ticker, '^\\s+|\\s+$', '', 'g')) AS ticker, quote_date,
         upper(currency) AS currency
  FROM ingested WHERE event_type = 'quote_lookup'
)
SELECT l.event_id, l.ticker, l.quote_date, l.currency, q.ticker_symbol IS NOT NULL AS found,
       q.close_price, q.fx_rate
FROM lookups l LEFT JOIN quotes q
  ON q.ticker_symbol = l.ticker AND q.date_key = strftime(l.quote_date, '%Y-%m-%d')
 AND q.currency_code = l.currency""")

REFERENCE_SQL = {
    "triage_responses": TRIAGE_RESPONSES_SQL,
    "flatten_daily_bars": FLATTEN_DAILY_BARS_SQL,
    "flatten_fx_series": FLATTEN_FX_SERIES_SQL,
    "flatten_fx_snapshot": FLATTEN_FX_SNAPSHOT_SQL,
    "first_rates": FIRST_RATES_SQL,
    "flatten_dividends": FLATTEN_DIVIDENDS_SQL,
    "first_dividend": FIRST_DIVIDEND_SQL,
    "summarize_responses": SUMMARIZE_RESPONSES_SQL,
    "clean_bars": CLEAN_BARS_SQL,
    "clean_fx": CLEAN_FX_SQL,
    "select_fx_pair": SELECT_FX_PAIR_SQL,
    "convert_prices": CONVERT_PRICES_SQL,
    "invert_fx": INVERT_FX_SQL,
    "conflicting_rates": CONFLICTING_RATES_SQL,
    "fx_cross_rates": FX_CROSS_RATES_SQL,
    "fill_fx_gaps": FILL_FX_GAPS_SQL,
    "fx_volatility": FX_VOLATILITY_SQL,
    "earliest_bars": EARLIEST_BARS_SQL,
    "restrict_range_and_symbols": RESTRICT_RANGE_AND_SYMBOLS_SQL,
    "canonical_daily_bars": CANONICAL_DAILY_BARS_SQL,
    "daily_returns": DAILY_RETURNS_SQL,
    "moving_average_close": MOVING_AVERAGE_CLOSE_SQL,
    "monthly_ohlc": MONTHLY_OHLC_SQL,
    "latest_close": LATEST_CLOSE_SQL,
    "missing_trading_days": MISSING_TRADING_DAYS_SQL,
    "bar_sanity_violations": BAR_SANITY_VIOLATIONS_SQL,
    "top_movers": TOP_MOVERS_SQL,
    "converted_period_return": CONVERTED_PERIOD_RETURN_SQL,
    "ticker_coverage": TICKER_COVERAGE_SQL,
    "dividend_yield": DIVIDEND_YIELD_SQL,
    "fx_rates_load": FX_RATES_LOAD_SQL,
    "dividend_load": DIVIDEND_LOAD_SQL,
    "build_dim_date": BUILD_DIM_DATE_SQL,
    "build_dim_ticker": BUILD_DIM_TICKER_SQL,
    "build_dim_currency": BUILD_DIM_CURRENCY_SQL,
    "duplicate_keys": DUPLICATE_KEYS_SQL,
    "price_warehouse_load": PRICE_WAREHOUSE_LOAD_SQL,
    "assign_surrogate_keys": ASSIGN_SURROGATE_KEYS_SQL,
    "price_warehouse_incremental": PRICE_WAREHOUSE_INCREMENTAL_SQL,
    "ad_latest_restatement": AD_LATEST_RESTATEMENT_SQL,
    "ad_hourly_to_daily": AD_HOURLY_TO_DAILY_SQL,
    "build_ad_star": BUILD_AD_STAR_SQL,
    "scd2_history": SCD2_HISTORY_SQL,
    "ad_attributes_on_fact": AD_ATTRIBUTES_ON_FACT_SQL,
    "campaign_daily_kpis": CAMPAIGN_DAILY_KPIS_SQL,
    "ad_warehouse_load": AD_WAREHOUSE_LOAD_SQL,
    "account_rollup": ACCOUNT_ROLLUP_SQL,
    "hourly_daily_reconciliation": HOURLY_DAILY_RECONCILIATION_SQL,
    "campaign_spend_pacing": CAMPAIGN_SPEND_PACING_SQL,
    "top_campaigns_by_spend": TOP_CAMPAIGNS_BY_SPEND_SQL,
    "event_arrival_lateness": EVENT_ARRIVAL_LATENESS_SQL,
    "campaign_funnel": CAMPAIGN_FUNNEL_SQL,
    "top_lookup_tickers": TOP_LOOKUP_TICKERS_SQL,
    "event_sessions": EVENT_SESSIONS_SQL,
    "campaign_attribution": CAMPAIGN_ATTRIBUTION_SQL,
    "enrich_events": ENRICH_EVENTS_SQL,
    "store_events": STORE_EVENTS_SQL,
    "ingest_events": INGEST_EVENTS_SQL,
    "event_tracking_stream": EVENT_TRACKING_STREAM_SQL,
    "answer_quote_lookups": ANSWER_QUOTE_LOOKUPS_SQL,
    "windowed_event_counts": WINDOWED_EVENT_COUNTS_SQL,
    "backfill_plan": BACKFILL_PLAN_SQL,
    "flatfile_inventory": FLATFILE_INVENTORY_SQL,
    "backfill_gaps": BACKFILL_GAPS_SQL,
    "response_health": RESPONSE_HEALTH_SQL,
}
BACKFILL_GAPS_SQL = "WITH " + BAR_TRIAGE_CTE + "," + BACKFILL_PLAN_SQL.strip()[5:].replace(
    "\nSELECT ticker, chunk_start, least", ",\nplanned AS (SELECT ticker, chunk_start, least", 1
) + """),
covered AS (
  SELECT DISTINCT upper(regexp_replace(b.ticker, '^\\s+|\\s+$', '', 'g')) AS ticker,
         CAST(unnest(generate_series(r.range_start, r.range_end, INTERVAL 1 DAY)) AS DATE) AS day
  FROM bars_labelled b JOIN bar_responses r USING (response_id) WHERE b.outcome = 'ok'
),
days AS (
  SELECT ticker, chunk_start,
         CAST(unnest(generate_series(chunk_start, chunk_end, INTERVAL 1 DAY)) AS DATE) AS day
  FROM planned
),
missing AS (
  SELECT d.ticker, d.chunk_start, count(*) AS missing_days FROM days d
  WHERE NOT EXISTS (SELECT 1 FROM covered c WHERE c.ticker = d.ticker AND c.day = d.day)
  GROUP BY ALL
)
SELECT p.ticker, p.chunk_start, p.chunk_end, p.path, m.missing_days
FROM planned p JOIN missing m USING (ticker, chunk_start)"""

RESPONSE_HEALTH_SQL = ("WITH " + BAR_TRIAGE_CTE + "," + FX_TRIAGE_CTE[1:] + ","
                       + DIVIDEND_TRIAGE_CTE[1:] + """,
fetched AS (
  SELECT 'bars' AS source, response_id, fetched_at FROM bar_responses
  UNION ALL SELECT 'fx', response_id, fetched_at FROM fx_responses
  UNION ALL SELECT 'dividends', response_id, fetched_at FROM dividend_responses
),
labels AS (
  SELECT 'bars' AS source, response_id, outcome FROM bars_labelled
  UNION ALL SELECT 'fx', response_id, outcome FROM fx_labelled
  UNION ALL SELECT 'dividends', response_id, outcome FROM div_labelled
),
counts AS (
  SELECT source, strftime(fetched_at AT TIME ZONE 'UTC', '%Y-%m') AS month, outcome,
         count(*) AS responses
  FROM labels JOIN fetched USING (source, response_id) GROUP BY ALL
)
SELECT *, responses / sum(responses) OVER (PARTITION BY source, month) AS share FROM counts""")

ANSWER_QUOTE_LOOKUPS_SQL = (MARKET_CTE + _QUOTES_ALL_CURRENCIES + "," + INGEST_CTE.replace(
    "\nWITH on_time", "\non_time", 1) + """,
lookups AS (
  SELECT event_id, upper(regexp_replace(ticker, '^\\s+|\\s+$', '', 'g')) AS ticker, quote_date,
         upper(currency) AS currency
  FROM ingested WHERE event_type = 'quote_lookup'
)
SELECT l.event_id, l.ticker, l.quote_date, l.currency, q.ticker_symbol IS NOT NULL AS found,
       q.close_price, q.fx_rate
FROM lookups l LEFT JOIN quotes q
  ON q.ticker_symbol = l.ticker AND q.date_key = strftime(l.quote_date, '%Y-%m-%d')
 AND q.currency_code = l.currency""")

REFERENCE_SQL = {k: v for k, v in REFERENCE_SQL.items() if v}
