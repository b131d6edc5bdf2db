"""Landed responses: triage and flattening of the JSON bodies.

Each body is parsed once into an envelope whose payload fields stay raw JSON
text, so a payload of an unexpected JSON type is recognised instead of
failing the whole record.  Only bodies triaged ``ok`` are parsed a second
time into typed records.

Outcomes, first match wins:

``transport_error``  no HTTP status (the call never completed)
``http_error``       a status other than 200
``malformed``        the body is not one complete JSON object
``no_results``       the payload (``results`` or ``rates``) is absent, of
                     another JSON type, or empty
``ok``               otherwise; the body's own ``status`` field is not used
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.dates import epoch_ms_to_date, month_key, parse_date, utc_date

MALFORMED = "_malformed"
_PARSE_OPTIONS = {"columnNameOfCorruptRecord": MALFORMED, "allowSingleQuotes": "false",
                  "allowNonNumericNumbers": "false"}

BAR_ENVELOPE = f"status STRING, request_id STRING, results STRING, {MALFORMED} STRING"
BAR_RECORDS = ("ARRAY<STRUCT<t: BIGINT, o: DOUBLE, h: DOUBLE, l: DOUBLE, c: DOUBLE, "
               "v: DOUBLE, vw: DOUBLE>>")
FX_ENVELOPE = f"base STRING, date STRING, rates STRING, {MALFORMED} STRING"
FX_SERIES_RATES = "MAP<STRING, MAP<STRING, DOUBLE>>"
FX_SNAPSHOT_RATES = "MAP<STRING, DOUBLE>"
DIVIDEND_ENVELOPE = (f"status STRING, request_id STRING, results STRING, next_url STRING, "
                     f"{MALFORMED} STRING")
DIVIDEND_RECORDS = (
    "ARRAY<STRUCT<cash_amount: DOUBLE, currency: STRING, declaration_date: STRING, "
    "dividend_type: STRING, ex_dividend_date: STRING, frequency: INT, id: STRING, "
    "pay_date: STRING, record_date: STRING, ticker: STRING>>")

def _envelope(body: Column, schema: str) -> Column:
    return F.from_json(body, schema, _PARSE_OPTIONS)


def _well_formed(body: Column, env: Column) -> Column:
    """True when the body is one complete JSON object."""
    return F.coalesce(
        body.isNotNull() & env.isNotNull() & env[MALFORMED].isNull()
        & F.rtrim(body, F.lit(" \t\r\n")).endswith("}")
        & (F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1),
        F.lit(False))


def _has_array(body: Column) -> Column:
    """True when ``results`` is a non-empty array, not a string that holds one."""
    parsed = F.from_json(body, "results ARRAY<STRING>", _PARSE_OPTIONS)["results"]
    return F.coalesce(F.size(parsed), F.lit(0)) > 0


def _has_object(raw: Column) -> Column:
    return F.coalesce(F.size(F.json_object_keys(raw)), F.lit(0)) > 0


def _outcome(http_status: Column, well_formed: Column, has_payload: Column) -> Column:
    return (F.when(http_status.isNull(), "transport_error")
            .when(http_status != 200, "http_error")
            .when(~well_formed, "malformed")
            .when(~has_payload, "no_results")
            .otherwise("ok"))


def parse_bar_responses(responses: DataFrame) -> DataFrame:
    """Bar responses with ``env`` (raw envelope), ``well_formed`` and ``outcome``."""
    env = _envelope(F.col("body"), BAR_ENVELOPE)
    return (responses
            .withColumn("env", env)
            .withColumn("well_formed", _well_formed(F.col("body"), F.col("env")))
            .withColumn("outcome", _outcome(F.col("http_status"), F.col("well_formed"),
                                            _has_array(F.col("body")))))


def parse_fx_responses(responses: DataFrame) -> DataFrame:
    """FX responses with ``env``, ``well_formed`` and ``outcome``."""
    env = _envelope(F.col("body"), FX_ENVELOPE)
    return (responses
            .withColumn("env", env)
            .withColumn("well_formed", _well_formed(F.col("body"), F.col("env")))
            .withColumn("outcome", _outcome(F.col("http_status"), F.col("well_formed"),
                                            _has_object(F.col("env.rates")))))


def parse_dividend_responses(responses: DataFrame) -> DataFrame:
    """Dividend pages with ``env``, ``well_formed`` and ``outcome``."""
    env = _envelope(F.col("body"), DIVIDEND_ENVELOPE)
    return (responses
            .withColumn("env", env)
            .withColumn("well_formed", _well_formed(F.col("body"), F.col("env")))
            .withColumn("outcome", _outcome(F.col("http_status"), F.col("well_formed"),
                                            _has_array(F.col("body")))))


def _labels(parsed: DataFrame, source: str) -> DataFrame:
    return parsed.select(F.lit(source).alias("source"), "response_id", "outcome", "error")


def triage_responses(bars: DataFrame | None = None, fx: DataFrame | None = None,
                     dividends: DataFrame | None = None) -> DataFrame:
    """One row per landed response: ``source, response_id, outcome, error``."""
    parts = []
    if bars is not None:
        parts.append(_labels(parse_bar_responses(bars), "bars"))
    if fx is not None:
        parts.append(_labels(parse_fx_responses(fx), "fx"))
    if dividends is not None:
        parts.append(_labels(parse_dividend_responses(dividends), "dividends"))
    if not parts:
        raise ValueError("give at least one response table")
    return reduce(DataFrame.unionByName, parts)


def rejected_responses(parsed: DataFrame) -> DataFrame:
    """The responses of a parsed table that are not ``ok``, kept whole for review."""
    return parsed.where(F.col("outcome") != "ok").drop("env", "well_formed")


def without_ok_bodies(parsed: DataFrame) -> DataFrame:
    """A parsed table whose ``body`` is NULL for ``ok`` responses, which are read from
    ``env`` alone, so that keeping the table does not hold their text twice."""
    return parsed.withColumn("body", F.when(F.col("outcome") != "ok", F.col("body")))


def bar_records(responses: DataFrame, keep: tuple[str, ...] = (),
                parsed: DataFrame | None = None) -> DataFrame:
    """One row per bar element of the ``ok`` responses, with columns of the
    response listed in ``keep`` carried along.  ``parsed`` may give the
    responses already parsed by ``parse_bar_responses``."""
    parsed = parsed if parsed is not None else parse_bar_responses(responses)
    # a filter on the outcome would be moved below the envelope and parse each body again
    bars = F.when(F.col("outcome") == "ok", F.from_json("env.results", BAR_RECORDS))
    bar = F.col("bar")
    return (parsed
            .select("response_id", "ticker", *keep, F.explode(bars).alias("bar"))
            .select("response_id",
                    epoch_ms_to_date(bar["t"]).alias("date"),
                    "ticker",
                    *[bar[c].alias(c) for c in ["o", "h", "l", "c", "v", "vw"]],
                    *keep))


def flatten_daily_bars(responses: DataFrame) -> DataFrame:
    """Bars of the ``ok`` responses: the requested ticker and the UTC date of ``t``."""
    return bar_records(responses)


def flatten_fx_series(responses: DataFrame, parsed: DataFrame | None = None,
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """Long rows of the ``ok`` time-series responses: day key, base, currency, rate,
    with columns of the response listed in ``keep`` carried along."""
    parsed = ((parsed if parsed is not None else parse_fx_responses(responses))
              .where((F.col("endpoint") == "timeseries") & (F.col("outcome") == "ok")))
    days = parsed.select(
        "response_id", *keep,
        F.coalesce(F.col("env.base"), F.col("base")).alias("base_currency"),
        F.explode(F.from_json("env.rates", FX_SERIES_RATES)).alias("day", "per_currency"))
    return days.select(
        "response_id",
        parse_date("day").alias("date"),
        "base_currency",
        F.explode("per_currency").alias("target_currency", "rate"),
        *keep)


def _snapshot_entries(responses: DataFrame) -> DataFrame:
    parsed = (parse_fx_responses(responses)
              .where((F.col("endpoint") == "latest") & (F.col("outcome") == "ok")))
    return parsed.select(
        "response_id",
        parse_date("env.date").alias("date"),
        F.coalesce(F.col("env.base"), F.col("base")).alias("base_currency"),
        F.posexplode(F.from_json("env.rates", FX_SNAPSHOT_RATES))
        .alias("position", "target_currency", "rate"))


def flatten_fx_snapshot(responses: DataFrame) -> DataFrame:
    """Long rows of the ``ok`` latest-rate snapshots, dated by the body's date."""
    return _snapshot_entries(responses).drop("position")


def first_rates(responses: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rates of each ``ok`` snapshot, in the order of the body."""
    return (_snapshot_entries(responses)
            .where(F.col("position") < n)
            .select("response_id", "position", "target_currency", "rate"))


def _dividend_fields(rec: Column) -> list[Column]:
    return [
        rec["id"].alias("id"),
        rec["ticker"].alias("ticker"),
        rec["cash_amount"].alias("cash_amount"),
        rec["currency"].alias("currency"),
        rec["dividend_type"].alias("dividend_type"),
        rec["frequency"].alias("frequency"),
        parse_date(rec["declaration_date"]).alias("declaration_date"),
        parse_date(rec["ex_dividend_date"]).alias("ex_dividend_date"),
        parse_date(rec["record_date"]).alias("record_date"),
        parse_date(rec["pay_date"]).alias("pay_date"),
    ]


def flatten_dividends(responses: DataFrame) -> DataFrame:
    """One row per record of the ``ok`` dividend pages, with its page and position."""
    parsed = parse_dividend_responses(responses).where(F.col("outcome") == "ok")
    rec = F.col("rec")
    return (parsed
            .select("response_id",
                    F.posexplode(F.from_json("env.results", DIVIDEND_RECORDS))
                    .alias("position", "rec"))
            .select("response_id", "position", *_dividend_fields(rec)))


def first_dividend(responses: DataFrame) -> DataFrame:
    """The record at position 0 of each ``ok`` dividend page."""
    parsed = parse_dividend_responses(responses).where(F.col("outcome") == "ok")
    rec = F.get(F.from_json("env.results", DIVIDEND_RECORDS), 0)
    return parsed.select(
        "response_id",
        rec["ticker"].alias("ticker"),
        rec["cash_amount"].alias("cash_amount"),
        parse_date(rec["ex_dividend_date"]).alias("ex_dividend_date"),
        parse_date(rec["pay_date"]).alias("pay_date"))


def _summary(parsed: DataFrame, source: str) -> DataFrame:
    ok = F.col("well_formed")
    return parsed.select(
        F.lit(source).alias("source"),
        "response_id",
        "http_status",
        F.when(ok, F.col("env.status")).alias("status"),
        F.when(ok, F.coalesce(F.col("env.request_id"), F.lit("N/A")))
        .otherwise(F.lit("N/A")).alias("request_id"),
        F.when(ok, F.coalesce(F.json_array_length("env.results"), F.lit(0)))
        .otherwise(F.lit(0)).alias("result_count"))


def summarize_responses(bars: DataFrame, dividends: DataFrame) -> DataFrame:
    """Status, request id and result count of every bar and dividend response."""
    return _summary(parse_bar_responses(bars), "bars").unionByName(
        _summary(parse_dividend_responses(dividends), "dividends"))


def response_health(bars: DataFrame, fx: DataFrame, dividends: DataFrame) -> DataFrame:
    """Landed responses per source, UTC month of fetch and outcome, with the
    share of the source's responses of that month."""
    def labelled(parsed: DataFrame, source: str) -> DataFrame:
        return parsed.select(F.lit(source).alias("source"),
                             month_key(utc_date("fetched_at")).alias("month"), "outcome")

    rows = (labelled(parse_bar_responses(bars), "bars")
            .unionByName(labelled(parse_fx_responses(fx), "fx"))
            .unionByName(labelled(parse_dividend_responses(dividends), "dividends")))
    counts = rows.groupBy("source", "month", "outcome").agg(F.count(F.lit(1)).alias("responses"))
    total = F.sum("responses").over(Window.partitionBy("source", "month"))
    return counts.withColumn("share", F.col("responses") / total)
