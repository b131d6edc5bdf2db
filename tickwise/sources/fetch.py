"""Fetching from the remote services into landed response tables.

Requests are rows of a DataFrame; executors call the service batch by batch
through ``mapInPandas`` and return one response row per request, which the
caller lands once (fetching inside a lazy plan would call the service again
on every action or retried task).  The number of partitions bounds the
number of concurrent calls.

A transport is any picklable callable ``(path, params) -> (status, body,
error)``.  ``HttpTransport`` calls a service over HTTP and adds the API key
itself, so the key never enters a column, a plan or an error text;
``FileTransport`` answers from files, for tests and replays.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import json
import math
import mmap
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from itertools import count

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.sources.landed import path_exists
from tickwise.sources.payloads import DIVIDEND_ENVELOPE

Transport = Callable[[str, dict], tuple]
RESPONSE_FIELDS = "fetched_at TIMESTAMP, http_status INT, body STRING, error STRING"
REQUESTS_PER_TASK = 1000


RETRY_STATUSES = (429, 500, 502, 503, 504)


class HttpTransport:
    """GET ``base_url + path`` with the request parameters and the API key.

    Rate limiting (429), server errors and transport failures are retried
    ``retries`` times with exponential backoff; the last outcome is returned
    as a row either way, so one bad request never fails the task.
    """

    def __init__(self, base_url: str, api_key: str | None = None, key_param: str = "apiKey",
                 timeout: float = 30.0, retries: int = 2, backoff_seconds: float = 1.0):
        self.base_url = base_url.rstrip("/")
        self._api_key = api_key
        self.key_param = key_param
        self.timeout = timeout
        self.retries = retries
        self.backoff_seconds = backoff_seconds

    def __call__(self, path: str, params: dict) -> tuple:
        query = dict(params or {})
        if self._api_key:
            query[self.key_param] = self._api_key
        url = f"{self.base_url}{path}"
        if query:
            url += "?" + urllib.parse.urlencode(query)
        outcome = (None, None, None)
        for attempt in range(self.retries + 1):
            if attempt:
                time.sleep(self.backoff_seconds * 2 ** (attempt - 1))
            outcome = self._once(url)
            if outcome[0] is not None and outcome[0] not in RETRY_STATUSES:
                return outcome
        return outcome

    def _once(self, url: str) -> tuple:
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as reply:
                return reply.status, reply.read().decode("utf-8"), None
        except urllib.error.HTTPError as exc:
            body = exc.read().decode("utf-8", "replace") if exc.fp else None
            return exc.code, body, self._scrub(f"HTTP {exc.code}")
        except Exception as exc:  # transport failures become rows, never task failures
            return None, None, self._scrub(f"{type(exc).__name__}: {exc}")

    def _scrub(self, text: str) -> str:
        return text.replace(self._api_key, "***") if self._api_key else text


def request_key(path: str, params: dict | None) -> str:
    """A stable name of a request: SHA-1 of the path and sorted parameters."""
    canonical = path + "?" + urllib.parse.urlencode(sorted((params or {}).items()))
    return hashlib.sha1(canonical.encode("utf-8")).hexdigest()


def write_answers(answers: DataFrame, root: str) -> None:
    """Write ``request_key`` and ``body`` below ``root`` for a ``FileTransport``.

    The answers are lines sorted by key, in at most 256 folders named by the
    first two digits of the key, so the number of files does not follow that of
    the requests.  Keys must be distinct; NULL bodies are left out.
    """
    line = F.concat("request_key", F.to_json(F.struct("body")))
    (answers.where("body IS NOT NULL")
     .select(F.substring("request_key", 1, 2).alias("keys"), line.alias("value"))
     .repartition("keys").sortWithinPartitions("keys", "value")
     .write.partitionBy("keys").text(root))


def _find_answer(path: str, key: str) -> str | None:
    """The body stored under ``key`` in a file of sorted lines, by binary search."""
    wanted = key.encode()
    with open(path, "rb") as file, mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ) as lines:
        low, high = 0, len(lines)
        while low < high:
            middle = (low + high) // 2
            start = max(lines.rfind(b"\n", low, middle) + 1, low)
            end = lines.find(b"\n", middle)
            found = lines[start:start + len(wanted)]
            if found == wanted:
                return json.loads(lines[start + len(wanted):end])["body"]
            low, high = (end + 1, high) if found < wanted else (low, start)
    return None


class FileTransport:
    """Answers a request from the files of ``write_answers`` below ``root`` or
    from ``<root>/request_key=<key>/`` (the first text part file inside), or 404
    when there is none."""

    def __init__(self, root: str):
        local = urllib.parse.urlparse(root).path if root.startswith("file:") else root
        self.root = local.rstrip("/")

    def __call__(self, path: str, params: dict) -> tuple:
        key = request_key(path, params)
        for part in self._parts(f"{self.root}/keys={key[:2]}"):
            text = _find_answer(part, key)
            if text:
                return 200, text, None
        for part in self._parts(f"{self.root}/request_key={key}"):
            with open(part, encoding="utf-8") as fh:
                text = fh.read()
            if text:
                return 200, text.rstrip("\n"), None
        return 404, None, "not found"

    @staticmethod
    def _parts(folder: str) -> list[str]:
        if not os.path.isdir(folder):
            return []
        return sorted(f"{folder}/{part}" for part in os.listdir(folder) if part.startswith("part-"))


def _call_one(transport: Transport, path, params) -> tuple:
    """One call; a request without a path, or a transport that raises, gives a
    response row with the error instead of failing the task."""
    if path is None:
        return None, None, "request has no path"
    try:
        return transport(path, dict(params) if params is not None else {})
    except Exception as exc:  # one bad request must not fail the other requests of the task
        return None, None, f"{type(exc).__name__}: {exc}"


def _call_all(transport: Transport) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            stamps, statuses, bodies, errors = [], [], [], []
            for path, params in zip(batch["path"], batch["params"]):
                status, body, error = _call_one(transport, path, params)
                stamps.append(pd.Timestamp(_dt.datetime.now(_dt.timezone.utc)))
                statuses.append(status)
                bodies.append(body)
                errors.append(error)
            out = batch.copy()
            out["fetched_at"] = pd.to_datetime(stamps, utc=True)
            out["http_status"] = pd.array(statuses, dtype="Int32")
            out["body"] = bodies
            out["error"] = errors
            yield out
    return run


def fetch_responses(requests: DataFrame, transport: Transport, parallelism: int | None = None
                    ) -> DataFrame:
    """One response row per request row (``path`` and a ``params`` map of
    strings are required; other columns are carried along)."""
    if parallelism:
        requests = requests.repartition(parallelism)
    schema = f"{requests.schema.simpleString()[7:-1]}, {RESPONSE_FIELDS}"
    return requests.mapInPandas(_call_all(transport), schema)


def land_responses(requests: DataFrame, transport: Transport, landing: str, attempts: int = 3,
                   parallelism: int | None = None) -> DataFrame:
    """Send ``requests`` and append every response to the table at ``landing``.

    Each response gets a ``response_id`` that is unique in the table.  Refused
    requests (rate limits, server errors, no answer) are sent again, up to
    ``attempts`` times in all; the failed responses stay landed too.  Without
    ``parallelism`` the number of tasks follows that of the requests.  Returns
    the responses of this call.
    """
    spark = requests.sparkSession
    first = start = _next_response_id(spark, landing)
    pending, left = requests, 0 if parallelism else requests.count()
    for _ in range(attempts):
        tasks = parallelism or math.ceil(left / REQUESTS_PER_TASK)
        numbered = pending.withColumn("response_id",
                                      F.monotonically_increasing_id() + F.lit(start))
        fetch_responses(numbered, transport, tasks).write.mode("append").parquet(landing)
        landed = spark.read.parquet(landing).where(F.col("response_id") >= start)
        pending = landed.where(F.col("http_status").isNull()
                               | F.col("http_status").isin(*RETRY_STATUSES)
                               ).select(*requests.columns)
        left = pending.count()
        if not left:
            break
        start = _next_response_id(spark, landing)
    return spark.read.parquet(landing).where(F.col("response_id") >= first)


def _next_response_id(spark: SparkSession, landing: str) -> int:
    if not path_exists(spark, landing):
        return 0
    last = spark.read.parquet(landing).agg(F.max("response_id")).first()[0]
    return 0 if last is None else last + 1


def bar_requests(plan: DataFrame, limit: int = 50_000) -> DataFrame:
    """Requests of adjusted daily bars, ascending, for a backfill plan."""
    params = F.create_map(F.lit("adjusted"), F.lit("true"), F.lit("sort"), F.lit("asc"),
                          F.lit("limit"), F.lit(str(limit)))
    return plan.select("ticker", F.col("chunk_start").alias("range_start"),
                       F.col("chunk_end").alias("range_end"), "path", params.alias("params"))


def fx_series_requests(ranges: DataFrame) -> DataFrame:
    """Time-series requests from rows of ``base, symbols, range_start, range_end``;
    the symbol list is sent only when it is not empty."""
    path = F.concat(F.lit("/"), F.date_format("range_start", "yyyy-MM-dd"), F.lit(".."),
                    F.date_format("range_end", "yyyy-MM-dd"))
    joined = F.array_join("symbols", ",")
    params = F.when(F.coalesce(F.size("symbols"), F.lit(0)) > 0,
                    F.create_map(F.lit("base"), F.col("base"), F.lit("symbols"), joined)
                    ).otherwise(F.create_map(F.lit("base"), F.col("base")))
    return ranges.select(F.lit("timeseries").alias("endpoint"), "base", "symbols",
                         "range_start", "range_end", path.alias("path"), params.alias("params"))


def fx_latest_requests(bases: DataFrame) -> DataFrame:
    """Latest-rate requests from rows of ``base``."""
    return bases.select(F.lit("latest").alias("endpoint"), "base",
                        F.lit(None).cast("array<string>").alias("symbols"),
                        F.lit(None).cast("date").alias("range_start"),
                        F.lit(None).cast("date").alias("range_end"),
                        F.lit("/latest").alias("path"),
                        F.create_map(F.lit("base"), F.col("base")).alias("params"))


def fetch_dividend_pages(listing_path: str, transport: Transport, landing: str, spark,
                         params: dict | None = None) -> DataFrame:
    """Page through the dividend listing, following each page's ``next_url``.

    The first page is requested with ``params``; every later page with the
    ``cursor`` taken from the previous page's ``next_url``.  Each page is
    appended to ``landing`` as soon as it is fetched, with the cursor it was
    requested with (NULL for the first), so the landed table matches
    ``dividend_responses``.  The listing is a chain, so pages are fetched one
    after another; only the next cursor reaches the driver.  The listing ends
    with an answered page that names no next one.  A page that still fails after
    its retries raises an error, for without it the rest cannot be found; the
    pages before it stay landed.
    """
    base = dict(params or {})
    cursor = None
    for page in count():
        query = dict(base, cursor=cursor) if cursor else dict(base)
        request = spark.createDataFrame(
            [(page, cursor, listing_path, query)],
            "page INT, cursor STRING, path STRING, params MAP<STRING, STRING>")
        landed = fetch_responses(request, transport)
        landed.write.mode("append").parquet(landing)
        following = (spark.read.parquet(landing).where(F.col("page") == page)
                     .select(F.parse_url(F.from_json("body", DIVIDEND_ENVELOPE)["next_url"],
                                         F.lit("QUERY"), F.lit("cursor")).alias("next"),
                             "http_status", "error")
                     .first())
        if following["http_status"] != 200:
            raise RuntimeError(f"page {page} of the dividend listing failed: "
                               f"status {following['http_status']}, {following['error']}")
        cursor = following["next"]
        if not cursor:
            break
    return spark.read.parquet(landing)
