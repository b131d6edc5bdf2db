"""Streams stopped and restarted over files landing in several parts."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tickwise.operators import cleaning, events as ev
from tickwise.plans.warehouse import PriceWarehouse
from tickwise.sources import payloads
from tickwise.sources.landed import read_table
from tickwise.streaming import prices as price_streams
from tickwise.streaming.events import event_batch_writer, start_event_ingest, start_windowed_counts
from tickwise.streaming.prices import start_incremental_price_load


def _land(df, folder: str, part: int) -> None:
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part={part}")


def test_event_ingest_survives_restarts_and_equals_the_batch_rules(spark, data_root):
    events = read_table(spark, f"{data_root}/sf0.01", "track_events")
    # files land in arrival order, as the service receives the rows
    stamped = events.withColumn("_slot", F.when(F.col("received_at") < "2025-11-01", 0)
                                .when(F.col("received_at") < "2025-12-01", 1).otherwise(2))
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    store = tempfile.mkdtemp(prefix="store-", dir="/tmp")
    schema = events.schema
    for part in range(3):
        _land(stamped.where(F.col("_slot") == part).drop("_slot"), landing, part)
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(
            landing)
        start_event_ingest(spark, stream, store, f"{store}/_checkpoint").awaitTermination()
    stored = spark.read.parquet(f"{store}/events").select(*ev.EVENT_COLUMNS)
    expected = ev.ingest(events)
    assert stored.count() == expected.count()
    assert stored.select("event_id").distinct().count() == stored.count()
    assert stored.exceptAll(expected).count() == 0
    late = spark.read.parquet(f"{store}/late_events")
    assert late.count() == ev.late_rows(events).count()

    counts = tempfile.mkdtemp(prefix="counts-", dir="/tmp")
    start_windowed_counts(spark, f"{store}/events", counts,
                          f"{counts}/_checkpoint").awaitTermination()
    streamed = spark.read.parquet(f"{counts}/windowed_counts")
    assert streamed.exceptAll(ev.windowed_counts(expected)).count() == 0
    assert ev.windowed_counts(expected).exceptAll(streamed).count() == 0


def test_price_stream_restarts_store_each_key_once(spark, data_root):
    folder = f"{data_root}/sf0.01"
    responses = read_table(spark, folder, "bar_responses")
    landing = tempfile.mkdtemp(prefix="bars-", dir="/tmp")
    location = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    fx = read_table(spark, folder, "fx_responses")
    ordered = responses.withColumn("_part", F.when(F.col("fetched_at") < "2024-01-01", 0)
                                   .when(F.col("fetched_at") < "2025-01-01", 1).otherwise(2))
    for part in range(3):
        _land(ordered.where(F.col("_part") == part).drop("_part"), landing, part)
        stream = (spark.readStream.schema(responses.schema)
                  .option("recursiveFileLookup", "true").parquet(landing))
        start_incremental_price_load(spark, stream, fx, location,
                                     f"{location}/_checkpoint").awaitTermination()
    quotes = PriceWarehouse(spark, location).quotes()
    grain = quotes.groupBy("date_key", "ticker_symbol", "currency_code").count()
    assert grain.where("count > 1").count() == 0
    assert grain.count() == quotes.count() > 0


def test_a_backlog_of_many_files_is_loaded_in_one_batch(spark, data_root, monkeypatch):
    folder = tempfile.mkdtemp(prefix="backlog-", dir="/tmp")
    location = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    monkeypatch.setattr(price_streams, "new_work_dir", lambda *_: location)
    bars = read_table(spark, f"{data_root}/sf0.01", "bar_responses")
    bars.repartition(5).write.parquet(f"{folder}/bar_responses.parquet")
    read_table(spark, f"{data_root}/sf0.01", "fx_responses").write.parquet(
        f"{folder}/fx_responses.parquet")
    quotes = price_streams.price_warehouse_incremental(spark, folder)
    keys = cleaning.clean_bars(payloads.flatten_daily_bars(bars)).select("date", "ticker")
    assert quotes.count() == keys.distinct().count() > 0
    batches = spark.read.parquet(f"{location}/rejected_bar_responses").select("batch_id")
    assert [row.batch_id for row in batches.distinct().collect()] == [0]
    assert len(os.listdir(f"{location}/_checkpoint/commits")) == 2  # one batch and its checksum


def test_an_event_delivered_with_two_dates_is_stored_once(spark, data_root):
    events = read_table(spark, f"{data_root}/sf0.01", "track_events")
    first = ev.ingest(events).agg(F.min("event_id")).first()[0]
    one = events.where(F.col("event_id") == first)
    store = tempfile.mkdtemp(prefix="store-", dir="/tmp")
    write = event_batch_writer(spark, store)
    write(one, 0)
    # the same event made up to arrive again, two days later by both clocks
    write(one.withColumns({c: F.col(c) + F.expr("INTERVAL 2 DAYS")
                           for c, kind in one.dtypes if kind == "timestamp"}), 1)
    assert spark.read.parquet(f"{store}/events").count() == 1
