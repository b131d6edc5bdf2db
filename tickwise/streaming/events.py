"""Streaming ingestion of tracking events.

The stream of received rows feeds ``foreachBatch``.  Per micro-batch:

1. late rows (received more than the allowed lateness after their client
   time) are written to the quarantine folder of that batch id, replacing
   it, so a replayed batch writes them once;
2. of the on-time rows each event keeps its earliest delivery;
3. events already stored are dropped by an anti-join on ``event_id``, the only
   column read from the stored table; deliveries of one event can name
   different dates, so no date is left out;
4. an optional transform (enrichment, pseudonyms) runs and the rows are
   appended, partitioned by ``event_date``.

Steps 1 and 3 make a replayed batch harmless, and the stream checkpoint
records which files are done, so a restart neither loses nor repeats events.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwise.functions.dates import utc_date
from tickwise.operators import events as ev
from tickwise.sources.landed import path_exists


def event_batch_writer(spark: SparkSession, location: str,
                       lateness_seconds: int = ev.DEFAULT_LATENESS_SECONDS,
                       transform: Callable[[DataFrame], DataFrame] | None = None):
    """The ``foreachBatch`` function storing one micro-batch of events."""
    stored_path = f"{location}/events"
    quarantine = f"{location}/late_events"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            (ev.late_rows(batch, lateness_seconds)
             .write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}"))
            fresh = (ev.first_deliveries(ev.on_time_rows(batch, lateness_seconds))
                     .withColumn("event_date", utc_date("occurred_at")))
            if path_exists(spark, stored_path):
                stored = spark.read.parquet(stored_path).select("event_id")
                fresh = fresh.join(stored, "event_id", "left_anti")
            out = transform(fresh) if transform else fresh
            out.write.mode("append").partitionBy("event_date").parquet(stored_path)
        finally:
            batch.unpersist()

    return write


def start_event_ingest(spark: SparkSession, stream: DataFrame, location: str, checkpoint: str,
                       lateness_seconds: int = ev.DEFAULT_LATENESS_SECONDS,
                       transform: Callable[[DataFrame], DataFrame] | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Start storing the event stream below ``location``."""
    writer = (stream.writeStream
              .foreachBatch(event_batch_writer(spark, location, lateness_seconds, transform))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_windowed_counts(spark: SparkSession, stored_events: str, location: str,
                          checkpoint: str, minutes: int = 5,
                          available_now: bool = True) -> StreamingQuery:
    """Count stored events per ``minutes`` window of event time and type, as a stream.

    The running counts live in the stream's state (one row per window and
    type, bounded by the time span, not the event volume); each trigger
    rewrites the result folder with the complete counts.
    """
    schema = spark.read.parquet(stored_events).schema
    events = spark.readStream.schema(schema).parquet(stored_events)
    counts = (events.groupBy(F.window("occurred_at", f"{minutes} minutes").alias("w"),
                             "event_type")
              .agg(F.count(F.lit(1)).alias("events")))
    result = f"{location}/windowed_counts"

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.select(F.col("w.start").alias("window_start"), "event_type", "events")
         .write.mode("overwrite").parquet(result))

    writer = (counts.writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
