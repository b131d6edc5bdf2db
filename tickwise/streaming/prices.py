"""Incremental, restartable load of newly landed bar responses.

A file stream over the landed bar responses feeds ``foreachBatch``.  Each
micro-batch is triaged (failures go to a rejects folder of that batch),
flattened, cleaned and converted with the whole rate table as it stands,
then loaded with ``new_only``: a fact is appended only when no fact with the
same date, ticker and currency is stored.  Because the sink skips stored
keys, replaying a batch after a failure adds nothing, and the stream
checkpoint records which files are done, so a restart neither reprocesses
nor skips a response.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickwise.operators import cleaning
from tickwise.plans.prices import converted_rows
from tickwise.plans.warehouse import PriceWarehouse
from tickwise.session import new_work_dir
from tickwise.sources import payloads
from tickwise.sources.landed import read_table, stream_table


def price_batch_loader(warehouse: PriceWarehouse, fx_responses: DataFrame | Callable[[], DataFrame],
                       target: str = "EUR"):
    """The ``foreachBatch`` function loading one micro-batch of bar responses.

    A table's files are listed when it is read.  Give a function that reads
    ``fx_responses`` to have each batch see the rates landed by then.
    """
    def load(batch: DataFrame, batch_id: int) -> None:
        rates = fx_responses() if callable(fx_responses) else fx_responses
        fx = cleaning.clean_fx(payloads.flatten_fx_series(rates))
        parsed = payloads.parse_bar_responses(batch)
        (payloads.rejected_responses(parsed)
         .write.mode("overwrite")
         .parquet(f"{warehouse.location}/rejected_bar_responses/batch_id={batch_id}"))
        rows = payloads.bar_records(batch, keep=("fetched_at",))
        bars = cleaning.clean_bars(rows, keep=("response_id", "fetched_at"))
        converted = converted_rows(bars, fx, target).persist()
        try:
            warehouse.load_dimensions(converted)
            warehouse.load_facts(converted, target, mode="new_only")
        finally:
            converted.unpersist()

    return load


def start_incremental_price_load(spark: SparkSession, bar_stream: DataFrame,
                                 fx_responses: DataFrame | Callable[[], DataFrame],
                                 location: str, checkpoint: str,
                                 target: str = "EUR", available_now: bool = True) -> StreamingQuery:
    """Start the stream into the warehouse at ``location``.

    ``available_now`` processes what has landed and stops; otherwise the
    query keeps running and picks up new files as they land.
    """
    warehouse = PriceWarehouse(spark, location)
    warehouse.create()
    writer = (bar_stream.writeStream
              .foreachBatch(price_batch_loader(warehouse, fx_responses, target))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def price_warehouse_incremental(spark: SparkSession, folder: str, target: str = "EUR") -> DataFrame:
    """Stream the landed bar responses of ``folder`` into a fresh warehouse and
    return its facts as quotes once everything landed so far is loaded.

    A backlog is loaded many files at a time, since each batch looks up the
    stored dimensions, keys and facts anew, however little it brings.
    """
    location = new_work_dir(spark, "price-incremental")
    stream = stream_table(spark, folder, "bar_responses")
    query = start_incremental_price_load(spark, stream, lambda: read_table(spark, folder, "fx_responses"),
                                         location, f"{location}/_checkpoint", target)
    query.awaitTermination()
    return PriceWarehouse(spark, location).quotes()
