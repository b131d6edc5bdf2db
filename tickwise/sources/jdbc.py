"""Warehouse tables to and from an outside SQL database chosen by URL.

Writes append with batched inserts, one connection per partition.  Reads
are split on a numeric column into ``num_partitions`` ranges, so executors
read in parallel instead of one task pulling the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def append_table(rows: DataFrame, url: str, table: str, properties: dict | None = None,
                 batch_size: int = 10_000, max_connections: int | None = None) -> None:
    """Append ``rows`` to ``table`` at ``url``, creating it when absent."""
    if max_connections:
        rows = rows.coalesce(max_connections)
    (rows.write.mode("append").option("batchsize", str(batch_size))
     .jdbc(url, table, properties=properties or {}))


def read_table_partitioned(spark: SparkSession, url: str, table: str, column: str,
                           num_partitions: int, properties: dict | None = None) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel ranges of ``column``.

    The bounds are the column's minimum and maximum, asked of the database
    by one small query; rows outside them are still read by the first and
    last partitions.
    """
    props = properties or {}
    bounds = (spark.read.jdbc(url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi "
                                   f"FROM {table}) bounds", properties=props).first())
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=column, lowerBound=int(bounds["lo"]),
                           upperBound=int(bounds["hi"]) + 1, numPartitions=num_partitions,
                           properties=props)


def facts_roundtrip(facts: DataFrame, url: str, table: str, key: str = "fact_key",
                    num_partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """Append warehouse facts to the database and read them back in parallel."""
    append_table(facts, url, table, properties)
    spark = facts.sparkSession
    return read_table_partitioned(spark, url, table, key, num_partitions, properties).select(
        *[F.col(c) for c in facts.columns])
