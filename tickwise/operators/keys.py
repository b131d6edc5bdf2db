"""Surrogate keys for appended rows.

Parquet tables have no identity columns, so keys are computed: each new row
gets ``start + 1``, ``start + 2``, ... where ``start`` is the largest stored
key.  Neither numbering sends all rows through one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.session import shared_dir


def _offsets(counts: DataFrame, part: str) -> DataFrame:
    """Running row offsets of numbered parts, a table with one row per part."""
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))


def number_in_order(df: DataFrame, order_cols: list[str], key_col: str,
                    start: int = 0) -> DataFrame:
    """Number distinct rows ``start + 1 ...`` in ascending order of ``order_cols``.

    The rows are range-partitioned and sorted, then checkpointed so the
    partition boundaries are fixed; each partition's offset is the number of
    rows in the partitions before it.  Used for
    dimension members, where the key order must follow the natural key.
    """
    shared_dir(df.sparkSession)
    ordered = df.orderBy(*order_cols).checkpoint()
    tagged = ordered.withColumn("_part", F.spark_partition_id())
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    within = Window.partitionBy("_part").orderBy(*order_cols)
    return (tagged.join(F.broadcast(_offsets(counts, "_part")), "_part")
            .withColumn(key_col, (F.lit(start) + F.col("_offset")
                                  + F.row_number().over(within)).cast("bigint"))
            .select(key_col, *df.columns))


def number_by_buckets(df: DataFrame, key_col: str, start: int = 0,
                      rows_per_bucket: int = 250_000, major: str | None = None,
                      total: int | None = None) -> DataFrame:
    """Number rows ``start + 1 ... start + n`` in an order fixed by their content.

    Rows are spread over hash buckets of all their columns; bucket offsets
    come from per-bucket counts, and rows are numbered within a bucket in the
    order of all columns.  The bucket count follows the row count, so the same
    input always gets the same keys.  With ``major``, all rows of a smaller
    ``major`` value get smaller keys, as if each value were loaded in turn.
    Used for facts, which have no natural order and may be far too many to
    sort in one task.  ``total`` is the row count of ``df`` where it is known.
    ``df`` is read twice, and once more to count it, so callers should persist it.
    """
    total = df.count() if total is None else total
    buckets = max(1, math.ceil(total / rows_per_bucket))
    cols = df.columns
    groups = [major] if major else []
    tagged = df.withColumn("_bucket", F.pmod(F.xxhash64(*cols), F.lit(buckets)))
    counts = tagged.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy(*groups, "_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    within = Window.partitionBy(*groups, "_bucket").orderBy(*cols)
    return (tagged.join(F.broadcast(offsets.drop("_rows")), [*groups, "_bucket"])
            .withColumn(key_col, (F.lit(start) + F.col("_offset")
                                  + F.row_number().over(within)).cast("bigint"))
            .select(key_col, *cols))
