"""Stable shards for documents by jump consistent hashing, in DataFrame functions only.

A document's shard follows from its key and the number of shards: the key's own
random numbers jump from shard to shard until the next jump would leave the
range.  No table of shards exists, and the jumps do not depend on how many
shards there are.  One more shard therefore takes its fair part of the rows
into itself, and no row moves between the old ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Jumps grow geometrically: even a million shards need about 14, and 128 are out of reach.
_MOST_JUMPS = 128


def jump_shard(key: Column, shards: int) -> Column:
    """The shard from 0 to ``shards - 1`` of a key; all NULL keys share one."""
    def jump(state: Column, _: Column) -> Column:
        random = F.shiftrightunsigned(F.xxhash64(key, state["next"]), 11) + F.lit(1)
        following = F.floor((state["next"] + 1) * F.lit(2.0**53) / random)
        return F.when(state["next"] >= shards, state).otherwise(
            F.struct(state["next"].alias("shard"), following.alias("next")))

    start = F.struct(F.lit(0).cast("bigint").alias("shard"), F.lit(0).cast("bigint").alias("next"))
    steps = F.sequence(F.lit(1), F.lit(min(shards, _MOST_JUMPS)))
    return F.aggregate(steps, start, jump, lambda state: state["shard"].cast("int"))


def shard_documents(docs: DataFrame, shards: int, rows_per_part: int = 100_000) -> DataFrame:
    """Assign every document to a shard and to a slot within it.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text and 16 for the row),
    ``text_crc32``, ``shard``, ``slot`` (gapless from 0 in each shard) and
    ``grown_shard``, the shard if there were one more.  NULL text counts as
    empty.  Rows with one ``doc_id`` share a shard, in slots of their own.

    Slots are numbered in parts of a shard, so that no shard passes through
    one task: a part's rows follow those of the parts before it.
    """
    parts = max(8, docs.count() // (shards * rows_per_part))
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + F.lit(16)).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        jump_shard(F.col("doc_id"), shards).alias("shard"),
        jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"),
    ).withColumn("_part", F.pmod(F.xxhash64("text_crc32", "doc_id"), F.lit(parts)))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (rows.groupBy("shard", "_part").agg(F.count(F.lit(1)).alias("_rows"))
              .select("shard", "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_first")))
    within = Window.partitionBy("shard", "_part").orderBy("doc_id", "text_crc32", "size")
    return (rows.withColumn("_row", F.row_number().over(within))
            .join(firsts, ["shard", "_part"])
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("_first") + F.col("_row") - 1).alias("slot"), "grown_shard"))


def write_shards(docs: DataFrame, shards: int, path: str) -> None:
    """Write whole documents below ``path``, one folder ``shard=N`` per shard."""
    (docs.withColumn("shard", jump_shard(F.col("doc_id"), shards))
     .write.partitionBy("shard").parquet(path))
