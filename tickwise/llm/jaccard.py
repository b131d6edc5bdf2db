"""Exact similarity join of documents on word n-grams, by a grouped prefix join.

The shingles of every document are put in one order, rare ones first.  Two sets
that overlap enough must share a shingle among the first few of both, their
prefixes.  Documents with the same prefix and size form one group, and groups
that share a prefix shingle and fit in size are candidates.  Their members'
whole sets decide.  Shingles that many documents share come last in the order
and thus in few prefixes; the order only steers the work, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.blocks import shingle_hashes, text_blocks, word_hashes
from tickwise.llm.components import discard, written
from tickwise.llm.links import all_similar, crowded, passes, set_keys

BLOCK = 4 << 20
FREQUENT_IN_BLOCK = 2


def _sets(block: pa.RecordBatch, width: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The key and the sorted distinct shingles of each text."""
    hashes, edges = shingle_hashes(*word_hashes(block.column("text")), width)
    return set_keys(hashes, edges), [np.unique(hashes[a:b]) for a, b in zip(edges, edges[1:])]


def frequent_shingles(docs: DataFrame, width: int, most: int = 1_000_000) -> np.ndarray:
    """At most ``most`` of the shingles found in the most documents, the rarest first.

    Every document is counted; a shingle enters by occurring several times in
    some block.  The table has a fixed size, and any table gives right results.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, max_bytes=BLOCK):
            found, n = np.unique(np.concatenate(_sets(block, width)[1]), return_counts=True)
            often = n >= FREQUENT_IN_BLOCK
            yield pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)), pa.array(n[often])],
                                             ["shingle", "n"])

    counts = written(docs.select("text").mapInArrow(count, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n")),
                     "shingle-counts")
    step = F.floor(F.log2("n") * 8)
    least = None
    for row in counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        most -= row["count"]
        if most < 0:
            break
        least = row["step"]
    top = counts.where(step >= least).toArrow() if least is not None else None
    discard(counts)
    if top is None:
        return np.zeros(0, np.uint64)
    shingles, n = (top.column(c).to_numpy() for c in ("shingle", "n"))
    return shingles[np.lexsort((shingles, n))].view(np.uint64)


def _prefix(shingles: np.ndarray, percent: int, frequent: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """The first shingles of a set in the common order, as many as the threshold needs."""
    size = len(shingles) - -(-percent * len(shingles) // 100) + 1
    place = np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)
    known = frequent[place] == shingles
    rare = shingles[~known][:size]
    if len(rare) < size:
        common = shingles[known][np.argsort(ranks[place[known]])]
        rare = np.concatenate([rare, common[:size - len(rare)]])
    return rare


def jaccard_components(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents that links of at least ``percent`` Jaccard similarity connect.

    Returns ``doc_id``, ``n_shingles`` (distinct runs of ``width`` words; the
    whole sequence of a shorter text), ``component_id``, the smallest
    ``doc_id`` reachable, and ``text_hash`` (``xxhash64`` of the text, to tell
    rows with one ``doc_id`` apart).  NULL and empty texts have no shingles and no links.
    Equal sets are always linked.  Sets are told apart by 64-bit keys, which are
    all but certain to differ up to a billion distinct texts.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    by_rank = frequent_shingles(texts, width)
    if not len(by_rank):
        by_rank = np.zeros(1, np.uint64)
    order = np.argsort(by_rank)
    shared = docs.sparkSession.sparkContext.broadcast((by_rank[order], order))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, max_bytes=BLOCK):
            keys, sets = _sets(block, width)
            seen, firsts = set(), []
            for key, shingles in zip(keys.tolist(), sets):
                new = len(shingles) and key not in seen
                firsts.append(_prefix(shingles, percent, *shared.value).view(np.int64) if new else None)
                seen.add(key)
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), block.column("text_hash"), pa.array(keys), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(firsts, pa.list_(pa.int64()))], ["doc_id", "text_hash", "item", "n_shingles", "prefix"])

    rows = written(texts.mapInArrow(prefixes, "doc_id bigint, text_hash bigint, item bigint, n_shingles bigint, "
                                              "prefix array<bigint>"), "prefixes")
    rows = rows.withColumn("group", F.when(F.col("prefix").isNotNull(), F.xxhash64("n_shingles", "prefix")))
    members = rows.where("n_shingles > 0").groupBy("item").agg(
        F.max("group").alias("group"), F.first("n_shingles").alias("size"), F.count(F.lit(1)).alias("rows"))
    prefixes = rows.where("group IS NOT NULL").groupBy("group").agg(F.first("prefix").alias("prefix"))
    groups = members.groupBy(F.col("group").alias("item")).agg(F.first("size").alias("size"), F.sum("rows").alias("rows"))
    buckets = crowded(prefixes.select(F.col("group").alias("item"), F.posexplode("prefix").alias("place", "bucket")), "item")

    def sets_of(wanted: np.ndarray) -> DataFrame:
        passed = docs.sparkSession.sparkContext.broadcast(wanted)

        def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in text_blocks(batches, max_bytes=BLOCK):
                keys, sets = _sets(block, width)
                found = {k: s.tobytes() for k, s, ok in zip(keys.tolist(), sets, passes(passed.value, keys))
                         if ok and len(s)}
                yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.binary())],
                                                 ["item", "shingles"])

        return texts.select("text").mapInArrow(pick, "item bigint, shingles binary")

    found = all_similar(buckets.join(groups, "item"), members.select("group", "item", "size"), sets_of, percent)
    placed = rows.drop("prefix", "group").join(found, "item", "left").withColumn(
        "component", F.coalesce("component", "item"))
    lowest = (placed.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"),
                                                                       F.count(F.lit(1)).alias("members"))
              .where("members > 1").drop("members"))
    return placed.join(lowest, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "doc_id"))
        .otherwise(F.col("doc_id")).alias("component_id"), "text_hash")
