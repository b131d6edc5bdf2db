"""Links between similar shingle sets that share a bucket, without all pairs of a bucket.

Both near-duplicate operators find candidates as items in common buckets and
then need the exact similarity of their sets.  Buckets of copies can be large,
so every item is first compared with the hub of its bucket, the item that meets
most others or stands for most rows: variants mostly link to the original.
Buckets whose items are then still in different components are compared in full:
small sets in blocks within a task, large ones as joined pairs.  That loses no
link between components, and pairs inside one add nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.blocks import mix
from tickwise.llm.components import connected_components, discard, written

FILTER_BITS = 1 << 26
BLOCK_ITEMS = 512
BLOCK_SHINGLES = 1 << 21
SLICE = 4096


def set_keys(hashes: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """A 64-bit key of the shingles between each two edges; without shingles it is 0."""
    sums = np.zeros(len(edges) - 1, np.uint64)
    filled = np.flatnonzero(np.diff(edges))
    if len(filled):
        sums[filled] = mix(np.add.reduceat(mix(hashes, 21), edges[filled]), 22)
    return sums.view(np.int64)


def item_filter(items: DataFrame) -> np.ndarray:
    """A filter of fixed size that passes all ``items`` and few others, as 64 bits per number."""
    bit = F.pmod("item", F.lit(FILTER_BITS))
    words = (items.groupBy(F.floor(bit / 64).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, int(pmod(item, 64)))")).alias("bits"))
             .toArrow())
    wanted = np.zeros(FILTER_BITS // 64, np.int64)
    wanted[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return wanted.view(np.uint64)


def passes(wanted: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Which of the ``items`` a filter lets through."""
    bits = items.view(np.uint64) & np.uint64(FILTER_BITS - 1)
    return (wanted[(bits >> np.uint64(6)).astype(np.int64)] >> (bits & np.uint64(63))) & np.uint64(1) > 0


def _sets(items: DataFrame, sets_of: Callable[[np.ndarray], DataFrame]) -> DataFrame:
    """``item`` and ``shingles`` of the ``items``; no other sets are shuffled but for a few."""
    return written(sets_of(item_filter(items)).groupBy("item").agg(F.first("shingles").alias("shingles")), "shingle-sets")


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("item"))


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets share at least ``percent`` of their union."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("left"), batch.column("right")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (left, right))
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(sets.select(F.col("item").alias("a"), F.col("shingles").alias("left")), "a")
            .join(sets.select(F.col("item").alias("b"), F.col("shingles").alias("right")), "b")
            .select("a", "b", "left", "right").mapInArrow(compare, "a bigint, b bigint"))


def crowded(buckets: DataFrame, member: str) -> DataFrame:
    """The rows of buckets that hold more than one ``member``."""
    several = buckets.groupBy("bucket").agg((F.min(member) < F.max(member)).alias("several")).where("several")
    return buckets.join(several, "bucket", "left_semi")


def _pair(left: str, right: str) -> list:
    return [F.greatest(left, right).alias("a"), F.least(left, right).alias("b")]


def _sizes_fit(left: str, right: str, percent: int) -> Column:
    return F.least(left, right) * 100 >= F.greatest(left, right) * percent


def hub_pairs(buckets: DataFrame, percent: int, order: tuple[str, ...] = ("rows",)) -> DataFrame:
    """Each item of a bucket with the item there that comes last by ``order``, as ``a`` and ``b``.

    Pairs whose sets differ too much in ``size`` are left out.
    """
    hubs = buckets.groupBy("bucket").agg(F.max(F.struct(*order, "item", "size")).alias("hub"))
    return (buckets.join(hubs, "bucket")
            .where((F.col("item") != F.col("hub.item")) & _sizes_fit("size", "hub.size", percent))
            .select(*_pair("item", "hub.item")).distinct())


def with_company(buckets: DataFrame) -> DataFrame:
    """``buckets`` with ``company``: how many items an item meets in all its buckets together.

    Among variants of a text it is largest for the original.  Each variant has
    shingles of its own, which come first in its prefix and meet nobody.
    """
    held = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("held"))
    company = buckets.join(held, "bucket").groupBy("item").agg(F.sum("held").alias("company"))
    return buckets.join(company, "item")


def reachable(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of sets that links within the list connect, each with the first set it is connected to.

    The overlaps of all sets come from products of their incidence matrix, a
    slice of the shingles at a time.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, code, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    repeated = seen[code] > 1
    owner, code = owner[repeated], (np.cumsum(seen > 1) - 1)[code[repeated]]
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    shared = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, int(code[-1]) + 1 if len(code) else 0, SLICE):
        low, high = np.searchsorted(code, [start, start + SLICE])
        incidence = np.zeros((len(sets), min(SLICE, int(code[high - 1]) - start + 1)), np.float32)
        incidence[owner[low:high], code[low:high] - start] = 1
        shared += (incidence @ incidence.T).astype(np.int64)
    similar = 100 * shared >= percent * (sizes[:, None] + sizes - shared)

    first = np.full(len(sets), -1)
    for root in range(len(sets)):
        front = np.array([root]) if first[root] < 0 else np.zeros(0, int)
        while len(front):
            first[front] = root
            front = np.flatnonzero(similar[front].any(axis=0) & (first < 0))
    member = np.flatnonzero(first != np.arange(len(sets)))
    return member, first[member]


def bucket_links(buckets: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``a`` and ``b`` that connect all items of a bucket which links inside it connect.

    All sets of a bucket are compared.  Large buckets are dealt into blocks, and
    each two blocks meet in one group of bounded size.  A group returns at most
    one row per item, however many of its pairs are similar.
    """
    totals = buckets.groupBy("bucket").agg(F.ceil(F.greatest(
        F.count(F.lit(1)) / BLOCK_ITEMS, F.sum("size") / BLOCK_SHINGLES)).alias("blocks"))
    own, other = F.pmod("item", "blocks"), F.col("other")
    dealt = (buckets.join(totals, "bucket").withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
             .where((other != own) | (F.col("blocks") == 1))
             .select("bucket", "item", F.least(own, other).alias("low"), F.greatest(own, other).alias("high")))

    def connect(group: pa.Table) -> pa.Table:
        found = reachable([np.frombuffer(s.as_buffer(), np.uint64) for s in group.column("shingles")], percent)
        items = group.column("item").combine_chunks()
        return pa.table({"a": items.take(pa.array(found[0])), "b": items.take(pa.array(found[1]))})

    return dealt.join(sets, "item").groupBy("bucket", "low", "high").applyInArrow(connect, "a bigint, b bigint")


def _needed(left: str, right: str, percent: int) -> Column:
    """How many shingles sets of these sizes must share to be similar."""
    return F.ceil((F.col(left) + F.col(right)) * percent / (100 + percent))


def _enough_in_common(pairs: DataFrame, buckets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose prefixes share enough for their sets to be similar.

    What a set has beyond its prefix is one less than the threshold takes of
    its size.  The shingles common to both prefixes must make up the rest of the
    overlap that the pair needs.
    """
    left, right = (buckets.select("bucket", F.col("item").alias(i), F.col("size").alias(f"size_{i}")) for i in "ab")
    beyond = F.ceil(F.greatest("size_a", "size_b") * percent / 100) - 1
    return (pairs.join(left, "a").join(right, ["b", "bucket"]).groupBy("a", "b", "size_a", "size_b")
            .agg(F.count(F.lit(1)).alias("common")).where(F.col("common") + beyond >= _needed("size_a", "size_b", percent))
            .select("a", "b"))


def _members(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """All pairs of an item of group ``a`` and one of group ``b``."""
    left, right = (members.select(F.col("group").alias(side), F.col("item").alias(f"item_{side}")) for side in "ab")
    return pairs.join(left, "a").join(right, "b").select(*_pair("item_a", "item_b"))


def _open_pairs(buckets: DataFrame, members: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """Pairs of groups that share a bucket, may be similar, and have items in different components.

    Similar sets share a shingle among the first few of both, fewer than their
    prefixes have: one more than the shingles of each that need not be shared.
    """
    placed = (members.join(connected_components(links), "item", "left").withColumn("component", F.coalesce("component", "item"))
              .groupBy("group").agg(F.min("component").alias("low"), F.max("component").alias("high")))
    spread = buckets.join(placed, F.col("item") == F.col("group")).drop("group", "rows")
    unsettled = (spread.groupBy("bucket").agg((F.min("low") < F.max("high")).alias("open")).where("open"))
    spread = spread.join(unsettled, "bucket", "left_semi")
    other = spread.select("bucket", *(F.col(c).alias(f"_{c}") for c in ("item", "size", "place", "low", "high")))
    needed = _needed("size", "_size", percent)
    return (spread.join(other, "bucket")
            .where((F.col("item") > F.col("_item")) & _sizes_fit("size", "_size", percent)
                   & (F.col("place") <= F.col("size") - needed) & (F.col("_place") <= F.col("_size") - needed)
                   & (F.least("low", "_low") < F.greatest("high", "_high")))
            .select(*_pair("item", "_item")).distinct())


def all_similar(buckets: DataFrame, members: DataFrame, sets_of: Callable[[np.ndarray], DataFrame], percent: int) -> DataFrame:
    """``item`` and ``component``: every link between items whose groups share a bucket counts.

    Items with equal prefixes and sizes are one group.  ``buckets`` has
    ``bucket`` (a shingle of the group's prefix), ``place`` (where it stands
    there), ``item`` (the group), ``size`` of its sets and ``rows``, how many
    rows it stands for.  ``members`` has ``group``, ``item`` and ``size``.  Pairs of
    groups are filtered first; their members' sets decide.  ``sets_of`` takes a
    filter over ``item`` modulo its length and returns ``item`` and ``shingles``,
    sorted unsigned 64-bit hashes in bytes.
    """
    buckets, members = written(buckets, "shared-buckets"), written(members, "group-members")
    several = crowded(members.withColumnRenamed("group", "bucket"), "item")
    to_hubs = hub_pairs(with_company(buckets), percent, ("company", "rows"))
    to_hubs = written(_enough_in_common(to_hubs, buckets, percent), "hub-pairs")
    pairs = written(_members(to_hubs, members), "item-pairs")
    sets = _sets(_ends(pairs).unionByName(several.select("item")), sets_of)
    links = written(_similar(pairs, sets, percent).unionByName(bucket_links(several, sets, percent)), "hub-links")
    discard(pairs, sets)

    rest = written(_enough_in_common(_open_pairs(buckets, members, links, percent), buckets, percent)
                   .join(to_hubs, ["a", "b"], "left_anti"), "open-pairs")
    discard(to_hubs, buckets)
    pairs = written(_members(rest, members), "item-pairs")
    sets = _sets(_ends(pairs), sets_of)
    found = connected_components(links.unionByName(_similar(pairs, sets, percent)))
    discard(links, rest, members, pairs, sets)
    return found


def _open(buckets: DataFrame, links: DataFrame) -> DataFrame:
    """The rows of buckets whose items ``links`` leave in several components."""
    placed = buckets.join(connected_components(links), "item", "left").select(
        "bucket", "item", "size", F.coalesce("component", "item").alias("component"))
    return crowded(placed, "component")


def colliding_similar(buckets: DataFrame, sets_of: Callable[[np.ndarray], DataFrame],
                      percent: int) -> tuple[DataFrame, DataFrame]:
    """``item`` and ``component`` from all links between items that share a random bucket, and the items' sets.

    ``buckets`` has ``bucket``, ``item``, ``size`` and ``rows``; ``sets_of`` is as
    above; any ``size`` fits any other.  The sets are small enough to send one to
    each of its buckets.
    """
    buckets = written(buckets, "shared-buckets")
    sets = _sets(buckets, sets_of)
    links = written(_similar(hub_pairs(buckets, 0), sets, percent), "hub-links")
    unsettled = written(_open(buckets, links), "open-buckets")
    discard(buckets)
    found = connected_components(links.unionByName(bucket_links(unsettled, sets, percent)))
    discard(links, unsettled)
    return found, sets
