"""Selection of documents that resemble a target corpus, by importance resampling.

Two generative models over hashed n-grams, one of the target and one of the raw
corpus, give each document an importance weight: how much likelier the target
makes it.  Gumbel noise on the logarithm turns the largest keys into a sample
drawn without replacement in proportion to the weights.

The n-grams run over the shapes of words, not their spelling: letter case, the
characters at their ends, and whether a word repeats the one before.  Layout
debris, shouting and repetition differ in these in any language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tickwise.llm.blocks import mix, shingle_hashes, text_blocks, text_bytes, word_table
from tickwise.llm.components import written

BLOCK = 4 << 20
BUCKETS = 1 << 14
WIDTHS = (1, 2)
SMOOTHING = 5.0

_classes = np.array([0 if chr(b).islower() or b > 127 else 1 if chr(b).isupper() else 2 if chr(b).isdigit() else b
                     for b in range(256)], np.uint64)


def ngram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all n-grams of word shapes, and for each the number of its text."""
    data, _ = text_bytes(texts)
    starts, ends, hashes, bounds = word_table(texts)
    shape = np.zeros(len(starts), np.uint64)
    for at in (starts, np.minimum(starts + 1, ends - 1), np.maximum(ends - 2, starts), ends - 1):
        shape = shape * np.uint64(128) + _classes[data[at]] if len(at) else shape
    again = np.zeros(len(hashes), bool)
    again[1:] = hashes[1:] == hashes[:-1]
    shape = mix(shape * np.uint64(2) + again)
    found, owners = [], []
    for width in WIDTHS:
        runs, edges = shingle_hashes(shape, bounds, width)
        found.append((mix(runs, width) % np.uint64(BUCKETS)).astype(np.int64))
        owners.append(np.repeat(np.arange(len(texts)), np.diff(edges)))
    return np.concatenate(found), np.concatenate(owners)


def log_ratios(docs: DataFrame, target_ids: DataFrame) -> np.ndarray:
    """The log of target over raw frequency for each n-gram bucket.

    The raw model counts every document.  ``target_ids`` is a bounded set of
    ``doc_id`` whose documents are the target.  Smoothing draws buckets with few
    expected occurrences towards 0.
    """
    marked = docs.select("doc_id", "text").join(
        F.broadcast(target_ids.select("doc_id").distinct().withColumn("target", F.lit(1))), "doc_id", "left")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, BUCKETS), np.int64)
        for block in text_blocks(batches, max_bytes=BLOCK):
            buckets, owner = ngram_buckets(block.column("text"))
            target = block.column("target").is_valid().to_numpy(zero_copy_only=False)[owner]
            totals += [np.bincount(buckets, minlength=BUCKETS), np.bincount(buckets[target], minlength=BUCKETS)]
        found = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(totals[0][found]), pa.array(totals[1][found])],
                                         ["bucket", "raw", "target"])

    counts = (marked.select("text", "target").mapInArrow(count, "bucket bigint, raw bigint, target bigint")
              .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toArrow())
    raw, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    raw[counts.column("bucket")] = counts.column("raw")
    target[counts.column("bucket")] = counts.column("target")
    expected = raw * (target.sum() / max(1.0, raw.sum()))
    return np.log((target + SMOOTHING) / (expected + SMOOTHING))


def _weights(block: pa.RecordBatch, ratios: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The log weight of each text, and its key with Gumbel noise.

    The noise follows from ``doc_id`` and ``seed``, so a lost task gives the
    same keys again.  Empty and NULL texts have log weight 0.
    """
    buckets, owner = ngram_buckets(block.column("text"))
    weights = np.bincount(owner, ratios[buckets], minlength=block.num_rows)
    ids = block.column("doc_id").cast(pa.int64()).fill_null(-1).to_numpy().view(np.uint64)
    uniform = ((mix(mix(ids, seed + 1), 5) >> np.uint64(11)).astype(float) + 0.5) / 2**53
    return weights, weights - np.log(-np.log(uniform))


def kth_largest(values: DataFrame, column: str, k: int, bins: int = 4096) -> float:
    """The exact k-th largest value of a column, by histograms of ever narrower ranges."""
    low, high = values.agg(F.min(column), F.max(column)).first()
    while low < high:
        inside = values.where(F.col(column).between(low, high))
        width = (high - low) / bins
        place = F.least(F.floor((F.col(column) - low) / width), F.lit(bins - 1)) if width else F.lit(0)
        groups = (inside.groupBy(place.alias("bin")).agg(F.count(F.lit(1)).alias("n"), F.min(column).alias("low"),
                                                         F.max(column).alias("high"))
                  .orderBy(F.desc("low")).collect())
        for group in groups:
            if k <= group["n"]:
                break
            k -= group["n"]
        low, high = group["low"], group["high"]
    return low


def resample(docs: DataFrame, target_ids: DataFrame, k: int | None = None, seed: int = 0) -> DataFrame:
    """The ``k`` documents with the largest keys, with all their columns and ``log_weight``.

    Without ``k``, as many as the target model makes at least as likely as the
    raw one.  Rows that tie with the last key, such as a document delivered
    twice, are all taken.  An empty table gives an empty result.
    """
    ratios = docs.sparkSession.sparkContext.broadcast(log_ratios(docs, target_ids))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, max_bytes=BLOCK):
            columns = _weights(block, ratios.value, seed)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["log_weight", "key"])

    weights = written(docs.select("doc_id", "text").mapInArrow(weigh, "log_weight double, key double"),
                      "importance-weights")
    k = min(weights.count(), k if k is not None else weights.where("log_weight >= 0").count())
    last = kth_largest(weights, "key", k) if k else np.inf
    names = docs.columns

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, max_bytes=BLOCK):
            log_weights, keys = _weights(block, ratios.value, seed)
            rows = pa.RecordBatch.from_arrays([*block.columns, pa.array(log_weights)], [*names, "log_weight"])
            yield rows.filter(pa.array(keys >= last))

    return docs.mapInArrow(pick, StructType([*docs.schema.fields, StructField("log_weight", DoubleType())]))


def labelled_targets(labels: DataFrame, max_rows: int = 20_000) -> DataFrame:
    """At most ``max_rows`` documents labelled as good, chosen by a hash of ``doc_id``."""
    return (labels.where("quality = 1").select("doc_id").distinct()
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
