"""Removal of passages that repeat across documents, whole paragraphs or parts of them.

A paragraph is a line of a text.  Bands of MinHash values are tuned so that
nearly all pairs above the similarity threshold meet in one.  Paragraphs that
collide are compared by the exact Jaccard similarity of their shingles, similar
ones form components, and of each component the first paragraph stays.

A passage may also stand inside longer lines, or be wrapped differently.  Runs of
words, chosen by their own hashes only, are therefore compared across line
breaks: a shared passage has the same runs whatever surrounds it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tickwise.llm.blocks import mix, shingle_hashes, text_blocks, text_bytes, window_hashes, word_table
from tickwise.llm.components import discard, written
from tickwise.llm.links import colliding_similar, crowded, item_filter, passes, set_keys

BLOCK = 4 << 20
BAND_ROWS = 3
RECALL = 0.999
NEAR_RUNS = 8  # of so many runs in a row, one at least is compared
MARGIN = 7  # words left at both ends of a passage, so that no run of eight words is cut apart


def bands_for(percent: int, rows: int = BAND_ROWS, recall: float = RECALL) -> int:
    """How many bands of ``rows`` values let a pair at the threshold meet with that probability."""
    return math.ceil(math.log(1 - recall) / math.log(1 - (percent / 100) ** rows))


def _characters(data: np.ndarray) -> np.ndarray:
    """How many characters begin before each byte, and in all bytes."""
    return np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80, dtype=np.int64)])


def _paragraphs(texts: pa.Array, width: int, min_words: int) -> tuple[np.ndarray, ...]:
    """Of each long enough line: its text's number, its place there, its first word's, its words, its span, and its shingles with edges.

    The span is in characters and has the line break before the line.
    """
    data, bounds = text_bytes(texts)
    starts, _, hashes, bounds_in_words = word_table(texts)
    breaks = np.flatnonzero(data == 10) + 1
    lines = np.concatenate([bounds[:-1], breaks])
    owner = np.concatenate([np.arange(len(texts)), np.searchsorted(bounds, breaks - 1, "right") - 1])
    order = np.lexsort((lines, owner))
    lines, owner = lines[order], owner[order]
    place = np.arange(len(lines)) - np.searchsorted(owner, owner)
    edges = np.searchsorted(starts, np.append(lines, len(data)))
    words = np.maximum(np.diff(edges), 0)
    long = np.flatnonzero(words >= min_words)
    ends = np.append(lines[1:] - 1, len(data))
    last = np.append(owner[1:] != owner[:-1], True)
    ends[last] = bounds[owner[last] + 1]
    chars = _characters(data)
    start, end = (chars[at] - chars[bounds[owner[long]]] for at in (lines[long] - (place[long] > 0), ends[long]))
    shingles, runs = shingle_hashes(hashes, edges, width)
    inside = np.repeat(words >= min_words, np.diff(runs))
    runs = np.concatenate([[0], np.cumsum(np.diff(runs)[long])])
    first = edges[long] - bounds_in_words[owner[long]]
    return owner[long], place[long], first, words[long], start, end - start, shingles[inside], runs


def _band_keys(shingles: np.ndarray, runs: np.ndarray, bands: int) -> np.ndarray:
    """One bucket per paragraph and band, from the smallest values of ``BAND_ROWS`` permutations."""
    keys = np.zeros((len(runs) - 1, bands), np.uint64)
    odd = np.random.default_rng(5).integers(0, 2**63, bands * BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    for i, factor in enumerate(odd):
        least = np.minimum.reduceat(shingles * factor, runs[:-1])
        keys[:, i // BAND_ROWS] = mix(keys[:, i // BAND_ROWS] + least, i + 1)
    return keys


def _only_in_variants(placed: DataFrame, sets: DataFrame, at: Column) -> DataFrame:
    """``item`` and ``first``, the place of variants that must stay too, since they have words that would be lost.

    The paragraph that stays of a component may lack what several of its
    variants have in common.  Of the variants with such a shingle the first stays.
    """
    variants = placed.groupBy("component", "item").agg(F.min(at).alias("first"), F.count(F.lit(1)).alias("rows"))
    stays = variants.groupBy("component").agg(F.min("first").alias("keep"), F.count(F.lit(1)).alias("n")).where("n > 1")
    compared = variants.join(stays, "component").select(
        "item", "first", "rows", F.col("first").eqNullSafe(F.col("keep")).alias("stays")).join(sets, "item")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(s.as_buffer(), np.int64) for s in batch.column("shingles")]
            if found:
                row = pa.array(np.repeat(np.arange(len(found)), [len(s) for s in found]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), *(batch.column(c).take(row) for c in
                                                  ("item", "first", "rows", "stays"))], ["shingle", "item", "first", "rows", "stays"])

    columns = compared.select("item", "first", "rows", "stays", "shingles")
    schema = StructType([StructField("shingle", LongType()), *columns.schema.fields[:-1]])
    return (columns.mapInArrow(spread, schema).groupBy("shingle")
            .agg(F.max("stays").alias("stays"), F.sum("rows").alias("rows"), F.min(F.struct("first", "item")).alias("variant"))
            .where("NOT stays AND rows > 1").select("variant.item", "variant.first").distinct())


def repeated_paragraphs(docs: DataFrame, width: int = 5, percent: int = 80, min_words: int = 20,
                        lossless: bool = True) -> DataFrame:
    """Every paragraph to remove: one like it comes earlier, by ``doc_id`` and place.

    Returns ``doc_id``, ``text_hash`` (of the whole text, to tell rows with one
    ``doc_id`` apart), ``paragraph`` (line number from 0), ``first_word`` (its place in the text), ``n_words``,
    ``keep_doc_id`` and ``keep_paragraph`` (the one that stays),
    ``group_size``, and ``start`` and ``length`` of the characters to cut.  Shorter paragraphs than ``min_words`` always stay, so
    documents without repeated passages do not appear, nor do NULL and empty
    texts.  If ``lossless``, words that several variants of a paragraph share
    stay in one of them.  A row delivered twice repeats no passage of its own copy.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    bands = bands_for(percent)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, max_bytes=BLOCK):
            owner, place, first_word, words, start, length, shingles, runs = _paragraphs(block.column("text"), width, min_words)
            if len(owner):
                keys = set_keys(shingles, runs)
                values = _band_keys(shingles, runs, bands)
                first = np.zeros(len(keys), bool)
                first[np.unique(keys, return_index=True)[1]] = True
                edges = np.concatenate([[0], np.cumsum(first * bands)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(edges, pa.array(values[first].ravel().view(np.int64)))
                own = pa.array(owner)
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id").take(own), block.column("text_hash").take(own), pa.array(place),
                     pa.array(first_word), pa.array(words), pa.array(start), pa.array(length), pa.array(keys), pa.array(np.diff(runs)), lists],
                    ["doc_id", "text_hash", "paragraph", "first_word", "n_words", "start", "length", "item", "size", "bands"])

    rows = written(texts.mapInArrow(sign, "doc_id bigint, text_hash bigint, paragraph bigint, first_word bigint, n_words bigint, "
                                          "start bigint, length bigint, item bigint, size bigint, bands array<bigint>"), "paragraphs")
    counts = rows.groupBy("item").agg(F.count(F.lit(1)).alias("rows"))
    signed = rows.where(F.size("bands") > 0).select("item", "size", F.explode("bands").alias("bucket"))
    buckets = (crowded(signed, "item").groupBy("item", "bucket").agg(F.max("size").alias("size"))
               .join(counts, "item"))

    def sets_of(wanted: np.ndarray) -> DataFrame:
        passed = docs.sparkSession.sparkContext.broadcast(wanted)

        def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in text_blocks(batches, max_bytes=BLOCK):
                *_, shingles, runs = _paragraphs(block.column("text"), width, min_words)
                keys = set_keys(shingles, runs)
                chosen = np.flatnonzero(passes(passed.value, keys))
                found = {int(keys[i]): np.unique(shingles[runs[i]:runs[i + 1]]).tobytes() for i in chosen}
                yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.binary())],
                                                 ["item", "shingles"])

        return texts.select("text").mapInArrow(pick, "item bigint, shingles binary")

    found, sets = colliding_similar(buckets, sets_of, percent)
    at = F.struct("doc_id", "text_hash", "paragraph")
    placed = rows.drop("bands", "size").join(found, "item", "left").withColumn("component", F.coalesce("component", "item"))
    if lossless:
        spared = written(_only_in_variants(placed, sets, at).withColumnRenamed("item", "_item"), "spared-paragraphs")
        placed = placed.join(spared, (F.col("item") == F.col("_item")) & at.eqNullSafe(F.col("first")), "left_anti")
    discard(sets)
    groups = (placed.groupBy("component").agg(F.min(at).alias("keep"), F.count(F.lit(1)).alias("group_size"))
              .where("group_size > 1"))
    return placed.join(groups, "component").where(~at.eqNullSafe(F.col("keep"))).select(
        "doc_id", "text_hash", "paragraph", "first_word", "n_words", F.col("keep.doc_id").alias("keep_doc_id"),
        F.col("keep.paragraph").alias("keep_paragraph"), "group_size", "start", "length")


def _runs(texts: pa.Array, n_words: int, margin: int = 0) -> tuple[np.ndarray, ...]:
    """Of each chosen run of ``n_words`` words: its text's number, its first word's place there, its span without margins, and its key.

    A run is chosen if its key is the smallest of ``NEAR_RUNS`` in a row.  So two
    texts that share ``n_words + NEAR_RUNS - 1`` words share a chosen run there.
    """
    starts, ends, hashes, bounds = word_table(texts)
    keys, edges = window_hashes(hashes, bounds, n_words)
    owner = np.repeat(np.arange(len(texts)), np.diff(edges))
    at = np.arange(len(keys))
    window = np.flatnonzero(at <= np.maximum(edges[owner], edges[owner + 1] - NEAR_RUNS))
    last, least, chosen = edges[owner + 1][window] - 1, keys[window], window.copy()
    for k in range(1, NEAR_RUNS):
        there = np.minimum(window + k, last)
        less = np.flatnonzero(keys[there] < least)
        least[less], chosen[less] = keys[there[less]], there[less]
    chosen = np.unique(chosen)
    owner, place = owner[chosen], chosen - edges[owner[chosen]]
    data, offsets = text_bytes(texts)
    chars, first = _characters(data), bounds[owner] + place
    start, end = (chars[at] - chars[offsets[owner]] for at in (starts[first + margin], ends[first + n_words - 1 - margin]))
    return owner, place, start, end, keys[chosen].view(np.int64)


def _outside(runs: DataFrame, removed: DataFrame, n_words: int) -> DataFrame:
    """The runs that share no word with a removed paragraph."""
    cuts = removed.select("doc_id", "text_hash", F.col("first_word").alias("place"), (F.col("first_word") + F.col("n_words")).alias("cut"))
    text = Window.partitionBy("doc_id", "text_hash")
    is_cut = F.col("cut").isNotNull()
    return (runs.unionByName(cuts, allowMissingColumns=True)
            .withColumn("before", F.max("cut").over(text.orderBy("place").rangeBetween(Window.unboundedPreceding, 0)))
            .withColumn("after", F.min(F.when(is_cut, F.col("place"))).over(
                text.orderBy(F.desc("place")).rangeBetween(Window.unboundedPreceding, 0)))
            .where(~is_cut & (F.coalesce("before", "place") <= F.col("place"))
                   & (F.coalesce("after", F.col("place") + n_words) >= F.col("place") + n_words))
            .drop("cut", "before", "after"))


def repeated_runs(docs: DataFrame, removed: DataFrame | None = None, min_words: int = 20, margin: int = MARGIN) -> DataFrame:
    """Every passage to remove because an earlier text, or an earlier part of its own, has the same words.

    Only text outside the ``removed`` paragraphs counts, so the copy that stays
    is not in one.  The columns are those of ``repeated_paragraphs``;
    ``paragraph`` and ``keep_paragraph`` are NULL, as a passage may be part of a
    line or span several.  Any passage of ``min_words + NEAR_RUNS - 1`` words is
    found.  Its first and last words stay, ``margin`` at least, and passages of
    another text stay whole if less than half would go.  So each run of ``margin + 1``
    words that is cut here stays where it comes first.  NULL and empty texts
    have no passages, and a row delivered twice repeats none of its own copy.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, max_bytes=BLOCK):
            keys, rows = np.unique(_runs(block.column("text"), min_words)[-1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(rows > 1)], ["item", "several"])

    repeated = written(texts.select("text").mapInArrow(count, "item bigint, several boolean").groupBy("item")
                       .agg((F.max("several") | (F.count(F.lit(1)) > 1)).alias("several")).where("several").select("item"), "repeated-keys")
    passed = docs.sparkSession.sparkContext.broadcast(item_filter(repeated))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, max_bytes=BLOCK):
            owner, *columns = _runs(block.column("text"), min_words, margin)
            chosen = np.flatnonzero(passes(passed.value, columns[-1]))
            own = pa.array(owner[chosen])
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id").take(own), block.column("text_hash").take(own),
                 *(pa.array(c[chosen]) for c in columns)],
                ["doc_id", "text_hash", "place", "start", "end", "item"])

    rows = texts.mapInArrow(find, "doc_id bigint, text_hash bigint, place bigint, start bigint, end bigint, item bigint")
    if removed is not None:
        rows = _outside(rows, removed, min_words)
    rows = written(rows, "repeated-runs")
    discard(repeated)
    at = F.struct("doc_id", "text_hash", "place")
    groups = written(rows.groupBy("item").agg(F.min(at).alias("keep"), F.count(F.lit(1)).alias("group_size"))
                     .where("group_size > 1"), "repeated-groups")
    own = F.col("doc_id").eqNullSafe(F.col("keep.doc_id")) & (F.col("text_hash") == F.col("keep.text_hash"))
    later = (rows.join(groups, "item").where(~own | (F.col("place") >= F.col("keep.place") + min_words))
             .withColumn("shift", F.col("place") - F.col("keep.place")))
    source = ["doc_id", "text_hash", "keep.doc_id", "keep.text_hash", "shift"]
    in_order = Window.partitionBy(*source).orderBy("place")
    apart = F.coalesce(F.col("place") > F.lag("place").over(in_order) + min_words, F.lit(False))
    passages = (later.withColumn("apart", apart.cast("int")).withColumn("part", F.sum("apart").over(in_order))
                .groupBy("doc_id", "text_hash", F.col("keep.doc_id").alias("keep_doc_id"),
                         F.col("keep.text_hash").alias("keep_text_hash"), "shift", "part")
                .agg(F.min("place").alias("first_word"), (F.max("place") - F.min("place") + min_words).alias("n_words"),
                     F.max("group_size").alias("group_size"), F.min("start").alias("start"), F.max("end").alias("end"))
                .where((F.col("n_words") >= 4 * margin) | F.col("doc_id").eqNullSafe(F.col("keep_doc_id"))))
    no_line = F.lit(None).cast("bigint")
    return passages.select("doc_id", "text_hash", no_line.alias("paragraph"), (F.col("first_word") + margin).alias("first_word"),
                           (F.col("n_words") - 2 * margin).alias("n_words"), "keep_doc_id",
                           no_line.alias("keep_paragraph"), "group_size", "start",
                           (F.col("end") - F.col("start")).alias("length"))


def repeated_passages(docs: DataFrame, lossless: bool = True) -> DataFrame:
    """All that repeats: paragraphs like an earlier one, and in what stays, passages inside or across lines.

    If ``lossless``, eight words in a row that several documents have stay in one
    of them.  Otherwise more of each passage goes.
    """
    paragraphs = written(repeated_paragraphs(docs, lossless=lossless), "repeated-paragraphs")
    return paragraphs.unionByName(repeated_runs(docs, paragraphs, margin=MARGIN if lossless else 0))


def _without(text: str, starts: list[int], ends: list[int]) -> str:
    """``text`` without the spans, which come in order; no line break is left over from a first line."""
    kept, at = [], 0
    for start, end in zip([*starts, len(text)], [*ends, len(text)]):
        if start > at:
            kept.append(text[at + (at > 0 and not kept and text[at] == "\n"):start])
        at = max(at, end)
    return "".join(kept)


def without_paragraphs(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """``docs`` with the ``removed`` paragraphs and passages cut from ``text``; all rows and columns stay."""
    @F.pandas_udf("string")
    def cut(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else _without(t, a, b) for t, a, b in zip(texts, starts, ends)], dtype=object)

    span = F.struct("start", (F.col("start") + F.col("length")).alias("end"))
    cuts = removed.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(
        F.sort_array(F.collect_set(span)).alias("_cuts"))
    some = F.when(F.col("_cuts").isNotNull(), F.col("text"))
    return (docs.join(cuts, docs["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(docs["text"]) == F.col("_hash")), "left")
            .withColumn("text", F.coalesce(cut(some, F.col("_cuts.start"), F.col("_cuts.end")), "text"))
            .select(*docs.columns))
