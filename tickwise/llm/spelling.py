"""Spelling variants of words: each word's near words, and the form it most likely stands for.

Two words are near if one inserted, deleted or replaced character turns one into
the other.  Such an edit leaves one half of the word as it is.  So words meet in
one bucket only if they share a half.  There an index of suffix ranks over the
words matches that half exactly, from the outer end of the word inwards, and
goes on across the other half with one error allowed.  The left half is matched
in an index over reversed words.

Buckets have a bounded number of words, however many words share a half.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.blocks import text_blocks
from tickwise.llm.components import written

LETTERS = "A-Za-zÀ-ÿ"
BLOCK = 4 << 20
HELD_WORDS = 200_000
BUCKET_WORDS = 40_000


def word_counts(docs: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """``word`` and ``n``, how often it occurs in all texts, for words long and frequent enough.

    Words are maximal runs of Latin letters; only A-Z are lower-cased.  NULL and
    empty texts have none.
    """
    pattern = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        rows = lambda: pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())],
                                                  ["word", "n"])
        for block in text_blocks(batches, max_bytes=BLOCK):
            text = "\n".join(filter(None, block.column("text").to_pylist()))
            found.update(map(re.Match.group, pattern.finditer(text.encode().lower().decode())))
            if len(found) > HELD_WORDS:
                yield rows()
                found.clear()
        yield rows()

    return (docs.select("text").mapInArrow(count, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


class SuffixRanks:
    """Ranks of all suffixes of delimited words, to extend a match to the left symbol by symbol.

    ``symbols`` holds the words, each followed by the delimiter 0.  A match is
    the interval of suffixes that begin with it.
    """

    def __init__(self, symbols: np.ndarray):
        self.n = len(symbols)
        ends = np.flatnonzero(symbols == 0)
        self.words = len(ends)
        self.owner = np.searchsorted(ends, np.arange(self.n))
        end, longest = ends[self.owner], int(np.diff(ends, prepend=-1).max(initial=1))
        rank, width, order = symbols.astype(np.int64), 1, np.arange(self.n)
        while True:  # suffixes ordered by 2, 4, 8... symbols; equal ones stay in the order of their words
            there = np.arange(self.n) + width
            follows = np.where(there <= end, rank[np.minimum(there, self.n - 1)] + 1, 0)
            key = rank * (self.n + 1) + follows
            order = np.argsort(key, kind="stable")
            ordered = key[order]
            rank[order] = np.cumsum(np.append(False, ordered[1:] != ordered[:-1]))
            width *= 2
            if width >= longest:
                break
        self.order = order
        self.before = symbols[order - 1].astype(np.int64)  # the symbol before each suffix
        rows = np.argsort(self.before, kind="stable")
        self.keys = self.before[rows] * self.n + rows

    def extend(self, symbol: np.ndarray, edge: np.ndarray) -> np.ndarray:
        """The edge of the interval once ``symbol`` stands before the match."""
        return np.searchsorted(self.keys, symbol * self.n + edge)

    def branches(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every symbol found before each match, as the match's number and the symbol."""
        spans, which = np.unique(low * (self.n + 1) + high, return_inverse=True)
        first, width = spans // (self.n + 1), spans % (self.n + 1) - spans // (self.n + 1)
        span = np.repeat(np.arange(len(spans)), width)
        at = np.arange(len(span)) + np.repeat(first - np.cumsum(width) + width, width)
        top = int(self.before.max()) + 1
        found = np.unique(span * top + self.before[at])
        found = found[found % top > 0]
        bounds = np.searchsorted(found, np.arange(len(spans) + 1) * top)
        count = np.diff(bounds)[which]
        match = np.repeat(np.arange(len(low)), count)
        at = np.arange(len(match)) + np.repeat(bounds[which] - np.cumsum(count) + count, count)
        return match, found[at] % top

    def whole_words(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The matches up to the delimiter that are whole words: their numbers, and the words'."""
        place = np.minimum(np.searchsorted(self.keys[:self.words], low), self.words - 1)
        at = self.keys[place]
        match = np.flatnonzero((at >= low) & (at < high))
        return match, self.owner[self.order[at[match]]]


def _with_one_error(index: SuffixRanks, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray,
                    exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of the index one error away from each query, its last ``exact`` symbols being right.

    An error that several places explain, such as a letter missing from a row
    of equal ones, is taken at the leftmost, so no pair comes twice.
    """
    low, high, left = np.zeros(len(starts), np.int64), np.full(len(starts), index.words), sizes.copy()
    query = np.arange(len(starts))
    wrong = [np.zeros(0, np.int64)] * 4  # query, interval and symbols left of matches with an error
    found = []
    while len(query) or len(wrong[0]):
        q, lo, hi, rest = wrong
        symbol = symbols[starts[q] + rest - 1]
        lo, hi = index.extend(symbol, lo), index.extend(symbol, hi)
        alive = lo < hi
        grown = [[q[alive], lo[alive], hi[alive], rest[alive] - 1]]

        free = np.flatnonzero(sizes[query] - left >= exact[query])
        q, lo, hi, rest = query[free], low[free], high[free], left[free]
        here = np.where(rest > 0, symbols[starts[q] + np.maximum(rest, 1) - 1], 0)
        following = np.where(rest > 1, symbols[starts[q] + np.maximum(rest, 2) - 2], 0)
        missing = (rest > 0) & (here != following)
        grown.append([q[missing], lo[missing], hi[missing], rest[missing] - 1])
        match, other = index.branches(lo, hi)
        match, other = match[other != here[match]], other[other != here[match]]
        new = [q[match], index.extend(other, lo[match]), index.extend(other, hi[match])]
        grown.append([*new, rest[match]])
        replaced = rest[match] > 0
        grown.append([*(x[replaced] for x in new), rest[match][replaced] - 1])

        q, lo, hi, rest = (np.concatenate(x) for x in zip(*grown))
        done = rest == 0
        match, word = index.whole_words(lo[done], hi[done])
        found.append((q[done][match], word))
        wrong = [x[~done] for x in (q, lo, hi, rest)]

        more = left > 0
        query, low, high, left = query[more], low[more], high[more], left[more]
        symbol = symbols[starts[query] + left - 1]
        low, high, left = index.extend(symbol, low), index.extend(symbol, high), left - 1
        alive = low < high
        query, low, high, left = query[alive], low[alive], high[alive], left[alive]
    return tuple(np.concatenate(x) for x in zip(*found))


def near_pairs(words: list[str], queries: list[str], right: bool) -> tuple[np.ndarray, np.ndarray]:
    """Places of a query and of a near word that keeps the query's right (or else left) half.

    ``words`` are distinct.  The right half is the longer one if they differ.
    """
    if not words or not queries:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    turned = [w if right else w[::-1] for w in (*words, *queries)]
    codes = np.frombuffer("".join(w + "\0" for w in turned).encode("utf-32-le"), np.uint32)
    symbols = np.unique(codes, return_inverse=True)[1].astype(np.int64)
    ends = np.flatnonzero(symbols == 0)
    starts = np.append(0, ends[:-1] + 1)[len(words):]
    sizes = ends[len(words):] - starts
    index = SuffixRanks(symbols[:ends[len(words) - 1] + 1])
    return _with_one_error(index, symbols, starts, sizes, (sizes + 1) // 2 if right else sizes // 2)


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``n``, how often the near word occurs, for each word and each word near it.

    ``words`` has distinct ``word`` and their ``n``.
    """
    length = F.length("word")
    halves = []
    for right in (True, False):
        own = F.ceil(length / 2) if right else F.floor(length / 2)
        for size in (own, F.ceil((length + 1) / 2) if right else F.floor((length + 1) / 2),
                     F.ceil((length - 1) / 2) if right else F.floor((length - 1) / 2)):
            size = size.cast("int")
            text = F.when(size == 0, "").otherwise(F.right("word", size) if right else F.left("word", size))
            halves.append(F.struct(F.lit(right).alias("right"), text.alias("half"), (size == own).alias("asks")))
    rows = words.select("word", "n", F.explode(F.array_distinct(F.array(*halves))).alias("key")).select("word", "n", "key.*")

    slices = (rows.groupBy("right", "half").agg(F.ceil(F.count(F.lit(1)) / BUCKET_WORDS).alias("slices"))
              .where("slices > 1"))
    dealt = (rows.join(slices, ["right", "half"], "left").fillna(1, ["slices"])
             .withColumn("own", F.pmod(F.xxhash64("word"), "slices"))
             .withColumn("slice", F.explode(F.when(F.col("asks"), F.expr("sequence(0, slices - 1)")).otherwise(F.array("own")))))
    buckets = 1 + 4 * words.count() // BUCKET_WORDS

    def search(group: pa.Table) -> pa.Table:
        right = group.column("right")[0].as_py()
        present = group.filter(group.column("indexed"))
        indexed = dict(zip(*(present.column(c).to_pylist() for c in ("word", "n"))))
        placed = set(zip(*(present.column(c).to_pylist() for c in ("word", "half"))))
        queries = list(set(group.filter(group.column("asks")).column("word").to_pylist()))
        words = list(indexed)
        pairs = [(queries[q], words[w]) for q, w in zip(*near_pairs(words, queries, right))]
        if right:  # a word that is here for another half is found where it is for this one
            pairs = [(q, w) for q, w in pairs if (w, q[len(q) // 2:]) in placed]
        else:  # those that keep both halves are found on the right
            pairs = [(q, w) for q, w in pairs if (w, q[:len(q) // 2]) in placed and not w.endswith(q[len(q) // 2:])]
        return pa.table({"word": pa.array([q for q, _ in pairs], pa.string()), "near": pa.array([w for _, w in pairs], pa.string()),
                         "n": pa.array([indexed[w] for _, w in pairs], pa.int64())})

    return (dealt.select("right", F.pmod(F.xxhash64("half", "slice"), F.lit(buckets)).alias("bucket"), "half", "word", "n", "asks",
                         (F.col("slice") == F.col("own")).alias("indexed"))
            .groupBy("right", "bucket").applyInArrow(search, "word string, near string, n bigint"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last of the forms that follow from each ``word``'s ``form``."""
    step = forms.select(F.col("word").alias("root"), F.col("form").alias("next"))
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        roots = written(roots.join(step, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            return roots.drop("moved")


def spelling_variants(docs: DataFrame, min_length: int = 7, min_count: int = 2, times: int = 10) -> DataFrame:
    """Every word of the texts with the form it is most likely a variant of.

    Returns ``word``; ``form``, its most frequent near word (of equal ones the
    first in code-point order) if that occurs at least ``times`` as often, else
    NULL; ``root``, where the forms lead in the end, the word itself without
    one; ``n``; ``n_near``, how many words are near; and ``form_n``.  An empty
    table gives no rows.  Each row of ``docs`` counts, repeated ones too.
    """
    words = written(word_counts(docs, min_length, min_count), "words")
    best = F.min(F.struct((-F.col("n")).alias("n"), F.col("near").alias("word")))
    near = near_words(words).groupBy("word").agg(best.alias("best"), F.count(F.lit(1)).alias("n_near"))
    is_form = -F.col("best.n") >= times * F.col("n")
    rows = written(words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(is_form, -F.col("best.n")).alias("form_n")), "word-forms")
    roots = _roots(rows.where("form IS NOT NULL").select("word", "form"))
    return rows.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
