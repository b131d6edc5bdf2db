"""Document fingerprints from content-defined chunks.

A gear hash rolls over the bytes of a text and marks cuts that depend on the
last few bytes only, so an insertion moves the cuts near it and leaves all
others in place.  Chunk sizes are normalised: cuts are rarer before the normal
size is reached and more frequent after it.  The same rules hold at every place
of a text, so a passage has the same chunks wherever it stands.

Every text is cut at the common scale.  Short texts are cut at finer scales too,
at which they have several chunks.  The fingerprint is the set of chunk digests
with their scales and lengths.  Containment is taken at the finest scale that
both texts have: the shared length over the length of the shorter text's chunks.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.blocks import run_hashes, text_blocks, text_bytes

# Each scale: the longest text cut at it, in bytes; a chunk's least, normal and largest size; and of how many bytes one
# may end a chunk, as a power of two, before the normal size and after it.  Half of a text that is too long for the next
# finer scale always holds a whole chunk.
SCALES = [(math.inf, 8, 24, 128, 5, 3), (256, 4, 12, 48, 4, 2), (96, 4, 6, 16, 3, 2), (32, 1, 2, 4, 2, 1)]
_gear = np.random.default_rng(11).integers(0, 2**32, 256, dtype=np.uint32)


def _marks(data: np.ndarray, window: int, powers: tuple[int, int]) -> list[list[int]]:
    """Positions after which a text may be cut: the rare marks and the frequent ones.

    The hash covers the last ``window`` bytes, and no chunk is shorter, so no
    mark that counts depends on what stands before the text.
    """
    found = [[], []]
    for start in range(0, len(data), 1 << 20):
        first = max(0, start - window + 1)
        rolled = _gear[data[first:start + (1 << 20)]]
        width = 1
        while width < window:
            rolled[width:] = rolled[width:] + (rolled[:-width] << np.uint32(width))
            width *= 2
        rolled = rolled[start - first:]
        rolled = (rolled * np.uint32(0x9E3779B1)) ^ (rolled >> np.uint32(15)) * np.uint32(0x85EBCA77)
        for positions, power in zip(found, powers):
            positions.extend((np.flatnonzero(rolled < np.uint32(1 << (32 - power))) + start + 1).tolist())
    return found


def chunk_starts(data: np.ndarray, bounds: np.ndarray, scale: int = 0) -> np.ndarray:
    """Where the chunks of all texts start at a scale, and the end of the last."""
    _, least, normal, largest, *powers = SCALES[scale]
    rare, frequent = _marks(data, least, powers)
    for marks in (rare, frequent):
        marks.append(len(data) + largest)  # lies behind every text
    i = j = 0
    starts = []
    for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
        while start < end:
            starts.append(start)
            while rare[i] < start + least:
                i += 1
            if rare[i] < min(start + normal, end):
                start = rare[i]
                continue
            while frequent[j] < min(start + normal, end):
                j += 1
            start = min(frequent[j], start + largest, end)
    return np.array([*starts, bounds[-1]], np.int64)


def fingerprints(texts: pa.Array) -> pa.Array:
    """A string per text: its distinct chunks, each as a 48-bit digest, a 4-bit scale and a 12-bit length.

    Equal texts have equal fingerprints, and empty or NULL texts the empty one.
    """
    data, bounds = text_bytes(texts)
    sizes = np.diff(bounds)
    chunks, owners = [], []
    for scale, (reach, *_) in enumerate(SCALES):
        cut = sizes <= reach
        part = data if cut.all() else data[bounds[0]:bounds[-1]][np.repeat(cut, sizes)]
        edges = bounds if cut.all() else np.concatenate(([0], np.cumsum(sizes[cut])))
        starts = chunk_starts(part, edges, scale)
        digests = run_hashes(part, starts) & ~np.uint64(0xFFFF)
        chunks.append(digests | np.diff(starts).astype(np.uint64) | np.uint64(scale << 12))
        owners.append(np.repeat(np.flatnonzero(cut), np.diff(np.searchsorted(starts, edges))))
    chunks, owners = np.concatenate(chunks), np.concatenate(owners)
    order = np.lexsort((chunks, owners))
    chunks, owners = chunks[order], owners[order]
    new = np.ones(len(chunks), bool)
    new[1:] = (chunks[1:] != chunks[:-1]) | (owners[1:] != owners[:-1])
    chunks, edges = chunks[new].astype("<u8"), np.searchsorted(owners[new], np.arange(len(sizes) + 1)).tolist()
    return pa.array([base64.b64encode(chunks[a:b].tobytes()).decode() for a, b in zip(edges, edges[1:])], pa.string())


def with_fingerprints(df: DataFrame, columns: dict[str, str], keep: list[str]) -> DataFrame:
    """The columns in ``keep`` and, for each text column named in ``columns``, its fingerprint.

    Every row gives one row, repeated rows too.  NULL and empty texts have the
    empty fingerprint, and an empty table gives no rows.
    """
    texts = list(columns)
    schema = df.select(*keep).schema
    for name in columns.values():
        schema = schema.add(name, "string")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, texts[0], max_bytes=4 << 20):
            # columns often share texts: each is cut once
            shared = pa.concat_arrays([block.column(c) for c in texts]).dictionary_encode("encode")
            marks = fingerprints(shared.dictionary).take(shared.indices)
            yield pa.RecordBatch.from_arrays(
                [*(block.column(c) for c in keep),
                 *(marks.slice(i * len(block), len(block)) for i in range(len(texts)))], schema.names)

    return df.select(*keep, *(c for c in texts if c not in keep)).mapInArrow(add, schema)


def containment(left: Column, right: Column) -> Column:
    """How much of the shorter text's chunks the other has, from 0 to 1, by length.

    Two empty fingerprints are alike (1); an empty one is unlike any other (0).
    """
    @F.pandas_udf("double")
    def shared(a: pd.Series, b: pd.Series) -> pd.Series:
        def one(x: str, y: str) -> float:
            if x == y:
                return 1.0
            if not x or not y:
                return 0.0
            sets = [np.frombuffer(base64.b64decode(v), "<u8") for v in (x, y)]
            scales = [(chunks >> np.uint64(12)) & np.uint64(15) for chunks in sets]
            finest = min(scale.max() for scale in scales)
            p, q = (chunks[scale == finest] for chunks, scale in zip(sets, scales))
            size = lambda chunks: int((chunks & np.uint64(0xFFF)).sum())
            return size(np.intersect1d(p, q, assume_unique=True)) / min(size(p), size(q))

        return pd.Series([one(x, y) for x, y in zip(a, b)], dtype="float64")

    return shared(left, right)
