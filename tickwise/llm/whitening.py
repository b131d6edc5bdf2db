"""Whitening of embeddings: decorrelated leading components of unit variance.

Entries are rounded down to multiples of 1/256, so all sums over the vectors are
exact integers, whatever the order in which tasks add them.  The components are
the eigenvectors of the vectors' scatter matrix, found from its exact
characteristic polynomial.  Only sums of the size of that matrix leave the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.components import written
from tickwise.llm.spectrum import leading_eigenpairs

SCALE = 256
LIMB = 20  # bits; products of 8192 rows of such limbs are exact in floating point
ROWS = 1 << 13
LARGEST = 2.0 ** (2 * LIMB - 1)


@dataclass
class Whitening:
    """What a fit over ``n`` distinct vectors found: sums by dimension, and components with their spread."""

    n: int
    sums: list[int]
    directions: np.ndarray  # one unit vector per row
    deviations: np.ndarray  # standard deviation along each
    explained: np.ndarray  # share of the whole variance
    identity_error: float = 0.0

    def whiten(self, x: np.ndarray) -> np.ndarray:
        mean = np.array([s / self.n for s in self.sums])
        return (x - mean) @ (self.directions / self.deviations[:, None]).T


def scaled_entries(vector: str) -> Column:
    """The entries times ``SCALE`` as whole numbers, or NULL if one is missing, not finite or beyond ``LARGEST``."""
    scaled = lambda entry: entry.cast("double") * SCALE
    usable = F.forall(vector, lambda e: F.coalesce(F.abs(scaled(e)) < LARGEST, F.lit(False))) & (F.size(vector) > 0)
    return F.when(usable, F.transform(vector, lambda e: F.floor(scaled(e)).cast("bigint")))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _products(x: np.ndarray) -> np.ndarray:
    """The exact sum of ``x``'s products of each two columns, as Python integers."""
    high = (x + (1 << LIMB - 1)) >> LIMB
    low = (x - (high << LIMB)).astype(float)
    total = (low.T @ low).astype(np.int64).astype(object)
    if high.any():
        high = high.astype(float)
        cross = (high.T @ low).astype(np.int64).astype(object)
        total += (cross + cross.T << LIMB) + ((high.T @ high).astype(np.int64).astype(object) << 2 * LIMB)
    return total


def _scatter(vectors: DataFrame, d: int) -> tuple[int, list[int], np.ndarray]:
    """The number of vectors, their sums by dimension, and ``n`` squared times their covariance, all exact."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((d + 1, d + 1), object)
        for batch in batches:
            x = _matrix(batch.column("x"))
            with_ones = np.concatenate([x, np.ones((len(x), 1), np.int64)], axis=1)
            for start in range(0, len(x), ROWS):
                totals += _products(with_ones[start:start + ROWS])
        i, j = np.triu_indices(d + 1)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array([Decimal(v) for v in totals[i, j]], pa.decimal128(38, 0))],
                                         ["i", "j", "total"])

    rows = vectors.mapInArrow(add, "i bigint, j bigint, total decimal(38,0)").groupBy("i", "j").agg(
        F.sum("total").alias("total")).collect()
    totals = np.zeros((d + 1, d + 1), object)
    for i, j, total in rows:
        totals[i, j] = totals[j, i] = int(total)
    n, sums = totals[d, d], totals[d, :d]
    return n, sums.tolist(), n * totals[:d, :d] - np.outer(sums, sums)


def _identity_error(vectors: DataFrame, fit: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at most."""
    k = len(fit.deviations)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, k))
        for batch in batches:
            white = fit.whiten(_matrix(batch.column("x")))
            total += white.T @ white
        i, j = np.indices((k, k)).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total.ravel())], ["i", "j", "total"])

    rows = (vectors.mapInArrow(add, "i bigint, j bigint, total double").groupBy("i", "j").agg(F.sum("total").alias("total")).collect())
    return max((abs(total / fit.n - (i == j)) for i, j, total in rows), default=0.0)


def fit_whitening(vectors: DataFrame, vector: str = "embedding", components: int = 4) -> Whitening:
    """Fit up to ``components`` components, counting equal vectors once.

    Vectors of another length than most have are left out, as are those with
    missing or infinite entries.  Components without variance are left out too.
    """
    distinct = written(vectors.select(scaled_entries(vector).alias("x")).where("x IS NOT NULL").distinct(), "distinct-vectors")
    lengths = distinct.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    if lengths is None:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), np.zeros(0))
    distinct = distinct.where(F.size("x") == lengths["d"])
    n, sums, scatter = _scatter(distinct, lengths["d"])
    values, directions = leading_eigenpairs(scatter, components)
    values = np.array(values)
    fit = Whitening(n, sums, directions, np.sqrt(values) / n, values / max(1, float(np.trace(scatter))))
    fit.identity_error = _identity_error(distinct, fit)
    return fit


def _squared_deviations(x: np.ndarray, fit: Whitening) -> pa.Array:
    """The sum over the dimensions of ``(n x - sum)`` squared; NULL beyond 38 digits."""
    largest = fit.n * int(np.abs(x).max(initial=0)) + max(map(abs, fit.sums))
    small = largest**2 * len(fit.sums) < 2**63
    apart = fit.n * (x if small else x.astype(object)) - np.array(fit.sums, np.int64 if small else object)
    totals = (apart * apart).sum(axis=1)
    return pa.array([Decimal(int(t)) if t < 10**38 else None for t in totals], pa.decimal128(38, 0))


def whitened(vectors: DataFrame, fit: Whitening, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per vector and component, numbered from 1 by falling variance.

    Returns ``key``, ``component``, ``n``, ``deviation`` (the vector's squared
    distance from the mean in exact units), ``whitened``, ``explained`` and
    ``identity_error``.  Vectors that the fit leaves out have no rows; repeated
    ones have theirs each.  Without any component there are no rows.
    """
    k = len(fit.deviations)
    schema = (vectors.select(key).schema.add("component", "integer").add("n", "long").add("deviation", "decimal(38,0)")
              .add("whitened", "double").add("explained", "double").add("identity_error", "double"))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows or not k:
                continue
            x = _matrix(batch.column("x"))
            row = pa.array(np.repeat(np.arange(len(x)), k))
            yield pa.RecordBatch.from_arrays(
                [batch.column(key).take(row), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(len(row), fit.n)), _squared_deviations(x, fit).take(row), pa.array(fit.whiten(x).ravel()),
                 pa.array(np.tile(fit.explained, len(x))), pa.array(np.full(len(row), fit.identity_error))], schema.names)

    return (vectors.select(key, scaled_entries(vector).alias("x")).where(F.size("x") == len(fit.sums) if k else F.lit(False))
            .mapInArrow(project, schema))
