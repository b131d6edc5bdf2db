"""Leading eigenvalues and eigenvectors of symmetric integer matrices, to any precision.

The characteristic polynomial is exact: it is found modulo many primes, from a
Hessenberg form each, and put together by the Chinese remainder theorem.  Its
roots are all real, so the sign changes of the shifted polynomial count the
roots above a point exactly.  That isolates each root, however close the next.
"""

from __future__ import annotations

import math
from decimal import Decimal, localcontext

import numpy as np

ROOT_BITS = 256  # of the largest root; the others have the same absolute precision
DIGITS = 120


def _primes_below(top: int, product: int) -> list[int]:
    """The largest odd primes below ``top`` whose product exceeds ``product``."""
    odd = np.arange(3, math.isqrt(top) + 1, 2)
    found, total, p = [], 1, top - 1 - top % 2
    while total <= product:
        if np.all(p % odd):
            found.append(p)
            total *= p
        p -= 2
    return found


def _inverse(values: np.ndarray, primes: np.ndarray) -> np.ndarray:
    return np.array([pow(v, p - 2, p) for v, p in zip(values.tolist(), primes.tolist())])


def _hessenberg(a: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """One matrix per prime, each made similar to one without entries far below the diagonal."""
    every, p = np.arange(len(primes)), primes[:, None]
    for k in range(1, a.shape[1] - 1):
        pivot = k + np.argmax(a[:, k:, k - 1] != 0, axis=1)
        a[every, k], a[every, pivot] = a[every, pivot], a[every, k]
        a[every, :, k], a[every, :, pivot] = a[every, :, pivot], a[every, :, k]
        factors = a[:, k + 1:, k - 1] * _inverse(a[:, k, k - 1], primes)[:, None] % p
        a[:, k + 1:] = (a[:, k + 1:] - factors[:, :, None] * a[:, k, None, :] % p[:, None]) % p[:, None]
        a[:, :, k] = (a[:, :, k] + (a[:, :, k + 1:] * factors[:, None, :] % p[:, None]).sum(axis=2)) % p
    return a


def characteristic_polynomial(matrix: np.ndarray) -> list[int]:
    """Exact coefficients of a symmetric integer matrix without negative eigenvalues, the constant first."""
    d = len(matrix)
    mean = -(-int(np.trace(matrix)) // d)
    found = _primes_below(2**31, 2 * (1 + mean)**d)  # the coefficients' absolute values add up to no more than half of it
    primes = np.array(found)
    h = _hessenberg(np.array([(matrix % p).astype(np.int64) for p in found]), primes)
    p = primes[:, None]
    minors = [np.eye(1, d + 1, dtype=np.int64).repeat(len(found), axis=0)]  # polynomials of the leading blocks
    for k in range(d):
        last = np.roll(minors[k], 1, axis=1) - h[:, k, k, None] * minors[k] % p
        below = np.ones(len(found), np.int64)
        for i in range(k - 1, -1, -1):
            below = below * h[:, i + 1, i] % primes
            last -= (below * h[:, i, k] % primes)[:, None] * minors[i] % p
        minors.append(last % p)
    total = math.prod(found)
    parts = [total // q * pow(total // q, -1, q) for q in found]
    sums = [sum(int(r) * part for r, part in zip(column, parts)) % total for column in minors[d].T]
    return [s - total if 2 * s > total else s for s in sums]


def _roots_above(polynomial: list[int], point: int) -> int:
    shifted = polynomial[::-1]
    for end in range(len(shifted), 1, -1):
        for i in range(1, end):
            shifted[i] += point * shifted[i - 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def _value(polynomial: list[int], point: int) -> int:
    total = 0
    for c in reversed(polynomial):
        total = total * point + c
    return total


def largest_roots(polynomial: list[int], count: int, bits: int) -> list[tuple[int, int]]:
    """The largest distinct positive roots, times ``2**bits`` and rounded up, each with its multiplicity.

    All roots must be real and none negative.  Roots that agree in all ``bits``
    count as one.  Multiplicities add up to ``count`` at least, if the roots do.
    """
    degree = len(polynomial) - 1
    scaled = [c << bits * (degree - i) for i, c in enumerate(polynomial)]
    top = -scaled[-2] + 1
    found, passed = [], 0
    positive = _roots_above(scaled, 0)
    while passed < min(count, positive):
        low, high, above_low, above_high = 0, top, positive, passed
        while high - low > 1:
            middle = (low + high) // 2
            if above_low - above_high == 1:  # one simple root: its sign change is enough
                value = _value(scaled, middle)
                below = value > 0 if above_low % 2 == 0 else value < 0
                low, high = (middle, high) if below else (low, middle)
                continue
            above = _roots_above(scaled, middle)
            if above > passed:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        found.append((high, above_low - above_high))
        passed, top = above_low, high
    return found


def _solve(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    a = np.concatenate([matrix, right], axis=1)
    d = len(matrix)
    for k in range(d):
        pivot = k + int(np.argmax(np.abs(a[k:, k])))
        a[[k, pivot]] = a[[pivot, k]]
        a[k, k:] /= a[k, k] or Decimal(10) ** -DIGITS  # an exact root leaves no pivot
        a[k + 1:, k:] -= a[k + 1:, k, None] * a[k, k:]
    for k in range(d - 1, 0, -1):
        a[:k, d:] -= a[:k, k, None] * a[k, d:]
    return a[:, d:]


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[list[float], np.ndarray]:
    """The ``count`` largest eigenvalues and their unit eigenvectors as rows; eigenvalues of 0 are left out.

    ``matrix`` is an object array of Python integers, symmetric and without
    negative eigenvalues.  Each vector comes from inverse iteration next to its
    root.  Equal eigenvalues get an orthonormal basis of their space.
    """
    d = len(matrix)
    trace = int(np.trace(matrix)) if d else 0
    if not trace:
        return [], np.zeros((0, d))
    bits = max(0, ROOT_BITS - trace.bit_length())
    values, vectors = [], []
    with localcontext(prec=DIGITS + len(str(trace))):
        exact = np.vectorize(Decimal, otypes=[object])(matrix)
        for root, times in largest_roots(characteristic_polynomial(matrix), count, bits):
            value = Decimal(root) / 2**bits
            shifted = exact - value * np.eye(d, dtype=int).astype(object)
            start = np.random.default_rng(3).integers(1, 1000, (d, times)).astype(object)
            space = np.vectorize(Decimal, otypes=[object])(start)
            space = _solve(shifted, space)  # once is enough so near to the root
            for k in range(times):
                for before in range(k):
                    space[:, k] -= (space[:, before] @ space[:, k]) * space[:, before]
                space[:, k] /= (space[:, k] @ space[:, k]).sqrt()
            values += [float(value)] * times
            vectors += space.T.astype(float).tolist()
    return values[:count], np.array(vectors[:count])
