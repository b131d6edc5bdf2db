"""Arrow batches of texts cut into pieces of bounded size, and word hashes over them.

Python stages see a column of texts as one byte buffer.  Working on blocks of
that buffer keeps a task's memory bounded whatever the lengths of the texts.
Words are the runs between ASCII white space, compared without regard to the
case of A-Z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 32 << 20
_HASH_BYTES = 1 << 20
_SPACES = [0x20, *range(0x09, 0x0E)]

_is_space = np.zeros(256, dtype=bool)
_is_space[_SPACES] = True
_byte_codes = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_exact_codes = _byte_codes.copy()
_byte_codes[65:91] = _byte_codes[97:123]
_byte_codes[_SPACES] = 0
_no_letter = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
_letter_codes = np.where(_no_letter, np.uint64(0), _byte_codes)
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(0, dtype=np.uint64)
_inverses = np.ones(0, dtype=np.uint64)


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
                max_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``max_bytes`` of text; one longer text is a batch."""
    for batch in batches:
        sizes = np.diff(text_bytes(batch.column(column))[1])
        start = size = 0
        for row, more in enumerate(sizes.tolist()):
            if size + more > max_bytes and row > start:
                yield batch.slice(start, row - start)
                start, size = row, 0
            size += more
        if start < batch.num_rows:
            yield batch.slice(start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and each text's offsets there; NULL counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def compact(texts: pa.Array) -> pa.Array:
    """The texts in a buffer of their own, NULL as empty; some Arrow kernels misread slices."""
    data, bounds = text_bytes(texts)
    return pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(bounds), pa.py_buffer(data)])


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit finalizer: equal inputs stay equal, all other structure is lost."""
    x = values ^ np.uint64((seed * 0xD6E8FEB86659FD93) & (2**64 - 1))
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, _HASH_BYTES * 2)
        _powers = np.full(size, _BASE, np.uint64)
        _inverses = np.full(size, pow(_BASE, -1, 2**64), np.uint64)
        _powers[0] = _inverses[0] = 1
        _powers, _inverses = np.cumprod(_powers), np.cumprod(_inverses)
    return _powers, _inverses


def run_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of the bytes between each two positions of ``starts``."""
    hashes = [np.zeros(0, np.uint64)]
    first = 0
    while first < len(starts) - 1:
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + _HASH_BYTES, "right")) - 1)
        block = data[starts[first]:starts[last]]
        powers, inverses = _power_tables(len(block))
        where = starts[first:last] - starts[first]
        sums = np.add.reduceat(_exact_codes[block] * powers[:len(block)], where)
        hashes.append(mix(sums * inverses[where], seed=9))
        first = last
    return np.concatenate(hashes)


def word_table(texts: pa.Array, letters_only: bool = False) -> tuple[np.ndarray, ...]:
    """Start and end byte and hash of every word of all texts, and each text's bounds among them.

    With ``letters_only`` every ASCII character that is no letter parts words.
    """
    data, bounds = text_bytes(texts)
    apart, codes = (_no_letter, _letter_codes) if letters_only else (_is_space, _byte_codes)
    starts, ends, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    position = 0
    while position < len(data):
        end = min(position + _HASH_BYTES, len(data))
        while end < len(data) and not apart[data[end - 1]]:  # a word stays whole
            found = np.flatnonzero(apart[data[end:end + 4096]])
            end = end + int(found[0]) + 1 if len(found) else min(end + 4096, len(data))
        block = data[position:end]
        inside = ~apart[block]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        edges = bounds[np.searchsorted(bounds, position):np.searchsorted(bounds, end)] - position
        first[edges] |= inside[edges]
        last = inside.copy()
        last[:-1] &= ~inside[1:] | first[1:]
        where = np.flatnonzero(first)
        if len(where):
            powers, inverses = _power_tables(len(block))
            sums = np.add.reduceat(codes[block] * powers[:len(block)], where)
            hashes.append(mix(sums * inverses[where]))
            starts.append(where + position)
            ends.append(np.flatnonzero(last) + position + 1)
        position = end
    starts = np.concatenate(starts)
    return starts, np.concatenate(ends), np.concatenate(hashes), np.searchsorted(starts, bounds)


def word_hashes(texts: pa.Array, letters_only: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in order, and the bounds of each text's words among them."""
    return word_table(texts, letters_only)[2:]


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within each text, and each text's bounds among them.

    A text with fewer words has one shingle, the whole sequence; without words it has none.
    """
    if not len(words):
        return words, np.zeros(len(bounds), np.int64)
    counts = np.diff(bounds)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(offsets[-1]) + np.repeat(bounds[:-1] - offsets[:-1], runs)
    last = np.repeat(bounds[1:], runs)
    total = np.zeros(len(at), np.uint64)
    for k in range(width):
        there = at + k
        value = np.where(there < last, words[np.minimum(there, len(words) - 1)], np.uint64(0))
        total = mix(total + value, seed=k + 1)
    return total, offsets


def window_hashes(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Like ``shingle_hashes`` for wide runs, in time that does not grow with ``width``; shorter texts have none."""
    runs = np.maximum(np.diff(bounds) - width + 1, 0)
    offsets = np.concatenate([[0], np.cumsum(runs)])
    first = np.arange(offsets[-1]) + np.repeat(bounds[:-1] - offsets[:-1], runs)
    powers, inverses = _power_tables(len(words))
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers[:len(words)], out=sums[1:])
    return mix((sums[first + width] - sums[first]) * inverses[first], seed=width), offsets
