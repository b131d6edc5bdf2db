"""Token counts of whole texts by a byte-level BPE tokenizer, without encoding them.

The tokenizer splits a text into pretokens and encodes each on its own, so a
text has as many tokens as its pretokens together.  A compact hash table with
the lengths of frequent pretokens goes to every worker.  Each worker encodes the
pretokens that it lacks and remembers their lengths.  No pretoken is shuffled.

Pretokens are known by 64-bit hashes.  Among ten billion different ones and a
full table, the chance that any gets a wrong length is about one in five thousand.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tickwise.llm.blocks import run_hashes, text_blocks, text_bytes

TOKENIZER_FILE = "byte_bpe_50k.json"
BLOCK = 2 << 20
TABLE_SLOTS = 1 << 17
KNOWN_PRETOKENS = 500_000
FIRST_TEXTS = 2000
FIRST_CHARS = 20_000

OTHER, LETTER, NUMBER, SPACE, UNKNOWN = range(5)
# White space by the Unicode standard beyond the ASCII range.
_WIDE_SPACES = [0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_SAFE_CUT = re.compile(rb"[A-Za-z](?= [A-Za-z])")


@lru_cache(1)
def _kinds() -> np.ndarray:
    """The kind of every code point: letter, number, white space or other; UNKNOWN if Unicode had not assigned it."""
    kind_of = {"L": LETTER, "N": NUMBER}
    kinds = np.array([UNKNOWN if c == "Cn" else kind_of.get(c[0], OTHER)
                      for c in map(unicodedata.category, map(chr, range(0x110000)))], np.uint8)
    kinds[[*range(9, 14), 32, *_WIDE_SPACES]] = SPACE
    return kinds


def _byte_kinds(data: np.ndarray) -> np.ndarray:
    """For each byte of UTF-8 text the kind of its character."""
    kinds = _kinds()[:256][data]
    lead = np.flatnonzero(data >= 0xC0)
    if len(lead):
        size = 2 + (data[lead] >= 0xE0) + (data[lead] >= 0xF0)
        code = data[lead].astype(np.int32) & (0x7F >> size)
        for k in (1, 2, 3):
            more = size > k
            code[more] = code[more] << 6 | data[lead[more] + k] & 0x3F
        found = _kinds()[code]
        for k in range(4):
            kinds[lead[size > k] + k] = found[size > k]
    return kinds


def pretoken_starts(data: np.ndarray, kinds: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Where the pretokens of a byte-level tokenizer start; one starts at every edge.

    A pretoken is a run of one kind with the blank before it, or white space.
    White space leaves its last character to what follows.  After an apostrophe
    that starts a pretoken, an English ending is cut off.
    """
    n = len(data)
    starts = np.append(True, kinds[1:] != kinds[:-1])
    edges = edges[edges < n]
    starts[edges] = True
    at_edge = np.zeros(n + 4, bool)
    at_edge[[*edges, n]] = True

    after = np.flatnonzero(starts & (kinds != SPACE) & ~at_edge[:n])
    after = after[kinds[after - 1] == SPACE]
    last = after - 1
    for _ in range(2):
        last = last - ((data[last] & 0xC0) == 0x80)
    starts[last] = True
    starts[after] = data[last] != 32

    padded = np.append(data, np.zeros(3, np.uint8))
    mark = np.flatnonzero((data == 39) & starts)
    one, two = padded[mark + 1], padded[mark + 2]
    short = np.isin(one, list(b"stmd")) & ~at_edge[mark + 1]
    long = (((one == 114) & (two == 101)) | ((one == 118) & (two == 101)) | ((one == 108) & (two == 108))) \
        & ~at_edge[mark + 1] & ~at_edge[mark + 2]
    starts[mark[short | long] + 1] = False
    ends = np.concatenate([mark[short] + 2, mark[long] + 3])
    starts[ends[ends < n]] = True
    return np.flatnonzero(starts)


class PretokenLengths:
    """Counts tokens by pretoken, with a shared table of frequent ones and a memory of the others."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, special)).encode() or rb"(?!)")
        self.known: dict[int, int] = {}

    def _encoded(self, texts: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def pretokens(self, data: np.ndarray, kinds: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the pretokens, and where they start, with the end of the last."""
        spans = np.array([m.span() for m in self.special.finditer(data)], np.int64).reshape(-1, 2)
        spans = spans[np.searchsorted(bounds, spans[:, 0], "right") == np.searchsorted(bounds, spans[:, 1] - 1, "right")]
        starts = pretoken_starts(data, kinds, np.union1d(bounds, spans))
        begun, ended = np.searchsorted(spans[:, 0], starts), np.searchsorted(spans[:, 1], starts, "right")
        starts = np.append(starts[begun == ended], len(data))  # a special token is one pretoken
        return run_hashes(data, starts), starts

    def table(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Hashes and lengths of the pretokens of these texts, the most frequent one in each slot."""
        data, bounds = text_bytes(texts)
        keys, sizes = np.zeros(TABLE_SLOTS, np.uint64), np.zeros(TABLE_SLOTS, np.uint8)
        if len(data):
            hashes, starts = self.pretokens(data, _byte_kinds(data), bounds)
            found, first, times = np.unique(hashes, return_index=True, return_counts=True)
            order = np.lexsort((found, times))
            found, lengths = found[order], self._lengths(data, starts, first[order])
            fits = lengths < 256
            slot = (found[fits] & np.uint64(TABLE_SLOTS - 1)).astype(np.int64)
            keys[slot], sizes[slot] = found[fits], lengths[fits]
        return keys, sizes

    def _lengths(self, data: np.ndarray, starts: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        spans = zip(starts[chosen].tolist(), starts[chosen + 1].tolist())
        return np.array(self._encoded([data[a:b].tobytes().decode() for a, b in spans]), np.int64)

    def _slice_totals(self, data: np.ndarray, kinds: np.ndarray, bounds: np.ndarray,
                      table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        hashes, starts = self.pretokens(data, kinds, bounds)
        keys, sizes = table
        slot = (hashes & np.uint64(len(keys) - 1)).astype(np.int64)
        lengths = np.where(keys[slot] == hashes, sizes[slot], 0).astype(np.int64)
        missed = np.flatnonzero(lengths == 0)
        found, first, which = np.unique(hashes[missed], return_index=True, return_inverse=True)
        if len(self.known) + len(found) > KNOWN_PRETOKENS:
            self.known.clear()
        new = np.array([h not in self.known for h in found.tolist()], bool)
        self.known.update(zip(found[new].tolist(), self._lengths(data, starts, missed[first[new]]).tolist()))
        lengths[missed] = np.array([self.known[h] for h in found.tolist()], np.int64)[which]
        return np.diff(np.append(0, np.cumsum(lengths))[np.searchsorted(starts[:-1], bounds)])

    def totals(self, texts: pa.Array, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """The number of tokens of each text.

        Long texts are counted in slices, cut where a pretoken ends in any case.
        Texts with characters newer than Python's tables are encoded as a whole.
        """
        data, bounds = text_bytes(texts)
        total, newer = np.zeros(len(texts), np.int64), set()
        start = 0
        while start < len(data):
            cut = _SAFE_CUT.search(data, start + BLOCK)
            end = cut.end() if cut else len(data)
            kinds = _byte_kinds(data[start:end])
            total += self._slice_totals(data[start:end], kinds, np.clip(bounds - start, 0, end - start), table)
            newer.update((np.searchsorted(bounds, np.flatnonzero(kinds == UNKNOWN) + start, "right") - 1).tolist())
            start = end
        for row in newer:
            total[row] = self._encoded([texts[row].as_py()])[0]
        return total


@lru_cache(2)
def _counter(path: str) -> PretokenLengths:
    return PretokenLengths(path)


def count_tokens(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every text; NULL and empty texts have none.

    The table of frequent pretokens comes from the first short texts of
    ``docs``, at most ``FIRST_TEXTS`` of up to ``FIRST_CHARS`` characters.  It
    saves time and has no influence on the counts.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    first = docs.select("text").where(f"length(text) <= {FIRST_CHARS}").take(FIRST_TEXTS)
    table = docs.sparkSession.sparkContext.broadcast(_counter(path).table(pa.array([r["text"] for r in first], pa.string())))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, max_bytes=BLOCK):
            texts = block.column("text")
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(np.diff(text_bytes(texts)[1]), pa.int64()),
                 pa.array(_counter(path).totals(texts, table.value))], ["doc_id", "n_bytes", "n_tokens"])

    schema = docs.select("doc_id").schema.add("n_bytes", "long").add("n_tokens", "long")
    return docs.select("doc_id", "text").mapInArrow(count, schema)
