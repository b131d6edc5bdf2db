"""Exact deduplication of texts with Patricia tries.

Texts are equal when they are identical without their ASCII white space.  Each
block of documents first goes into a trie of its own, so of any number of
copies a task sends one on.  The texts that remain are partitioned by length
and content hash, and full byte strings decide in a compressed radix trie whose
terminal nodes keep the best owner.  Rows arrive in the order of length and
hash: a subtree is complete once the next one begins, and is then written out
and freed, so memory holds one subtree and not a partition.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.blocks import text_blocks, text_bytes

_SPACES = bytes([0x20, *range(0x09, 0x0E)])
_NO_ID = 2**63  # after every identifier


class PatriciaTrie:
    """A compressed radix trie of byte strings with an owner and a count at each terminal node."""

    def __init__(self):
        self.root = [b"", {}, None]  # label, children by first byte, terminal value

    def insert(self, key: bytes, owner: tuple, rows: int = 1) -> list:
        """Add a string; the smallest owner stays.  Returns the terminal value ``[owner, rows]``."""
        node, at = self.root, 0
        while at < len(key):
            child = node[1].get(key[at])
            if child is None:
                child = node[1][key[at]] = [key[at:] if at else key, {}, None]
                node, at = child, len(key)
                continue
            label = child[0]
            if not key.startswith(label, at):
                same = _common(label, key, at)
                child = node[1][key[at]] = [label[:same], {label[same]: child}, None]
                child[1][label[same]][0] = label[same:]
                label = child[0]
            node, at = child, at + len(label)
        if node[2] is None:
            node[2] = [owner, rows]
        else:
            node[2][0] = min(node[2][0], owner)
            node[2][1] += rows
        return node[2]


def _common(label: bytes, key: bytes, at: int) -> int:
    """How many first bytes of ``label`` stand in ``key`` from ``at`` on, by bisection."""
    low, high = 0, len(label)
    while low < high:
        middle = (low + high + 1) // 2
        if key.startswith(label[:middle], at):
            low = middle
        else:
            high = middle - 1
    return low


def _rows(block: pa.RecordBatch) -> Iterator[tuple[int | None, int, bytes, bytes]]:
    """Identifier, code points, text without white space, and its SHA-256, of each row."""
    data, bounds = text_bytes(block.column("text"))
    data, bounds = memoryview(data), bounds.tolist()
    chars = pc.utf8_length(block.column("text").fill_null("")).to_pylist()
    for doc_id, n, a, b in zip(block.column("doc_id").to_pylist(), chars, bounds, bounds[1:]):
        key = bytes(data[a:b]).translate(None, _SPACES)
        yield doc_id, n, key, hashlib.sha256(key).digest()


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        n_chars, digests = zip(*((n, digest.hex()) for _, n, _, digest in _rows(block)))
        yield pa.RecordBatch.from_arrays(
            [block.column("doc_id"), block.column("text_hash"), pa.array(n_chars, pa.int64()), pa.array(digests)],
            ["doc_id", "text_hash", "n_chars", "text_sha256"])


_BLOCK_FIELDS = {"size": pa.int64(), "hash": pa.int64(), "text": pa.binary(), "n_chars": pa.int64(),
                 "doc_id": pa.int64(), "rows": pa.int64()}


def _block_owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each distinct text of a block once, with its best owner and its number of rows."""
    for block in text_blocks(batches):
        trie, found = PatriciaTrie(), {}
        for doc_id, n, key, digest in _rows(block):
            value = trie.insert(key, (-n, _NO_ID if doc_id is None else doc_id))
            found.setdefault(id(value), (key, digest, value))
        rows = [(len(key), int.from_bytes(digest[:8], "big", signed=True), key, -owner[0],
                 None if owner[1] == _NO_ID else owner[1], n)
                for key, digest, (owner, n) in found.values()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), _BLOCK_FIELDS.values())], list(_BLOCK_FIELDS))


def _owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The best owner of each text that has several rows, from block owners in order of length and hash."""
    def rows() -> Iterator[tuple]:
        for block in text_blocks(batches):
            yield from zip(*(block.column(c).to_pylist() for c in _BLOCK_FIELDS))

    def owners() -> Iterator[tuple]:
        for _, subtree in groupby(rows(), key=lambda row: row[:2]):
            trie, found = PatriciaTrie(), {}
            for _, _, key, n, doc_id, count in subtree:
                value = trie.insert(key, (-n, _NO_ID if doc_id is None else doc_id), count)
                found.setdefault(id(value), (key, value))
            for key, (owner, count) in found.values():
                if count > 1:
                    yield (hashlib.sha256(key).hexdigest(), None if owner[1] == _NO_ID else owner[1],
                           -owner[0], count)

    names = ["text_sha256", "keep_id", "keep_chars", "group_size"]
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64()]
    buffer = []
    for row in owners():
        buffer.append(row)
        if len(buffer) == 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*buffer), kinds)], names)
            buffer = []
    if buffer:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*buffer), kinds)], names)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """For every document, the one of its equal texts that stays.

    The longest original text stays, in code points, then the smallest
    ``doc_id``; a NULL ``doc_id`` comes last.  Returns ``doc_id``, ``keep_id``,
    ``group_size`` (rows with an equal text), ``kept``, ``text_sha256`` of the
    text without white space, and ``text_hash`` (``xxhash64`` of the text, to
    tell rows with one ``doc_id`` apart).  NULL text counts as empty, and all empty
    texts are equal.  Rows that repeat both ``doc_id`` and text are one document
    delivered again: they are kept or dropped together.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    owners = (texts.select("doc_id", "text").mapInArrow(_block_owners, "size bigint, hash bigint, text binary, n_chars bigint, "
                                              "doc_id bigint, rows bigint")
              .repartition("size", "hash").sortWithinPartitions("size", "hash")
              .mapInArrow(_owners, "text_sha256 string, keep_id bigint, keep_chars bigint, group_size bigint"))
    members = texts.mapInArrow(_members, "doc_id bigint, text_hash bigint, n_chars bigint, text_sha256 string")
    alone = F.col("group_size").isNull()
    return members.join(owners, "text_sha256", "left").select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("bigint")).alias("group_size"),
        (alone | (F.col("doc_id").eqNullSafe(F.col("keep_id"))
                  & (F.col("n_chars") == F.col("keep_chars")))).alias("kept"),
        "text_sha256", "text_hash")
