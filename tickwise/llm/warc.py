"""Web archives in seekable Zstandard bundles.

A bundle is one WARC 1.1 file.  Its records are grouped into Zstandard frames
that can be read alone, and a seek table in a last, skippable frame gives the
size of each.  A record is found by its frame and its offset there, so reading
one costs one frame.  Of pages with the same payload one holds it as a response
record; the others are revisit records that refer to it.

Bundles are written through Spark's own file writer, so they can lie in any
store that Spark reaches and a failed task leaves no half file behind.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FRAME_BYTES = 1 << 18
BUNDLE_BYTES = 64 << 20
CAPTURED_AT = "1970-01-01T00:00:00Z"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_SKIPPABLE = 0x184D2A5E
_SEEKABLE = 0x8F92EAB1
# The text writer ends each row with a separator of whole characters.  The last
# three bytes of a seek table, EA 92 8F, are the character U+A48F in UTF-8.
_TABLE_END = "꒏"
_ID = re.compile(rb"WARC-Record-ID: <urn:page:(-?\d*)>")
_REFERS_TO = re.compile(rb"WARC-Refers-To: <urn:page:(-?\d*)>")
_DIGEST = re.compile(rb"WARC-Payload-Digest: sha1:(\w+)")


def payload_digest(payload: bytes) -> str:
    """The SHA-1 of a payload in base 32, as WARC headers write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None,
                captured_at: str = CAPTURED_AT) -> bytes:
    """One record; with ``refers_to`` a revisit, which keeps the payload's length and digest only."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    fields = {"WARC-Type": "response" if refers_to is None else "revisit",
              "WARC-Record-ID": name(page_id), "WARC-Date": captured_at,
              "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}"}
    if url:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    if refers_to is not None:
        fields |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": name(refers_to)}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode("utf-8", "replace")
    return b"WARC/1.1\r\n" + head + b"\r\n" + block + b"\r\n\r\n"


class Bundle:
    """Collects records into frames, and closes with the seek table."""

    def __init__(self, frame_bytes: int = FRAME_BYTES):
        self.frame_bytes = frame_bytes
        self.compressor = zstandard.ZstdCompressor(level=3)
        self.open, self.frames, self.sizes, self.bytes = [], [], [], 0

    def add(self, record: bytes) -> None:
        self.open.append(record)
        self.bytes += len(record)
        if sum(map(len, self.open)) >= self.frame_bytes:
            self._close_frame()

    def _close_frame(self) -> None:
        data = b"".join(self.open)
        self.frames.append(self.compressor.compress(data))
        self.sizes.append(struct.pack("<II", len(self.frames[-1]), len(data)))
        self.open = []

    def close(self) -> bytes:
        if self.open:
            self._close_frame()
        table = b"".join(self.sizes) + struct.pack("<IBI", len(self.sizes), 0, _SEEKABLE)
        return b"".join([*self.frames, struct.pack("<II", _SKIPPABLE, len(table)), table])


def seek_table(file: BinaryIO) -> list[tuple[int, int]]:
    """Position and compressed size of each frame, read from the end of a bundle."""
    file.seek(-9, io.SEEK_END)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != _SEEKABLE:
        raise ValueError("the file does not end with a seek table")
    file.seek(-9 - 8 * count, io.SEEK_END)
    frames, position = [], 0
    for size, _ in struct.iter_unpack("<II", file.read(8 * count)):
        frames.append((position, size))
        position += size
    return frames


def read_frame(file: BinaryIO, frame: tuple[int, int]) -> bytes:
    file.seek(frame[0])
    return zstandard.ZstdDecompressor().decompress(file.read(frame[1]))


def read_record(file: BinaryIO, frame: int, offset: int) -> bytes:
    """The block of one record by its place in the index, decompressing its frame only."""
    return next(_records(read_frame(file, seek_table(file)[frame]), offset))[2]


def _records(data: bytes, at: int = 0) -> Iterator[tuple[int, bytes, bytes]]:
    """Offset, header and block of each record of a frame from ``at`` on."""
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        size = int(data[data.rindex(b"Content-Length: ", at, end) + 16:end])
        yield at, data[at:end], data[end + 4:end + 4 + size]
        at = end + 4 + size + 4


def with_references(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``page_id``, ``url``, ``html`` and, for pages that repeat a payload, ``refers_to``.

    Of equal payloads of at least ``min_bytes`` the largest ``page_id`` holds
    the payload.  NULL html is an empty payload.  A row that repeats that very
    ``page_id`` holds it too, and a NULL ``page_id`` refers to any other.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn(
        "_sha1", F.sha1(F.col("html").cast("binary")))
    holders = (rows.where(F.octet_length("html") >= min_bytes).groupBy("_sha1")
               .agg(F.max("page_id").alias("_holder"), F.count(F.lit(1)).alias("_rows"))
               .where("_rows > 1").drop("_rows"))
    refers = F.when(~F.col("_holder").eqNullSafe(F.col("page_id")), F.col("_holder"))
    return rows.join(holders, "_sha1", "left").select("page_id", "url", "html", refers.alias("refers_to"))


def write_archives(pages: DataFrame, path: str, bundle_bytes: int = BUNDLE_BYTES,
                   captured_at: str = CAPTURED_AT) -> None:
    """Write ``page_id``, ``url``, ``html`` and ``refers_to`` as bundles below a new folder.

    A bundle takes records up to ``bundle_bytes`` before compression; one task
    writes as many as its rows need.
    """
    def bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def closed(bundle: Bundle) -> pa.RecordBatch:
            # the writer adds the last character of the seek table
            return pa.RecordBatch.from_arrays([pa.array([bundle.close()[:-3]], pa.binary())], ["bundle"])

        bundle = Bundle()
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                bundle.add(warc_record(page_id, url, (html or b""), refers_to, captured_at))
                if bundle.bytes >= bundle_bytes:
                    yield closed(bundle)
                    bundle = Bundle()
        if bundle.bytes:
            yield closed(bundle)

    (pages.select("page_id", "url", F.col("html").cast("binary"), "refers_to")
     .mapInArrow(bundles, "bundle binary").select(F.col("bundle").cast("string"))
     .write.option("lineSep", _TABLE_END).option("maxRecordsPerFile", 1).text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of all bundles below ``path``, with its place for ``read_record``.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to``, ``payload`` (NULL for revisits), ``archive``, ``frame`` and
    ``frame_offset``.
    """
    number = lambda found: int(found[1]) if found and found[1] else None
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload",
             "archive", "frame", "frame_offset"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary(),
             pa.string(), pa.int64(), pa.int64()]

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch.column("path"), batch.column("content")):
                file = pa.BufferReader(content.as_buffer())
                for k, frame in enumerate(seek_table(file)):
                    rows = []
                    for at, head, block in _records(read_frame(file, frame)):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        refers_to = number(_REFERS_TO.search(head))
                        revisit = b"WARC-Type: revisit" in head
                        rows.append((number(_ID.search(head)), int(http.rpartition(b" ")[2]),
                                     _DIGEST.search(head)[1].decode(), "revisit" if revisit else "response",
                                     refers_to, None if revisit else payload, archive.as_py(), k, at))
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("path", "content").mapInArrow(
        records, "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, "
                 "refers_to bigint, payload binary, archive string, frame bigint, frame_offset bigint")
