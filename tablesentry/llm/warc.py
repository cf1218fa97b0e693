"""WARC archives as seekable Zstandard bundles.

Records are packed into frames that decompress on their own, and each bundle ends
with a seek table of its frames (the published seekable format: a skippable frame
that other Zstandard readers pass over). An index maps each record to its bundle,
its frame and its offset within the frame, so reading one record takes one frame.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesentry.llm.common import stored
from tablesentry.session import shared_dir

#: Numbers that mark a skippable frame with a seek table, and the end of that table.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
#: Text bytes per frame, and compressed bytes per bundle, after which the next one starts.
FRAME_BYTES, BUNDLE_BYTES = 256 << 10, 1 << 30
#: Smallest payload whose repetition is stored as a revisit.
LEAST_REVISIT = 1000
#: Uncompressed bytes of records that one task reads back.
READ_BYTES = 32 << 20
#: Characters that can't stand in a header field; they are percent-encoded.
_CONTROL = re.compile(r"[\x00-\x1f\x7f]")
INDEX = "id string, bundle string, frame int, offset int, length int"


def _uri(key: str) -> str:
    return f"<urn:x-record:{quote(key, safe='')}>"


def record(key: str, url: str | None, payload: bytes, sha1: str, refers_to: str | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit that names the response.

    A revisit keeps the HTTP header, whose Content-Length is that of the full payload.
    """
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    digest = base64.b32encode(bytes.fromhex(sha1)).decode()
    fields = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {_uri(key)}",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {_CONTROL.sub(lambda c: quote(c[0]), url or '')}",
        "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        fields += [f"WARC-Refers-To: {_uri(refers_to)}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC fields, HTTP fields and payload of one record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


class BundleWriter:
    """Packs records into frames and writes one bundle."""

    def __init__(self, path: str):
        system, at = fs.FileSystem.from_uri(path)
        self.out, self.pack = system.open_output_stream(at, compression=None), zstandard.ZstdCompressor(level=3)
        self.frame, self.table = bytearray(), []

    def add(self, data: bytes) -> tuple[int, int]:
        """Frame number and offset within the frame that the record gets."""
        if self.frame and len(self.frame) + len(data) > FRAME_BYTES:
            self.flush()
        place = len(self.table), len(self.frame)
        self.frame += data
        return place

    def flush(self) -> None:
        packed = self.pack.compress(bytes(self.frame))
        self.out.write(packed)
        self.table.append((len(packed), len(self.frame)))
        self.frame.clear()

    @property
    def size(self) -> int:
        return self.out.tell()

    def close(self) -> None:
        if self.frame:
            self.flush()
        entries = b"".join(struct.pack("<II", *x) for x in self.table)
        self.out.write(struct.pack("<II", SKIPPABLE, len(entries) + 9) + entries + struct.pack("<IBI", len(self.table), 0, SEEKABLE))
        self.out.close()


class BundleReader:
    """Reads single frames of one bundle by way of its seek table."""

    def __init__(self, path: str):
        system, at = fs.FileSystem.from_uri(path)
        self.file, self.unpack = system.open_input_file(at), zstandard.ZstdDecompressor()
        end = self.file.size()
        count, flags, mark = struct.unpack("<IBI", self.file.read_at(9, end - 9))
        if mark != SEEKABLE:
            raise ValueError(f"no seek table at the end of {path}")
        width = 12 if flags & 0x80 else 8
        table = self.file.read_at(count * width, end - 9 - count * width)
        self.frames, start = [], 0
        for i in range(count):
            packed, full = struct.unpack_from("<II", table, i * width)
            self.frames.append((start, packed, full))
            start += packed
        self.last: tuple[int, bytes] = (-1, b"")

    def read(self, frame: int, offset: int, length: int) -> bytes:
        if self.last[0] != frame:
            start, packed, full = self.frames[frame]
            self.last = frame, self.unpack.decompress(self.file.read_at(packed, start), max_output_size=full)
        return self.last[1][offset : offset + length]


def write_archive(pages: DataFrame, folder: str, id_column: str, url_column: str, body_column: str, date: str) -> DataFrame:
    """Write one record per row into bundles under ``folder``; returns the index ``(id, bundle, frame, offset, length)``.

    Of equal payloads of at least 1000 bytes, the row with the largest id is the response
    and the others revisit it. Null bodies count as empty; ids are written as text, a null id
    as an empty one; rows that repeat the id and body of a response are responses too. A task
    that is run again writes new bundles; only those that the index names count.
    """
    body = F.coalesce(F.col(body_column).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), body.alias("body")).withColumn("sha1", F.sha1("body"))
    long = rows.where(F.octet_length("body") >= LEAST_REVISIT)
    first = long.groupBy("sha1").agg(F.max("id").alias("to"), F.count("*").alias("n")).where("n > 1").drop("n")
    again = F.when(F.col("id").isNull() | (F.col("id") != F.col("to")), F.col("to"))
    marked = rows.join(first, "sha1", "left").select(
        F.coalesce(F.col("id").cast("string"), F.lit("")).alias("id"), "url", "body", "sha1", again.cast("string").alias("to")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, path = None, ""
        for batch in batches:
            index = []
            for key, url, payload, sha1, to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if writer is None:
                    path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
                    writer = BundleWriter(path)
                data = record(key, url, payload, sha1, to, date)
                index.append((key, path, *writer.add(data), len(data)))
                if writer.size > BUNDLE_BYTES:
                    writer.close()
                    writer = None
            if index:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*index, strict=True)], ["id", "bundle", "frame", "offset", "length"]).cast(
                    pa.schema([("id", pa.string()), ("bundle", pa.string()), *((n, pa.int32()) for n in ("frame", "offset", "length"))])
                )
        if writer is not None:
            writer.close()

    return stored(marked.mapInArrow(write, INDEX))


def read_archive(index: DataFrame) -> DataFrame:
    """``(id, url, record_type, refers_to, payload_bytes, payload_digest, payload)`` of every indexed record.

    URLs come back as they were, but for control characters (null: empty). Size and digest of a response are those of the bytes read; a revisit has no payload of
    its own and gives what its record states about the full one.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, reader = None, None
        for batch in batches:
            out = []
            for key, bundle, frame, offset, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if bundle != path:
                    path, reader = bundle, BundleReader(bundle)
                fields, http, payload = parse_record(reader.read(frame, offset, length))
                kind, to = fields["WARC-Type"], fields.get("WARC-Refers-To")
                if kind == "response":
                    size, digest = len(payload), hashlib.sha1(payload).hexdigest()
                else:
                    size = int(http["Content-Length"])
                    digest = base64.b32decode(fields["WARC-Payload-Digest"].partition(":")[2]).hex()
                to = to and unquote(to[len("<urn:x-record:") : -1])
                out.append((key, fields["WARC-Target-URI"], kind, to, size, digest, payload if kind == "response" else None))
            if out:
                types = [*[pa.string()] * 4, pa.int64(), pa.string(), pa.binary()]
                arrays = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, ["id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"])

    # The index is tiny next to the records, so its own size would put them all into one task.
    tasks = 1 + (index.agg(F.sum("length")).first()[0] or 0) // READ_BYTES
    spread = index.repartition(tasks, "bundle", F.expr("frame div 16")).sortWithinPartitions("bundle", "frame", "offset")
    return spread.mapInArrow(
        read, "id string, url string, record_type string, refers_to string, payload_bytes bigint, payload_digest string, payload binary"
    )


def new_folder(df: DataFrame) -> str:
    """A new folder for bundles in the shared folder."""
    base = shared_dir(df.sparkSession)
    path = f"{base}/llm-work/warc-{uuid.uuid4().hex}"
    system, at = fs.FileSystem.from_uri(path)
    system.create_dir(at, recursive=True)
    return path
