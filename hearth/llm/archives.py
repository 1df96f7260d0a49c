"""Web archives (WARC) with Zstandard frames: written from pages, read back.

Each file starts with a skippable frame that holds the file's compression
dictionary, followed by one frame per record.  Empty skippable frames may stand
between records.

A page whose payload others have too is stored once, at the largest page id; the
others become revisit records that name it.  Payloads of less than
``SHORTEST_SHARED`` bytes are always stored.

A null payload is stored as an empty one.  Rows that repeat the largest page id
of a payload are all stored.  An empty table gives no records.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.binary_files import read_binary, write_binary
from hearth.session import new_work_dir
from hearth.sources.tables import read_source

SHORTEST_SHARED = 1000
#: First bytes of a skippable frame with a dictionary, and of an empty one.
DICTIONARY_MAGIC = 0x184D2A5D
SEPARATOR = "P*M\x18\0\0\0\0"
FRAME_MAGIC = 0xFD2FB528
#: A file's dictionary is made from its first records, up to these bytes.
DICTIONARY_BYTES = 32_768
SAMPLE_BYTES = 2_000_000
#: Compressed bytes given to the decoder at a time.
STEP_BYTES = 16_384

RECORD_FIELDS = ("page_id long, uri string, record_type string, refers_to long, "
                 "payload_bytes long, payload_digest string, payload binary")


def _record(page_id: int | None, uri: str | None, payload: bytes, digest: str, length: int,
            refers_to: int | None, date: str) -> bytes:
    """One record: headers, block and the two line ends that close it."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {length}\r\n\r\n").encode()
    block = http + payload
    sha1 = base64.b32encode(bytes.fromhex(digest)).decode()
    headers = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{sha1}", "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}"]
    if uri is not None:
        headers.append("WARC-Target-URI: " + re.sub(r"[\r\n]+", " ", uri))
    if refers_to is not None:
        headers += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: "
                    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary for records like ``samples``; None if they are too few for one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples)
    except zstandard.ZstdError:
        return None


def _frames(records: Iterator[bytes]) -> Iterator[bytes]:
    """The frames of one file."""
    first, size = [], 0
    for record in records:
        first.append(record)
        size += len(record)
        if size >= SAMPLE_BYTES:
            break
    shared = _dictionary(first) if first else None
    if shared:
        content = shared.as_bytes()
        yield struct.pack("<II", DICTIONARY_MAGIC, len(content)) + content
    packer = zstandard.ZstdCompressor(dict_data=shared, write_checksum=True)
    for record in first:
        yield packer.compress(record)
    for record in records:
        yield packer.compress(record)


def write_archives(pages: DataFrame, path: str, date: datetime | None = None) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to archives in the new folder ``path``."""
    stamp = (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select("page_id", "url", payload.alias("payload")).select(
        "*", F.sha1("payload").alias("digest"), F.length("payload").alias("length"))
    stored_at = (pages.where(F.col("length") >= SHORTEST_SHARED).groupBy("digest")
                 .agg(F.max("page_id").alias("stored_at"), F.count("*").alias("copies"))
                 .where("copies > 1").drop("copies"))
    refers_to = F.when(F.col("stored_at") != F.coalesce("page_id", F.lit(-1)), F.col("stored_at"))
    pages = pages.join(stored_at, "digest", "left").withColumn("refers_to", refers_to)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[bytes]:
            for batch in batches:
                for row in zip(*(batch.column(name) for name in names), strict=True):
                    page_id, uri, body, digest, length, source = (x.as_py() for x in row)
                    yield _record(page_id, uri, body or b"", digest, length, source, stamp)

        names = ("page_id", "url", "payload", "digest", "length", "refers_to")
        for frame in _frames(records()):
            yield pa.RecordBatch.from_arrays([pa.array([frame], pa.binary())], names=["frame"])

    frames = pages.select(
        "page_id", "url", F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"),
        "digest", "length", "refers_to").mapInArrow(pack, "frame binary")
    write_binary(frames, "frame", path, SEPARATOR)


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode().split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _page(reference: str) -> int | None:
    number = reference.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def parse_record(record: bytes) -> tuple:
    """The fields of a record; raises ValueError where headers, lengths or digest don't hold."""
    head, found, rest = record.partition(b"\r\n\r\n")
    if not found or not re.match(rb"WARC/1\.[01]\r\n", head):
        raise ValueError("not a WARC record")
    headers = _headers(head)
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length",
               "warc-payload-digest"} - set(headers)
    if missing:
        raise ValueError(f"missing headers: {', '.join(sorted(missing))}")
    length = int(headers["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"block has {len(rest) - 4} bytes, not {length}")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    size = int(_headers(http)["content-length"])
    digest = base64.b32decode(headers["warc-payload-digest"].removeprefix("sha1:")).hex()
    kind = headers["warc-type"]
    if kind == "response" and (size != len(payload) or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError("payload doesn't match its length or digest")
    refers_to = _page(headers["warc-refers-to"]) if kind == "revisit" else None
    return (_page(headers["warc-record-id"]), headers.get("warc-target-uri"), kind, refers_to,
            size, digest, payload if kind == "response" else None)


def read_frames(content: bytes) -> Iterator[bytes]:
    """The records of one archive, each from its own frame."""
    place, shared = 0, None
    while place < len(content):
        magic, size = struct.unpack_from("<II", content, place)
        if magic >> 4 == 0x184D2A5:
            if magic == DICTIONARY_MAGIC and place == 0:
                shared = zstandard.ZstdCompressionDict(content[8:8 + size])
            place += 8 + size
            continue
        if magic != FRAME_MAGIC:
            raise ValueError(f"no frame at byte {place}")
        unpacker, parts, start = zstandard.ZstdDecompressor(dict_data=shared).decompressobj(), [], place
        while not unpacker.eof:
            if place >= len(content):
                raise ValueError(f"the frame at byte {start} is cut off")
            parts.append(unpacker.decompress(content[place:place + STEP_BYTES]))
            place += STEP_BYTES
        place = min(place, len(content)) - len(unpacker.unused_data)
        yield b"".join(parts)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in ``path``; see ``RECORD_FIELDS``.

    For a revisit, ``payload`` is null; its length and digest are still those of
    the whole payload.
    """
    names = [field.split()[0] for field in RECORD_FIELDS.split(", ")]
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(field.split()[0], kinds[field.split()[1]])
                        for field in RECORD_FIELDS.split(", ")])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(*batch.columns, strict=True):
                rows, size = [], 0
                try:
                    for record in read_frames(content.as_py()):
                        rows.append(parse_record(record))
                        size += len(record)
                        if size > SAMPLE_BYTES:
                            yield pa.RecordBatch.from_pylist(
                                [dict(zip(names, row, strict=True)) for row in rows], schema)
                            rows, size = [], 0
                except ValueError as error:
                    raise ValueError(f"{file.as_py()}: {error}") from error
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(names, row, strict=True)) for row in rows], schema)

    return read_binary(spark, path).mapInArrow(unpack, RECORD_FIELDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, then list the records as read back from the archives."""
    path = new_work_dir(spark, "archives")
    write_archives(read_source(spark, data_dir, "pages"), path)
    return read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
