"""Web archives of Zstandard-compressed records with a dictionary in front.

An archive starts with a skippable frame that holds its dictionary, followed by
one frame per record.  Spark's text writer stores the archives, one per file:
its line separator is an empty skippable frame, which any reader passes over,
so writing needs no shared disk and survives lost tasks.

Payloads that occur more than once are stored once, in the record of the
largest page id; the other pages get a revisit record that refers to it.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import os
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.llm.tables import read_table, staged
from staywise.sources.store import shared_root

DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
EMPTY_FRAME = "P*M\x18\0\0\0\0"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE = "urn:page:"
DATE = "%Y-%m-%dT%H:%M:%SZ"
ARCHIVE_BYTES = 16_000_000
DICTIONARY_BYTES = 32_000


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit has no block but keeps the payload's digest and length."""
    revisit = refers_to is not None
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{PAGE}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": (url or "").replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "X-Payload-Length": len(payload),
        "Content-Length": 0 if revisit else len(payload),
    }
    if revisit:
        head |= {"WARC-Profile": PROFILE, "WARC-Refers-To": f"<{PAGE}{refers_to}>"}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + (b"" if revisit else payload) + b"\r\n\r\n"


def pack(records: list[bytes]) -> bytes:
    """An archive of some records, with a dictionary trained on a spread of them."""
    sample = [r[:8_000] for r in records[:: max(1, len(records) // 400)]]
    try:
        trained = zstandard.train_dictionary(DICTIONARY_BYTES, sample).as_bytes() if len(sample) > 20 else b""
    except zstandard.ZstdError:  # too little or too uniform material to train on
        trained = b""
    known = zstandard.ZstdCompressionDict(trained) if trained else None
    packer = zstandard.ZstdCompressor(level=3, dict_data=known, write_checksum=True, write_content_size=True)
    return b"".join([struct.pack("<II", DICTIONARY_MAGIC, len(trained)), trained, *map(packer.compress, records)])


def unpack(archive: bytes) -> Iterator[bytes]:
    """The records of an archive, one frame each; raises ValueError where it is damaged."""
    if len(archive) < 8 or struct.unpack_from("<I", archive)[0] != DICTIONARY_MAGIC:
        raise ValueError("the archive has no dictionary frame in front")
    size = struct.unpack_from("<I", archive, 4)[0]
    trained, at = archive[8 : 8 + size], 8 + size
    if trained[:4] == b"\x28\xb5\x2f\xfd":
        trained = zstandard.ZstdDecompressor().decompress(trained)
    known = zstandard.ZstdCompressionDict(trained) if trained else None
    view = memoryview(archive)
    while at < len(archive):
        if len(archive) - at < 8:
            raise ValueError("the archive ends within a frame")
        magic, size = struct.unpack_from("<II", archive, at)
        if magic in SKIPPABLE:
            at += 8 + size
            continue
        reader = zstandard.ZstdDecompressor(dict_data=known).decompressobj()
        parts, start = [], at
        while not reader.eof:
            if start >= len(archive):
                raise ValueError("the archive ends within a record")
            parts.append(reader.decompress(view[start : start + 65_536]))
            start += 65_536
        at = min(start, len(archive)) - len(reader.unused_data)
        yield b"".join(parts)


def parse(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and block of a record, after checking version, lengths and digest."""
    head, split, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    size = int(fields.get("Content-Length", -1))
    if not version.startswith("WARC/1.") or not split or rest[size:] != b"\r\n\r\n":
        raise ValueError("a record's version or length is wrong")
    dt.datetime.strptime(fields.get("WARC-Date", ""), DATE)  # a ValueError where it is missing or malformed
    block = rest[:size]
    if fields["WARC-Type"] == "response" and f"sha1:{payload_digest(block)}" != fields["WARC-Payload-Digest"]:
        raise ValueError("a record's payload does not match its digest")
    return fields, block


def write_archives(pages: DataFrame, path: str, min_shared_bytes: int = 0) -> None:
    """Archive ``page_id, url, html`` of every page under ``path``; a null html has an empty payload.

    Payloads of at least ``min_shared_bytes`` that are equal are stored once.
    Pages without an id are archived too, but no other page refers to them.
    """
    date = dt.datetime.now(dt.timezone.utc).strftime(DATE)
    html = F.coalesce("html", F.lit(""))
    slim = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    large = slim.filter(F.octet_length("html") >= min_shared_bytes)
    groups = large.groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    shared = staged(groups.select("digest", "first"), "shared_payloads")
    joined = slim.join(shared, "digest", "left").select(
        "page_id", "url", "html", F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first")).alias("refers_to")
    )

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for page_id, url, text, refers_to in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                held.append(record(page_id, url, text.encode(), refers_to, date))
                size += len(held[-1])
                if size >= ARCHIVE_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array([pack(held)], pa.binary())], ["value"])
                    held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([pack(held)], pa.binary())], ["value"])

    archives = joined.mapInArrow(archive, "value binary").select(F.col("value").cast("string").alias("value"))
    archives.write.option("lineSep", EMPTY_FRAME).option("maxRecordsPerFile", 1).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: page, url, payload length and digest, type, what it refers to, and the block."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "block"]
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for data in unpack(content.as_py()):
                    fields, block = parse(data)
                    number = fields["WARC-Record-ID"].removeprefix(f"<{PAGE}").rstrip(">")
                    other = fields.get("WARC-Refers-To", "").removeprefix(f"<{PAGE}").rstrip(">")
                    length = int(fields["X-Payload-Length"])
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    rows.append((int(number) if number else None, fields["WARC-Target-URI"], length, digest, fields["WARC-Type"], int(other) if other else None, block))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    files = spark.read.format("binaryFile").load(path).select("content")
    schema = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, block binary"
    return files.mapInArrow(read, schema)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, then list the records that are read back."""
    path = os.path.join(shared_root(spark), "staywise", "archives", uuid.uuid4().hex)
    write_archives(read_table(spark, folder, "pages"), path)
    return read_archives(spark, path).drop("block")
