"""Web archives (WARC 1.1) compressed record by record with a dictionary of their own.

Every file starts with a skippable frame that holds a Zstandard dictionary
built from the first records of the file; each record follows as a frame of its
own, so one record can be read without the rest, and small pages still profit
from what they share. A payload that was already archived is written as a
``revisit`` record without its body.
"""

from __future__ import annotations

import io
import struct
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reviewhouse.llm.frames import read_table
from reviewhouse.session import scratch_dir

LEAST_REVISIT_BYTES = 100
DICTIONARY_MAGIC = 0x184D2A5D  # the skippable frame that holds a dictionary
# Spark's text writer ends each value with a separator: an empty skippable frame, which readers pass over.
EMPTY_FRAME = "\x50\x2a\x4d\x18\x00\x00\x00\x00"

DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 1 << 20  # records a dictionary is built from, for each file
LEAST_SAMPLES = 16
LEVEL = 3
BATCH_BYTES = 4 << 20  # of frames or payloads handed to Spark at once

RECORD = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
    }
)


def with_record_types(pages: DataFrame) -> DataFrame:
    """Add what a record says about its payload: size, SHA-256, type and the record it revisits.

    Among equal payloads of at least 100 bytes the one with the smallest ``page_id`` is the response and the
    others revisit it; rows that share that smallest id are all responses, and a row without an id revisits.
    """
    pages = pages.withColumns({"payload_bytes": F.length("payload").cast("long"), "payload_digest": F.sha2("payload", 256)})
    large = pages.where(F.col("payload_bytes") >= LEAST_REVISIT_BYTES)
    firsts = large.groupBy(F.col("payload_digest").alias("_digest")).agg(F.min("page_id").alias("_first"), F.count("*").alias("_n")).where("_n > 1")
    again = F.col("_first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("_first"))
    return (
        pages.join(firsts, F.col("payload_digest") == F.col("_digest"), "left")
        .withColumns({"record_type": F.when(again, "revisit").otherwise("response"), "refers_to": F.when(again, F.col("_first"))})
        .drop("_digest", "_first", "_n")
    )


def _record(page_id, url, record_type, payload, payload_bytes, digest, refers_to, date: str) -> bytes:
    name = "none" if page_id is None else page_id
    target = "".join(c if c > " " else f"%{ord(c):02X}" for c in url or "") or f"urn:page:{name}"
    head = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    body = (head + f"Content-Length: {payload_bytes}\r\n\r\n").encode() + (payload if record_type == "response" else b"")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {record_type}",
        f"WARC-Record-ID: <urn:page:{name}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if record_type == "revisit":
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def _batched(rows: Iterator[tuple], schema: pa.Schema, size_of) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += size_of(row)
        if size >= BATCH_BYTES:
            yield pa.record_batch([pa.array(x, f.type) for x, f in zip(zip(*held, strict=True), schema, strict=True)], schema)
            held, size = [], 0
    if held:
        yield pa.record_batch([pa.array(x, f.type) for x, f in zip(zip(*held, strict=True), schema, strict=True)], schema)


def _frames(records: Iterator[bytes]) -> Iterator[bytes]:
    """The dictionary's frame, then one frame a record. Too few records for a dictionary go without one."""
    sample, size = [], 0
    for record in records:
        sample.append(record)
        size += len(record)
        if size >= SAMPLE_BYTES:
            break
    dictionary = None
    if len(sample) >= LEAST_SAMPLES:
        try:
            dictionary = zstandard.train_dictionary(min(DICTIONARY_BYTES, size // 8), [r[: 64 << 10] for r in sample], k=200, d=8)
        except zstandard.ZstdError:  # the records share too little
            pass
    if dictionary:
        raw = dictionary.as_bytes()
        yield struct.pack("<II", DICTIONARY_MAGIC, len(raw)) + raw
        dictionary.precompute_compress(level=LEVEL)
    packer = zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary)
    yield from map(packer.compress, chain(sample, records))


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``page_id``, ``url`` and ``payload`` (binary) as archives in the new folder ``path``, one a task.

    Only Spark's writer touches the folder, so it may lie in any store Spark knows, and a task that is run
    again leaves one copy. ``date`` is the time of capture that the records carry.
    """
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[column for column in batch.columns], strict=True))
        frames = _frames(_record(*[x.as_py() for x in row], date) for row in rows)
        return _batched(((x,) for x in frames), pa.schema({"frame": pa.binary()}), lambda row: len(row[0]))

    frames = with_record_types(pages).select(*RECORD.names).mapInArrow(packed, "frame binary")
    # An archive must not be cut, whatever the session limits files to: only its beginning holds the dictionary.
    frames.select(F.col("frame").cast("string")).write.options(lineSep=EMPTY_FRAME, maxRecordsPerFile=0).text(path)


def _parsed(data: bytes) -> Iterator[tuple]:
    dictionary, at = None, 0
    if len(data) >= 8 and struct.unpack("<I", data[:4])[0] == DICTIONARY_MAGIC:
        at = 8 + struct.unpack("<I", data[4:8])[0]
        dictionary = zstandard.ZstdCompressionDict(data[8:at])
    unpacker = zstandard.ZstdDecompressor(dict_data=dictionary)
    stream = io.BufferedReader(unpacker.stream_reader(memoryview(data)[at:], read_across_frames=True), 1 << 20)
    number = lambda urn: int(urn[len("<urn:page:") : -1]) if urn and urn != "<urn:page:none>" else None

    def fields() -> dict[str, str]:
        return dict(line.decode().rstrip("\r\n").split(": ", 1) for line in iter(stream.readline, b"\r\n") if b": " in line)

    while stream.readline():  # the version
        head = fields()
        block = io.BytesIO(stream.read(int(head["Content-Length"])))
        stream.read(4)
        block.readline()
        http = dict(line.decode().rstrip("\r\n").split(": ", 1) for line in iter(block.readline, b"\r\n"))
        payload = block.read() if head["WARC-Type"] == "response" else None
        yield number(head["WARC-Record-ID"]), head["WARC-Target-URI"], head["WARC-Type"], payload, int(http["Content-Length"]), head["WARC-Payload-Digest"].removeprefix("sha256:"), number(head.get("WARC-Refers-To"))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in a folder; the payload of a revisit is null."""

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for content in batch.column(0) for row in _parsed(content.as_py()))
        return _batched(rows, RECORD, lambda row: 100 + len(row[3] or b""))

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(unpacked, from_arrow_schema(RECORD))


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back and list what they hold."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    path = scratch_dir(spark, "archives")
    write_archives(pages, path)
    # The size and digest of a response come from the bytes read back.
    return read_archives(spark, path).select(
        "page_id",
        F.coalesce(F.length("payload"), F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )
