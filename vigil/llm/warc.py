"""Write and read web archives in which each record is a Zstandard frame of its own.

An archive starts with a skippable frame that holds the compression dictionary, so any
record can be decoded alone. Pages with equal payloads are stored once: one is a
``response`` and the others are ``revisit`` records that refer to it.

Archives are written and read through Spark's own file sources, so they can lie in any
store that Spark reaches, and a lost task leaves no partial archive behind.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard as zstd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.text_columns import written
from vigil.session import output_path, table_path

DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE = range(0x184D2A50, 0x184D2A60)
_FRAME_MAGIC = struct.pack("<I", zstd.MAGIC_NUMBER)
# An empty skippable frame. Spark's text writer ends each row with a separator; this one
# is part of the format, and readers skip it.
_SEPARATOR = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
# Payload bytes after which a task starts a new archive, and pages and bytes of each
# that the dictionary is trained on.
ARCHIVE_BYTES = 1 << 25
DICTIONARY_PAGES, DICTIONARY_PAGE_BYTES, DICTIONARY_BYTES = 1000, 1 << 14, 1 << 16

RECORD = "archive string, position int, record_type string, record_id string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary, error string"


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 of the SHA-1 hash."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def train_dictionary(pages: DataFrame) -> bytes:
    """A compression dictionary from the first bytes of a sample of payloads, of the same bounded size for any number of pages."""
    share = min(1.0, DICTIONARY_PAGES / max(pages.count(), 1))
    sample = pages.sample(share, seed=0).select(F.substring("payload", 1, DICTIONARY_PAGE_BYTES).alias("payload")).limit(DICTIONARY_PAGES)
    payloads = [bytes(r["payload"]) for r in sample.collect() if r["payload"]]
    try:
        return zstd.train_dictionary(DICTIONARY_BYTES, payloads).as_bytes()
    except (zstd.ZstdError, ValueError):  # too little to train on: the payloads themselves are the dictionary
        return b"".join(payloads)[-DICTIONARY_BYTES:] or b"WARC/1.1\r\nWARC-Type: response\r\n"


def _record(page: dict) -> bytes:
    """A WARC record whose block is an HTTP response; that of a revisit has no body."""
    payload, refers_to = page["payload"] or b"", page["refers_to"]
    uri = "".join(c if " " < c < "\x7f" else "".join(f"%{b:02X}" for b in c.encode()) for c in page["url"] or "")
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}\r\n\r\n".encode() + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {page['record_type']}",
        f"WARC-Record-ID: <urn:page:{'' if page['page_id'] is None else page['page_id']}>",
        f"WARC-Target-URI: {uri}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(page['digest']).decode()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, least_revisit_bytes: int = 0) -> None:
    """Write a record for every page (page_id, url, html) below ``path``.

    The payload is the html in UTF-8; null counts as empty. Of the pages with equal
    payloads of at least ``least_revisit_bytes``, that with the largest id is the response
    and the others revisit it. Repeated rows with that id are all responses.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    all_pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
    hashed = all_pages.withColumns({"digest": F.unhex(F.sha1("payload")), "payload_bytes": F.octet_length("payload").cast("long")})
    repeated = hashed.where(F.col("payload_bytes") >= least_revisit_bytes).groupBy("digest").agg(F.max("page_id").alias("response"), F.count("*").alias("n")).where("n > 1")
    # Written first: Spark then knows its size, and sends it to the pages if it is small.
    linked = hashed.join(written(repeated.drop("n"), "responses"), "digest", "left")
    revisit = F.col("response").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("response"))
    records = linked.select(
        "page_id",
        "url",
        "digest",
        "payload_bytes",
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(revisit, F.col("response")).alias("refers_to"),
        F.when(~revisit, F.col("payload")).alias("payload"),
    )
    dictionary = train_dictionary(all_pages)
    lead = struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstd.ZstdCompressor(level=3, dict_data=zstd.ZstdCompressionDict(dictionary), write_checksum=True)
        task, number, size, frames = TaskContext.get().partitionId(), 0, 0, [lead]

        def close() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([f"{task:06d}-{number:04d}"]), pa.array([b"".join(frames)], pa.binary())], ["archive", "frames"])

        for batch in batches:
            for row in range(batch.num_rows):
                page = {name: batch[name][row].as_py() for name in batch.schema.names}
                frames.append(compressor.compress(_record(page)))
                size += len(page["payload"] or b"")
                if size >= ARCHIVE_BYTES:
                    yield close()
                    number, size, frames = number + 1, 0, [lead]
        if len(frames) > 1:
            yield close()

    archives = records.mapInArrow(archive, "archive string, frames binary")
    # The text writer takes any bytes, and one row makes one file.
    archives.select("archive", F.col("frames").cast("string")).write.partitionBy("archive").option("lineSep", _SEPARATOR).option("compression", "none").text(path)


def _frames(data: bytes) -> Iterator[bytes]:
    """Decode an archive frame by frame: the dictionary is loaded from the leading frame, other skippable frames are passed over."""
    view, at, decompressor = memoryview(data), 0, zstd.ZstdDecompressor()
    while at < len(view):
        if len(view) - at < 8:
            raise ValueError("cut off in a frame's header")
        magic, size = struct.unpack_from("<II", view, at)
        if magic in _SKIPPABLE:
            if at + 8 + size > len(view):
                raise ValueError("cut off in a skippable frame")
            if magic == DICTIONARY_MAGIC and at == 0:
                dictionary = bytes(view[8 : 8 + size])
                if dictionary[:4] == _FRAME_MAGIC:
                    dictionary = zstd.ZstdDecompressor().decompressobj().decompress(dictionary)
                decompressor = zstd.ZstdDecompressor(dict_data=zstd.ZstdCompressionDict(dictionary))
            at += 8 + size
            continue
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if at >= len(view):
                raise ValueError("cut off in a record")
            part = view[at : at + (1 << 16)]
            parts.append(frame.decompress(part))
            at += len(part)
        at -= len(frame.unused_data)
        yield b"".join(parts)


def parse_record(record: bytes) -> dict:
    """Fields of a WARC record. ``error`` says which check failed: version, lengths, end or digest."""
    head, found, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    stated = next((int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:") and x.split(b":")[1].strip().isdigit()), None)
    kind, digest = fields.get("warc-type"), fields.get("warc-payload-digest", "").removeprefix("sha1:")
    error = None
    if not found or not version.startswith("WARC/1."):
        error = "no WARC header"
    elif fields.get("content-length") != str(len(rest) - 4):
        error = "the block's length isn't the stated one"
    elif not rest.endswith(b"\r\n\r\n"):
        error = "no end of record"
    elif kind == "response" and stated != len(payload):
        error = "the payload's length isn't the stated one"
    elif kind == "response" and digest != payload_digest(payload):
        error = "the payload doesn't have the stated digest"
    return {
        "record_type": kind,
        "record_id": fields.get("warc-record-id"),
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
        "payload_digest": digest or None,
        "payload_bytes": stated,
        "payload": payload if kind == "response" else None,
        "error": error,
    }


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """All records of the archives below ``path``, one a row, in the columns of ``RECORD``.

    A record that fails a check has ``error``; a frame that can't be decoded gives one last
    row for its archive with ``error`` alone. With ``payloads`` off the payloads are checked
    but not returned. An executor holds a whole archive in memory, of 2 GB at most.
    """
    fields = RECORD.replace("payload binary, ", "") if not payloads else RECORD
    names = [f.split()[0] for f in fields.split(", ")]
    types = [{"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}[f.split()[1]] for f in fields.split(", ")]

    def batch_of(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r.get(n) for r in rows], t) for n, t in zip(names, types, strict=True)], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                archive, rows, size, position = batch["path"][row].as_py(), [], 0, 0
                try:
                    for position, record in enumerate(_frames(batch["content"][row].as_py())):
                        rows.append({"archive": archive, "position": position, **parse_record(record)})
                        size += len(record)
                        if size > 1 << 24:
                            yield batch_of(rows)
                            rows, size = [], 0
                except (ValueError, zstd.ZstdError) as error:
                    rows.append({"archive": archive, "position": position + 1, "error": str(error)})
                yield batch_of(rows)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("path", "content").mapInArrow(read, fields)


def page_id_of(column: str) -> Column:
    return F.regexp_extract(column, "^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and list their records: page_id, payload_bytes, payload_digest, record_type, refers_to, error."""
    path = output_path(spark, "llm", f"archives-{uuid.uuid4().hex}")
    write_archives(spark.read.parquet(table_path(data_dir, "pages")), path)
    return read_archives(spark, path, payloads=False).select(
        page_id_of("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page_id_of("refers_to").alias("refers_to"), "error"
    )
