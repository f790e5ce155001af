"""Write web pages to WARC archives and read the archives back.

An archive is a file of gzip members, one record each, so a reader can start at any
record.  Records go through Spark's text writer, which commits whole files to any store
that Spark reaches.  The writer ends every row with a separator; each gzip member ends with
the high byte of its length, zero below 16 MiB, so that byte is left to the writer.  A
longer record gets an empty member after it, which ends in zero too and holds no data.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Records in one archive at most; a reader task holds one archive at a time.
RECORDS_PER_ARCHIVE = 20_000
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_COLUMNS = (
    "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, verified boolean"
)


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def gzip_member(data: bytes, level: int) -> bytes:
    packer = zlib.compressobj(level, zlib.DEFLATED, 31)
    member = packer.compress(data) + packer.flush()
    return member if member[-1] == 0 else member + gzip_member(b"", level)


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit that names the record with the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    target = (url or "").replace("\r", "%0D").replace("\n", "%0A")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target}",
        "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha1:{base32_sha1(payload)}",
        f"WARC-Block-Digest: sha1:{base32_sha1(block)}",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {IDENTICAL}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", level: int = 6) -> None:
    """Write a record for every row of page_id, url and html to archives in the new folder ``path``.

    Of pages with equal html the one with the largest page_id is stored, the others become revisits of
    it.  Null html is an empty payload.  Repeated rows of the stored page are all stored; pages
    without an id revisit one that has an id, or else are stored.
    """

    @F.arrow_udf("binary")
    def member(ids: pa.Array, urls: pa.Array, payloads: pa.Array, stored: pa.Array) -> pa.Array:
        rows = zip(ids.to_pylist(), urls.to_pylist(), payloads.to_pylist(), stored.to_pylist())
        return pa.array((gzip_member(record(i, u, p, s, date), level)[:-1] for i, u, p, s in rows), pa.binary())

    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    records = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    stored = records.groupBy("digest").agg(F.max("page_id").alias("stored"))
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("stored")), F.col("stored"))
    rows = records.join(stored, "digest").select(member("page_id", "url", "payload", refers_to).cast("string").alias("value"))
    rows.write.option("lineSep", "\0").option("maxRecordsPerFile", RECORDS_PER_ARCHIVE).text(path)


def members(archive: memoryview, piece: int = 1 << 16) -> Iterator[bytes]:
    """Inflate the gzip members of an archive one after the other, a piece at a time."""
    at = 0
    while at < len(archive):
        inflate, parts = zlib.decompressobj(31), []
        while not inflate.eof:
            if at >= len(archive):
                raise ValueError("the archive ends inside a record")
            parts.append(inflate.decompress(archive[at : at + piece]))
            at += piece
        at = min(at, len(archive)) - len(inflate.unused_data)
        if any(parts):
            yield b"".join(parts)


def parse(data: bytes) -> tuple[dict[str, str], bytes]:
    """Split a record into its named fields and the block that Content-Length frames."""
    head, _, rest = data.partition(b"\r\n\r\n")
    lines = head.decode().split("\r\n")
    fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
    size = int(fields["content-length"])
    if not lines[0].startswith("WARC/") or rest[size:] != b"\r\n\r\n":
        raise ValueError("the record's length doesn't match its Content-Length")
    return fields, rest[:size]


def page_of(urn: str | None) -> int | None:
    number = (urn or "").strip("<>").rpartition(":")[2]
    return int(number) if number else None


def read_archives(spark: SparkSession, path: str, payloads: bool = False) -> DataFrame:
    """Read archives in sequence: a row per record, with its payload if ``payloads`` is set.

    payload_bytes and payload_digest describe the full payload, for revisits too.
    ``verified`` says whether the digests in the record match what it holds.  A folder without
    records gives no rows; a cut or misframed record raises an error.
    """
    schema = RECORD_COLUMNS + (", payload binary" if payloads else "")

    def rows(archive: memoryview) -> Iterator[tuple]:
        for data in members(archive):
            fields, block = parse(data)
            http, _, payload = block.partition(b"\r\n\r\n")
            kind, digest = fields["warc-type"], fields["warc-payload-digest"].removeprefix("sha1:")
            size = int(http.lower().partition(b"content-length:")[2].split(b"\r\n")[0])
            sound = fields["warc-block-digest"] == f"sha1:{base32_sha1(block)}"
            if kind == "response":
                sound = sound and base32_sha1(payload) == digest and len(payload) == size
            row = (page_of(fields["warc-record-id"]), fields["warc-target-uri"], kind, size, digest, page_of(fields.get("warc-refers-to")), sound)
            yield row + ((payload if kind == "response" else None),) * payloads

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()] + [pa.binary()] * payloads
        names = [c.split()[0] for c in schema.split(", ")]
        for batch in batches:
            for content in batch.column(0):
                held, size = [], 0
                for row in rows(memoryview(content.as_buffer())):
                    held.append(row)
                    size += 200 + row[3] * payloads
                    if size > 1 << 24:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held), kinds)], names)
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held), kinds)], names)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, schema)
