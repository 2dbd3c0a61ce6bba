"""Web archives: one gzip member per WARC record, written and read by Spark tasks.

Of pages with equal payloads of some size only one is stored in full; the others become revisit
records that name it. Spark's text writer puts the members into files, so that its commit protocol
and any store it knows apply. It must end each row with a separator: the last byte of a gzip member
is 0 for contents below 16 MB, so that byte serves as one, and an empty member follows larger records.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads from so many bytes on are stored once.
LEAST_SHARED_BYTES = 100
#: Bytes that the reader decompresses at a time.
CHUNK = 1 << 16

RECORDS = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
    "payload_digest string, payload binary, intact boolean"
)


def _member(page_id, url, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """One compressed record; its HTTP head tells the size of the full payload also in a revisit."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Date: {date}"]
    if page_id is not None:
        head.append(f"WARC-Record-ID: <urn:page:{page_id}>")
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += [f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    member = gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)
    return member if member[-1] == 0 else member + gzip.compress(b"", mtime=0)


def write_warc(pages: DataFrame, path: str) -> None:
    """Archive every page (page_id, url, html; other columns are ignored) in the folder `path`.

    A missing html is an empty payload. Of equal payloads from LEAST_SHARED_BYTES on, the page with the smallest
    id is stored and the others revisit it; rows that repeat that id are stored too. Pages without an id revisit
    one that has an id, and are stored if none has. No pages give an empty folder.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 100):
                rows = batch.slice(at, 100).to_pylist()
                found = [
                    _member(r["page_id"], r["url"], r["html"].encode("utf-8", "replace"), r["digest"], r["refers_to"], date)[:-1]
                    for r in rows
                ]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], names=["value"])

    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha2(html.cast("binary"), 256).alias("digest"))
    shared = (
        pages.filter(F.octet_length("html") >= LEAST_SHARED_BYTES)
        .groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    )
    revisits = F.when(F.col("page_id").isNull() | (F.col("first") != F.col("page_id")), F.col("first"))
    records = pages.join(shared, "digest", "left").select("page_id", "url", "html", "digest", revisits.alias("refers_to"))
    # The bytes pass through unchanged: a cast from binary to string does not decode.
    records.mapInArrow(members, "value binary").select(F.col("value").cast("string")).write.option("lineSep", "\0").text(path)


def records(archive: bytes) -> Iterator[dict]:
    """Read an archive record by record: each gzip member is decompressed in chunks, framed by its content length.

    A damaged record ends with an error that names its place in the file.
    """
    data, at = memoryview(archive), 0
    while at < len(data):
        start, unzip, head, block = at, zlib.decompressobj(31), b"", None
        fields: dict[str, str] = {}
        size = 0
        while not unzip.eof:
            if at >= len(data):
                raise ValueError(f"the record at byte {start} is cut off")
            piece = unzip.decompress(data[at : at + CHUNK])
            at += min(CHUNK, len(data) - at)
            if block is None:
                head += piece
                if b"\r\n\r\n" not in head:
                    continue
                top, _, piece = head.partition(b"\r\n\r\n")
                fields = dict(line.split(": ", 1) for line in top.decode().split("\r\n")[1:])
                size, block = int(fields["Content-Length"]), bytearray()
            block += piece[: size - len(block)]
        at -= len(unzip.unused_data)
        if block is None:
            if head:
                raise ValueError(f"the record at byte {start} has no head")
            continue  # an empty member after a large record
        if len(block) != size:
            raise ValueError(f"the record at byte {start} has {len(block)} of {size} bytes")
        http, _, payload = bytes(block).partition(b"\r\n\r\n")
        number = {k: int(v[10:-1]) for k, v in fields.items() if v.startswith("<urn:page:")}
        length = int(re.search(rb"Content-Length: (\d+)", http)[1])
        digest, revisit = fields["WARC-Payload-Digest"].removeprefix("sha256:"), fields["WARC-Type"] == "revisit"
        yield {
            "page_id": number.get("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
            "refers_to": number.get("WARC-Refers-To"), "payload_bytes": length,
            "payload_digest": digest, "payload": None if revisit else payload,
            "intact": None if revisit else len(payload) == length and hashlib.sha256(payload).hexdigest() == digest,
        }


def checked(records: DataFrame) -> DataFrame:
    """The records of `read_warc`; reading the digest of a payload that doesn't have it is an error."""
    error = F.raise_error(F.concat(F.lit("the payload doesn't have its digest: page "), F.coalesce(F.col("page_id").cast("string"), F.lit("without id"))))
    damaged = ~F.coalesce("intact", F.lit(True))
    return records.withColumn("payload_digest", F.when(damaged, error.cast("string")).otherwise(F.col("payload_digest")))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives in a folder (see RECORDS); `intact`: the stored payload has its digest and length.

    A task holds one compressed archive at a time. A revisit has neither payload nor `intact`.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()), ("intact", pa.bool_()),
        ])
        for batch in batches:
            for archive in batch.column(0):
                rows, size = [], 0
                for row in records(archive.as_buffer()):
                    rows.append(row)
                    size += row["payload_bytes"]
                    if size > 16_000_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORDS)
