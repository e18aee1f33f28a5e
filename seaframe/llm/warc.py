"""Web archives: write pages as WARC files with Spark, and read WARC files back, damaged ones too.

Archives are written by Spark's text writer, so their files appear through its commit protocol on any
file system it knows. Every record is a gzip member of its own. The writer ends each row with a
separator, for which an empty gzip member is used, so that a file is a valid series of members.

The reader checks every member and record. Where a check fails it searches for the next valid member
or version line, goes on from there, and reports the bytes that it had to pass over.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seaframe.llm.tasks import shared_folder

VERSION = b"WARC/1.1"
_EMPTY_MEMBER = gzip.compress(b"", mtime=0)
_MEMBER_START = b"\x1f\x8b\x08"
_PIECE = 1 << 13
#: Uncompressed payload bytes that one archive file holds about.
ARCHIVE_BYTES = 32 << 20

RECORD = ("archive string, position long, record_type string, target_uri string, record_id string, "
          "refers_to string, payload_digest string, payload_bytes long, payload binary, gap_bytes long")


def digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1, as archives name payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(uri: str, record_id: str, payload: bytes, payload_digest: str,
                 refers_to: str | None, moment: str) -> bytes:
    """One WARC record of a page. A revisit keeps the HTTP header, with the full length, and no payload."""
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
            % len(payload))
    block = http if refers_to else http + payload
    lines = [VERSION.decode(), f"WARC-Type: {'revisit' if refers_to else 'response'}",
             f"WARC-Target-URI: {re.sub(r'[\r\n]', '', uri)}", f"WARC-Date: {moment}",
             f"WARC-Record-ID: <{record_id}>", "Content-Type: application/http; msgtype=response",
             f"WARC-Payload-Digest: sha1:{payload_digest}", f"WARC-Block-Digest: sha1:{digest(block)}"]
    if refers_to:
        lines += [f"WARC-Refers-To: <{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines.append(f"Content-Length: {len(block)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(df: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write one record per row of ``df`` (record_id, uri, payload) to WARC files in ``folder``.

    Among rows with equal payloads, the one with the largest record_id is a response and the others are
    revisits that name it, so a payload is stored once. A null payload is empty; a null uri is written
    as an empty one. Record ids should be unique; rows that repeat one are all written.
    """
    rows = df.select("record_id", "uri", F.coalesce("payload", F.lit(b"")).alias("payload"))
    keyed = rows.withColumn("payload_digest", F.unhex(F.sha1("payload")))
    totals = rows.agg(F.sum(F.octet_length("payload")), F.count("*")).first()
    files = max(1, -(-(totals[0] or 0) // archive_bytes))
    owner = keyed.groupBy("payload_digest").agg(F.max("record_id").alias("owner"))
    # A join on the digest, not a window, so that Spark can split a payload that very many pages share.
    owned = keyed.join(owner, "payload_digest").withColumn(
        "refers_to", F.when(~F.col("record_id").eqNullSafe(F.col("owner")), F.col("owner")))
    moment = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    per_file = max(1, -(-totals[1] // files))

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, size = [], 0
            for row in zip(*(batch.column(i) for i in range(5))):
                key, uri, payload, name, refers = (x.as_py() for x in row)
                refers = None if refers is None else _urn(refers)
                name = base64.b32encode(name).decode()
                data = record_bytes(uri or "", _urn(key), payload, name, refers, moment)
                out.append(gzip.compress(data, 5, mtime=0))
                size += len(out[-1])
                if size > 1 << 22:
                    yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["value"])
                    out, size = [], 0
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["value"])

    packed = owned.select("record_id", "uri", "payload", "payload_digest", "refers_to").mapInArrow(
        members, "value binary")
    (packed.select(F.col("value").cast("string")).write.option("maxRecordsPerFile", per_file)
     .option("encoding", "ISO-8859-1").option("lineSep", _EMPTY_MEMBER.decode("latin-1")).text(folder))


def _urn(key) -> str:
    return f"urn:page:{key}"


def _member(data: bytes, at: int) -> tuple[bytes, int] | None:
    """The content of the gzip member at ``at`` and where it ends, or None if it fails its checks."""
    unzip, parts = zlib.decompressobj(31), []
    try:
        # In small pieces, as what lies behind the member is copied each time.
        while not unzip.eof and at < len(data):
            parts.append(unzip.decompress(data[at:at + _PIECE]))
            at = min(at + _PIECE, len(data))
    except zlib.error:
        return None
    return (b"".join(parts), at - len(unzip.unused_data)) if unzip.eof else None


def _record(data: bytes, at: int) -> tuple[dict[str, str], bytes, int] | None:
    """Headers, block and end of the record at ``at``, or None if it fails its checks."""
    head = data.find(b"\r\n\r\n", at)
    if not data.startswith(b"WARC/", at) or head < 0:
        return None
    headers = {}
    for line in data[at:head].split(b"\r\n")[1:]:
        name, colon, value = line.partition(b":")
        if not colon:
            return None
        headers[name.strip().lower().decode("latin-1")] = value.strip().decode("utf-8", "replace")
    length = headers.get("content-length", "")
    end = head + 4 + int(length) if length.isascii() and length.isdigit() else len(data) + 1
    block = data[head + 4:end]
    if end > len(data) or data[end:end + 4] != b"\r\n\r\n":
        return None
    stated = headers.get("warc-block-digest")
    if stated and stated.startswith("sha1:") and stated[5:] != digest(block):
        return None
    return headers, block, end + 4


def _plain_records(data: bytes, at: int, end: int):
    """(position, headers, block) of records in uncompressed bytes, and (position, None, gap size)."""
    while at < end:
        found = _record(data, at)
        if found:
            yield at, found[0], found[1]
            at = found[2]
        else:
            # A version line starts a record; those inside a payload fail the record's own checks.
            after = data.find(b"WARC/", at + 1, end)
            while after >= 0 and not _record(data, after):
                after = data.find(b"WARC/", after + 1, end)
            stop = after if after >= 0 else end
            yield at, None, stop - at
            at = stop


def read_records(data: bytes):
    """All valid records of an archive, compressed or not, as (position, headers, block).

    Bytes that belong to no valid member or record come as (position, None, number of bytes). A record
    whose stated digest or length is wrong counts as damaged.
    """
    at = 0
    while at < len(data):
        if data.startswith(_MEMBER_START, at) and (member := _member(data, at)):
            content, end = member
            for _, headers, block in _plain_records(content, 0, len(content)):
                # A gap within a member is reported as the member's own bytes.
                yield at, headers, block if headers is not None else end - at
            at = end
            continue
        if found := _record(data, at):
            yield at, found[0], found[1]
            at = found[2]
            continue
        stop = at + 1
        while True:
            member, plain = data.find(_MEMBER_START, stop), data.find(b"WARC/", stop)
            stop = min((x for x in (member, plain) if x >= 0), default=len(data))
            if stop == len(data) or (_member(data, stop) if stop == member else _record(data, stop)):
                break
            stop += 1
        yield at, None, stop - at
        at = stop


def _http_parts(headers: dict[str, str], block: bytes) -> tuple[bytes, int]:
    """Payload and full payload length of a record."""
    if not headers.get("content-type", "").startswith("application/http"):
        return block, len(block)
    head, _, payload = block.partition(b"\r\n\r\n")
    stated = re.search(rb"(?im)^content-length:\s*(\d+)", head)
    return payload, int(stated[1]) if stated else len(payload)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the archives in ``folder``, and one per gap that had to be passed over.

    A gap has the type ``quarantined`` and its size in ``gap_bytes``. An archive is read in one task, so
    files should stay well below an executor's memory.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[t])
                            for n, t in (f.split() for f in RECORD.split(", "))])
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows, size = [], 0
                for position, headers, block in read_records(content.as_py()):
                    if headers is None:
                        rows.append((path, position, "quarantined", *[None] * 6, block))
                    else:
                        payload, full = _http_parts(headers, block)
                        name = headers.get("warc-payload-digest", "").removeprefix("sha1:") or digest(payload)
                        rows.append((path, position, headers.get("warc-type"), headers.get("warc-target-uri"),
                                     headers.get("warc-record-id", "").strip("<>"),
                                     headers.get("warc-refers-to", "").strip("<>") or None, name, full,
                                     payload, None))
                        size += len(payload)
                    if size > 1 << 22:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)],
                                                         schema=schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)],
                                                     schema=schema)

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(parse, RECORD)


def archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and describe each page's record."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    folder = shared_folder(spark, "warc")
    write_archives(pages.select(F.col("page_id").alias("record_id"), F.col("url").alias("uri"),
                                F.encode("html", "UTF-8").alias("payload")), folder)
    page = lambda c: F.regexp_extract(c, r"(-?\d+)$", 1).try_cast("long")
    return read_archives(spark, folder).where("record_type <> 'quarantined'").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to"))
