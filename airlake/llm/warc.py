"""Conversion of legacy ARC web archives to WARC, with repeated payloads stored once.

An ARC file starts with a version block, which names its version. Each record is a
header line, whose fields depend on the version, and as many bytes as the line
declares: an HTTP head and its payload. The WARC record gets an identifier, an ISO
time, a type and SHA-1 digests made from these. Of equal payloads the record with the
smallest key holds the bytes, and the others are revisits that name it.

The key is a number in the HTTP head, under a name that the caller gives. Record
identifiers are version 8 UUIDs that hold the key, so a revisit names its original
without a lookup, and a reader gets keys back from identifiers.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.sources.tables import stored

#: Fields of a record's header line by ARC version.
ARC_FIELDS = {
    b"1": ("url", "ip", "date", "type", "length"),
    b"2": ("url", "ip", "date", "type", "code", "checksum", "location", "offset", "filename", "length"),
}
RECORD_END = "\r\n\r\n"
_RECORD = "key long, uri string, ip string, date string, head binary, payload binary, digest string"


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def arc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an ARC file after its version block."""
    at, fields = 0, ARC_FIELDS[b"1"]
    while at < len(content):
        end = content.find(b"\n", at)
        line = content[at:end] if end >= 0 else b""
        if not line.strip():
            at = end + 1 if end >= 0 else len(content)
            continue
        length = int(line.rsplit(b" ", 1)[1])
        block = content[end + 1 : end + 1 + length]
        if len(block) < length:
            raise ValueError(f"ARC record at byte {at} declares {length} bytes and has {len(block)}")
        at = end + 1 + length
        if line.startswith(b"filedesc:"):
            fields = ARC_FIELDS[block.split(b" ", 1)[0]]
            continue
        parts = line.decode("utf-8", "replace").rsplit(" ", len(fields) - 1)
        if len(parts) != len(fields):
            raise ValueError(f"ARC header line has {len(parts)} fields, not {len(fields)}: {line[:100]!r}")
        yield dict(zip(fields, parts, strict=True)), block


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows in batches of at most 500 and of about 4 MB of payload."""
    held, size = [], 0
    at = schema.get_field_index("payload")
    for row in rows:
        held.append(row)
        size += len(row[at] or b"")
        if len(held) == 500 or size > 4_000_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)


def _parse(key_name: str):
    key = re.compile(rb"(?im)^" + re.escape(key_name.encode()) + rb":[ \t]*(-?\d+)")

    kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.binary(), pa.binary(), pa.string()]
    schema = pa.schema(list(zip(["key", "uri", "ip", "date", "head", "payload", "digest"], kinds, strict=True)))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for content in batch.column("content"):
                for fields, block in arc_records(content.as_py()):
                    head, mark, payload = block.partition(b"\r\n\r\n")
                    found = key.search(head)
                    if not mark or not found:
                        raise ValueError(f"no HTTP head with {key_name} in the record of {fields['url']}")
                    d = fields["date"].ljust(14, "0")
                    date = f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"
                    yield int(found[1]), fields["url"], fields["ip"], date, head + mark, payload, payload_digest(payload)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(rows(batches), schema)

    return parse


def record_id(key: Column) -> Column:
    """Identifier with the key's 16 hex digits spread over the free places of a version 8 UUID."""
    digits = F.lpad(F.hex(key), 16, "0")
    cut = [F.substring(digits, a, n) for a, n in ((1, 1), (2, 3), (5, 12))]
    return F.lower(F.concat(F.lit("<urn:uuid:00000000-0000-800"), cut[0], F.lit("-8"), cut[1], F.lit("-"), cut[2], F.lit(">")))


def id_key(identifier: str | None) -> int | None:
    """The key in a record identifier."""
    if identifier is None:
        return None
    digits = identifier.rstrip(">").rsplit("-", 3)
    value = int(digits[1][3] + digits[2][1:] + digits[3], 16)
    return value - (1 << 64) if value >> 63 else value


def convert_archives(files: DataFrame, key_name: str, path: str, least_bytes: int = 0) -> None:
    """Write the records of ARC ``files`` (column ``content``, a file each) as gzipped WARC files under ``path``.

    Payloads of under ``least_bytes`` are never revisits. Records with equal keys
    are each written.
    """
    records = files.select("content").mapInArrow(_parse(key_name), _RECORD)
    firsts = stored(
        records.groupBy("digest").agg(F.min_by(F.struct("key", "uri", "date"), "key").alias("first")), "payloads"
    )
    revisit = (F.col("key") != F.col("first.key")) & (F.octet_length("payload") >= least_bytes)
    block = F.concat(F.col("head").cast("string"), F.when(revisit, "").otherwise(F.col("payload").cast("string")))

    def field(name: str, value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value, F.lit("\r\n"))

    original = F.concat(
        field("WARC-Refers-To", record_id(F.col("first.key"))),
        field("WARC-Refers-To-Target-URI", F.col("first.uri")),
        field("WARC-Refers-To-Date", F.col("first.date")),
        field("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
    )
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", record_id(F.col("key"))),
        field("WARC-Date", F.col("date")),
        field("WARC-Target-URI", F.col("uri")),
        field("WARC-IP-Address", F.col("ip")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        field("WARC-Payload-Length", F.octet_length("payload").cast("string")),
        F.when(revisit, original).otherwise(""),
        field("Content-Type", "application/http; msgtype=response"),
        field("Content-Length", F.octet_length("block").cast("string")),
        F.lit("\r\n"),
    )
    (
        records.join(firsts, "digest")
        .withColumn("block", block)
        .select(F.concat(header, "block").alias("value"))
        .write.option("lineSep", RECORD_END)
        .option("compression", "gzip")
        .text(path)
    )


def _archived(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for content in batch.column("content"):
            file = gzip.GzipFile(fileobj=io.BytesIO(content.as_py()))
            while line := file.readline():
                if not line.strip():
                    continue
                fields = {}
                while (line := file.readline()).strip():
                    name, _, value = line.decode("utf-8", "replace").partition(":")
                    fields[name.lower()] = value.strip()
                payload = file.read(int(fields["content-length"])).partition(b"\r\n\r\n")[2]
                digest = fields["warc-payload-digest"].removeprefix("sha1:")
                whole = fields["warc-type"] == "response"
                if whole and payload_digest(payload) != digest:
                    raise ValueError(f"payload of {fields['warc-record-id']} does not match its digest")
                yield (
                    id_key(fields["warc-record-id"]), fields["warc-type"], fields["warc-target-uri"], fields["warc-date"],
                    int(fields["warc-payload-length"]), digest, id_key(fields.get("warc-refers-to")), payload if whole else None,
                )


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
    names = ["key", "record_type", "uri", "date", "payload_bytes", "payload_digest", "refers_to", "payload"]
    return _batches(_archived(batches), pa.schema(list(zip(names, kinds, strict=True))))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of the WARC files under ``path``: ``key``, ``record_type``, ``uri``, ``date``,
    ``payload_bytes``, ``payload_digest``, ``refers_to`` (a key) and ``payload`` (null for revisits)."""
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(
        _read,
        "key long, record_type string, uri string, date string, payload_bytes long, payload_digest string, "
        "refers_to long, payload binary",
    )
