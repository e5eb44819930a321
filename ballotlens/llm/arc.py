"""Converting legacy ARC archives to WARC.

An ARC file is a run of records, each a header line, as many bytes as that line
declares, and a line end.  Version 1 lines have five fields and version 2 lines
ten; the first record of a file says which it uses.  ARC knows no record ids,
types or digests, so these are made from what a record holds: the id from its
address, time and content, the type from the kind of address, and digests from
the bytes.  Later captures of a payload already stored become revisit records.

WARC files are written through Spark's own writers, and both formats are read as
whole files, so any file system that Spark reaches will do.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlens.operators.sizing import broadcast_if_small
from ballotlens.sources.workspace import checkpoint_root

ARC_FIELDS = {
    b"1": ("url", "ip", "date", "type", "length"),
    b"2": ("url", "ip", "date", "type", "result", "checksum", "location", "offset", "file", "length"),
}
RECORD_SCHEMA = (
    "url string, ip string, content_type string, block binary, "
    "record_id string, warc_date string, warc_type string, digest string, payload_bytes long"
)
# Bytes that the records of one WARC file hold on average, records at most, and the least payload
# for which a revisit saves anything.
FILE_BYTES = 64_000_000
RECORDS_PER_FILE = 2_000
LEAST_REVISIT = 1_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_LINE_END = b"\r\n"


def parse_arc(content: bytes) -> Iterator[tuple[str, str, str, str, bytes]]:
    """Records of one ARC file as ``(url, ip, date, content type, block)``, its own header record left out.

    Raises ValueError where a header line doesn't have the fields of the file's version
    or a block is shorter than declared.
    """
    stream, fields = opened(content), None
    while line := stream.readline():
        line = line.rstrip(b"\r\n")
        if not line:
            continue
        names = fields or ARC_FIELDS[b"1"]
        values = line.split(b" ")
        if fields is None and len(values) == len(ARC_FIELDS[b"2"]):
            names = ARC_FIELDS[b"2"]
        # An address may hold spaces; the fields after it never do.
        extra = len(values) - len(names)
        if extra < 0 or not values[-1].isdigit():
            raise ValueError(f"not an ARC header line before byte {stream.tell()}: {line[:200]!r}")
        record = dict(zip(names, [b" ".join(values[: extra + 1]), *values[extra + 1 :]]))
        length = int(record["length"])
        block = stream.read(length)
        if len(block) < length:
            raise ValueError(f"the file ends after {len(block)} of {length} bytes of a record")
        if fields is None:
            fields = ARC_FIELDS.get(block.split(b" ", 1)[0].strip())
            if fields is None:
                raise ValueError("the file's first record names no known ARC version")
        else:
            yield (*(record[n].decode("utf-8", "replace") for n in ("url", "ip", "date", "type")), block)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Records of all ARC files under ``path``, gzipped or not, with what WARC asks for and ARC lacks.

    Columns: ``url, ip, content_type, block`` as stored, and ``record_id, warc_date,
    warc_type, digest`` (SHA-1 of the payload in hex) and ``payload_bytes``.
    """

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                held, size = [], 0
                for url, ip, date, kind, block in parse_arc(content.as_py()):
                    held.append((url, ip, kind, block, *describe(url, date, block)))
                    size += len(block)
                    if size > 8_000_000:
                        yield _records(held)
                        held, size = [], 0
                yield _records(held)

    return _whole_files(spark, path).mapInArrow(parse, RECORD_SCHEMA)


def opened(content: bytes) -> BinaryIO:
    """A file's content to be read piece by piece, unzipped on the way if it is gzipped as a whole or by record."""
    raw = io.BytesIO(content)
    return io.BufferedReader(gzip.GzipFile(fileobj=raw)) if content[:2] == b"\x1f\x8b" else raw


def _records(rows: list[tuple]) -> pa.RecordBatch:
    names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]
    kinds = {"block": pa.binary(), "payload_bytes": pa.int64()}
    columns = [pa.array([r[k] for r in rows], kinds.get(name, pa.string())) for k, name in enumerate(names)]
    return pa.RecordBatch.from_arrays(columns, names)


def _whole_files(spark: SparkSession, path: str) -> DataFrame:
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.where("length > 0").select("content")


def split_http(url: str, block: bytes) -> tuple[bytes, bytes]:
    """HTTP headers with their blank line, and the payload.  Other records are all payload."""
    if url.lower().startswith(("http:", "https:")) and block.startswith(b"HTTP/"):
        end = re.search(rb"\r?\n\r?\n", block)
        if end:
            return block[: end.end()], block[end.end() :]
    return b"", block


def describe(url: str, date: str, block: bytes) -> tuple[str, str, str, str, int]:
    """Record id, ISO time, WARC type, payload digest and payload length of an ARC record.

    The id depends on address, time and content alone, so a rerun names records alike.
    Missing digits of a time count as the earliest time that they could stand for.
    """
    payload = split_http(url, block)[1]
    name = hashlib.sha1(b"\0".join([url.encode(), date.encode(), hashlib.sha1(block).digest()])).digest()
    digits = re.sub(r"\D", "", date)[:14]
    digits += "00000101000000"[len(digits) :]
    time = f"{digits[:4]}-{digits[4:6]}-{digits[6:8]}T{digits[8:10]}:{digits[10:12]}:{digits[12:]}Z"
    kind = "response" if url.lower().startswith(("http:", "https:")) else "resource"
    return str(uuid.UUID(bytes=name[:16], version=5)), time, kind, hashlib.sha1(payload).hexdigest(), len(payload)


def mark_revisits(records: DataFrame, order: Column, least: int = LEAST_REVISIT) -> DataFrame:
    """Records with ``refers_to, refers_to_url, refers_to_date``, null unless a record is to be a revisit.

    Of the responses with equal payloads of at least ``least`` bytes, the one with the
    largest ``order`` stays whole, and the others refer to it.  Captures that are equal in
    everything all stay whole.
    """
    checkpoint_root(records.sparkSession)
    big = (F.col("warc_type") == "response") & (F.col("payload_bytes") >= least)
    ranked = records.withColumn("__rank", F.struct(order.alias("by"), "record_id"))
    kept = ranked.where(big).groupBy("digest").agg(
        F.count("*").alias("__times"), F.max("__rank").alias("__top"),
        F.max_by(F.struct("record_id", "url", "warc_date"), "__rank").alias("__kept"),
    ).where("__times > 1").drop("__times").checkpoint()
    joined = ranked.join(broadcast_if_small(kept), "digest", "left")
    other = big & (F.col("__top") != F.col("__rank"))
    return joined.select(
        *records.columns,
        F.when(other, F.col("__kept.record_id")).alias("refers_to"),
        F.when(other, F.col("__kept.url")).alias("refers_to_url"),
        F.when(other, F.col("__kept.warc_date")).alias("refers_to_date"),
    )


def warc_record(row: dict) -> bytes:
    """One WARC record, up to but not including the two line ends that follow it."""
    headers, payload = split_http(row["url"], row["block"])
    revisit = row["refers_to"] is not None
    block = headers if revisit else row["block"]
    digest = lambda data: "sha1:" + base64.b32encode(data).decode()
    http = "application/http; msgtype=response"
    fields = {
        "WARC-Type": "revisit" if revisit else row["warc_type"],
        "WARC-Record-ID": f"<urn:uuid:{row['record_id']}>",
        "WARC-Date": row["warc_date"],
        "WARC-Target-URI": re.sub(r"\s", "%20", row["url"]),
        "WARC-IP-Address": row["ip"] or None,
        "WARC-Payload-Digest": digest(bytes.fromhex(row["digest"])),
        "WARC-Block-Digest": digest(hashlib.sha1(block).digest()),
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "WARC-Refers-To": f"<urn:uuid:{row['refers_to']}>" if revisit else None,
        "WARC-Refers-To-Target-URI": re.sub(r"\s", "%20", row["refers_to_url"]) if revisit else None,
        "WARC-Refers-To-Date": row["refers_to_date"] if revisit else None,
        "Content-Type": http if row["warc_type"] == "response" else row["content_type"] or "application/octet-stream",
        "Content-Length": len(block),
    }
    lines = [b"WARC/1.1", *(f"{name}: {value}".encode() for name, value in fields.items() if value is not None)]
    return _LINE_END.join(lines) + _LINE_END * 2 + block


def write_warc(records: DataFrame, path: str) -> None:
    """Write marked records as gzipped WARC files into the new folder ``path``.

    Files are cut by the records' average size, so that one task can read each of them.
    """
    average = records.agg(F.avg(F.octet_length("block"))).first()[0] or 0.0
    records_per_file = max(1, min(RECORDS_PER_FILE, int(FILE_BYTES / (average + 500))))

    @F.arrow_udf("binary")
    def written(*columns: pa.Array) -> pa.Array:
        rows = zip(*(c.to_pylist() for c in columns))
        return pa.array([warc_record(dict(zip(names, row))) for row in rows], pa.binary())

    names = records.columns
    # The text writer writes the bytes of a string as they are.
    texts = records.select(written(*names).cast("string").alias("value"))
    options = {"lineSep": "\r\n\r\n", "maxRecordsPerFile": records_per_file, "zlib.compress.level": "BEST_SPEED"}
    texts.write.options(**options).text(path, compression="gzip")


def parse_warc(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record of a WARC file, by declared lengths.

    Raises ValueError where a record doesn't begin or end as it should, or its block doesn't have its digest.
    """
    stream = opened(content)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record before byte {stream.tell()}")
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            fields[name.strip().lower()] = value.strip()
        block = stream.read(int(fields["content-length"]))
        if stream.read(4) != _LINE_END * 2:
            raise ValueError(f"the WARC record before byte {stream.tell()} doesn't end where it says")
        if sha1_of(fields, "warc-block-digest") not in (None, hashlib.sha1(block).hexdigest()):
            raise ValueError(f"the block of {fields.get('warc-record-id')} is damaged")
        yield fields, block


def sha1_of(fields: dict[str, str], name: str) -> str | None:
    """The SHA-1 that a header field holds, in hex; null if there is none."""
    kind, _, value = fields.get(name, "").partition(":")
    return base64.b32decode(value).hex() if kind.lower() == "sha1" else None


def payload_read(fields: dict[str, str], block: bytes) -> tuple[str | None, int | None]:
    """SHA-1 and length of a record's payload, from the bytes read.

    A revisit holds no payload; its digest is the one that it declares, and its length is null.
    """
    declared = sha1_of(fields, "warc-payload-digest")
    if fields.get("warc-type") == "revisit":
        return declared, None
    payload = split_http(fields.get("warc-target-uri", ""), block)[1]
    found = hashlib.sha1(payload).hexdigest()
    if declared not in (None, found):
        raise ValueError(f"the payload of {fields.get('warc-record-id')} is damaged")
    return found, len(payload)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of all WARC files under ``path``, gzipped or not.

    Columns: ``fields`` (header fields by lower-case name), ``payload_digest`` (SHA-1 in
    hex) and ``payload_bytes`` as :func:`payload_read` finds them, and ``block``.
    """

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                held, size = [], 0
                for fields, block in parse_warc(content.as_py()):
                    held.append((list(fields.items()), *payload_read(fields, block), block))
                    size += len(block)
                    if size > 8_000_000:
                        yield _read_records(held)
                        held, size = [], 0
                yield _read_records(held)

    return _whole_files(spark, path).mapInArrow(parse, "fields map<string,string>, payload_digest string, payload_bytes long, block binary")


def _read_records(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"fields": pa.map_(pa.string(), pa.string()), "payload_digest": pa.string(), "payload_bytes": pa.int64(), "block": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds.values())], list(kinds))
