"""Converting legacy ARC web archives to WARC.

An ARC file opens with a version block that names the fields of its header
lines; each record follows as one such line and as many bytes as the line
declares.  WARC wants more of every record: an identifier, a type, an ISO date
and a digest.  These are worked out from what the ARC file holds.  Of captures
with equal payloads one keeps its payload, and the others become revisits of it.

Archives are read file by file, as a stream, so a task holds one compressed file
and a few records.
"""

from __future__ import annotations

import gzip
import re
from base64 import b32encode
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime
from hashlib import sha1
from io import BytesIO
from typing import BinaryIO
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.stored import stored
from cinerank.settings import new_run_dir

# Header fields of the two ARC versions, for files that do not name them.
ARC_FIELDS = {
    b"1": b"URL IP-address Archive-date Content-type Archive-length",
    b"2": b"URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length",
}
# The protocol's blank line between head and payload.
HEAD_END = re.compile(rb"\r?\n\r?\n")
# What ends a WARC record.
RECORD_END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Records of one output file, and bytes of records that a task hands over at once.
FILE_RECORDS = 20_000
BATCH_BYTES = 8 << 20
# A date that an ARC line does not give in a readable form.
NO_DATE = "1970-01-01T00:00:00Z"

ARC_SCHEMA = (
    "record_id string, type string, uri string, ip string, date string, content_type string, truncated boolean, "
    "head binary, payload binary, payload_bytes long, digest string"
)
WARC_SCHEMA = (
    "record_id string, type string, uri string, date string, refers_to string, head binary, payload binary, "
    "payload_bytes long, digest string"
)


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC headers write it."""
    return b32encode(sha1(payload).digest()).decode()


def warc_date(date: str) -> str:
    """``YYYYMMDDhhmmss`` as an ISO date; shorter dates start at their first second."""
    try:
        return datetime.strptime(date + "19700101000000"[len(date) :], "%Y%m%d%H%M%S").strftime("%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return NO_DATE


def arc_records(stream: BinaryIO, name: str) -> Iterator[dict]:
    """The records of one ARC file; ``name`` makes their identifiers unique.

    Lines between records that are no header are skipped.  A record that ends
    before its declared length is marked as truncated.
    """
    fields = ARC_FIELDS[b"1"].split()
    number = 0
    while line := stream.readline():
        line = line.rstrip(b"\r\n")
        opening = line.startswith(b"filedesc:")
        # An address may hold spaces, so the fields of a capture are counted from the end.
        values = line.split(b" ") if opening else line.rsplit(b" ", len(fields) - 1)
        if not values[-1].isdigit() or not opening and (len(values) < len(fields) or b":" not in values[0]):
            continue
        size = int(values[-1])
        block = stream.read(size)
        own = dict(zip(fields, values))
        if opening:
            version, _, named = block.partition(b"\n")
            fields = named.partition(b"\n")[0].split() or ARC_FIELDS.get(version[:1], ARC_FIELDS[b"1"]).split()
        kind, end = "warcinfo" if opening else "resource", None
        if block.startswith(b"HTTP/") and not opening:
            kind, end = "response", HEAD_END.search(block)
        head, payload = (block[: end.end()], block[end.end() :]) if end else (b"", block)
        text = {key.lower(): value.decode("utf-8", "replace") for key, value in own.items()}
        yield {
            "record_id": f"<urn:uuid:{uuid5(NAMESPACE_URL, f'{name}#{number}')}>", "type": kind, "uri": text.get(b"url"),
            "ip": text.get(b"ip-address"), "date": warc_date(text.get(b"archive-date", "")),
            "content_type": text.get(b"content-type"), "truncated": len(block) < size,
            "head": head, "payload": payload, "payload_bytes": len(payload), "digest": payload_digest(payload),
        }
        number += 1


def warc_records(stream: BinaryIO, name: str) -> Iterator[dict]:
    """The records of one WARC file.

    A revisit has no payload of its own; its digest and size are those of the payload it stands for.
    """
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            key, _, value = line.partition(b":")
            fields[key.strip().lower()] = value.strip().decode("utf-8", "replace")
        block = stream.read(int(fields[b"content-length"]))
        kind, end = fields[b"warc-type"], None
        if kind in ("response", "revisit"):
            end = HEAD_END.search(block)
        head, payload = (block[: end.end()], block[end.end() :]) if end else (b"", block)
        revisit = kind == "revisit"
        yield {
            "record_id": fields[b"warc-record-id"], "type": kind, "uri": fields.get(b"warc-target-uri"),
            "date": fields.get(b"warc-date"), "refers_to": fields.get(b"warc-refers-to"), "head": head,
            "payload": None if revisit else payload,
            "payload_bytes": int(fields[b"warc-payload-length"]) if revisit else len(payload),
            "digest": fields[b"warc-payload-digest"].removeprefix("sha1:") if revisit else payload_digest(payload),
        }


def _read(spark: SparkSession, path: str, parse: Callable, schema: str, payloads: bool) -> DataFrame:
    names = [field.split()[0] for field in schema.split(", ")]
    types = {"string": pa.string(), "binary": pa.binary(), "boolean": pa.bool_(), "long": pa.int64()}
    arrow = pa.schema([(name, types[field.split()[1]]) for name, field in zip(names, schema.split(", "))])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                raw = BytesIO(content.as_py())
                packed = raw.getvalue().startswith(b"\x1f\x8b")
                for record in parse(gzip.GzipFile(fileobj=raw) if packed else raw, name.as_py()):
                    if not payloads:
                        record["payload"] = None
                    held.append(record)
                    size += len(record["head"]) + len(record["payload"] or b"") + 500
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(held, schema=arrow)
                        held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pylist(held, schema=arrow)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("path", "content").mapInArrow(run, schema)


def read_arc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """All records of the ARC files (plain or gzipped) below ``path``.

    Web responses are split into protocol ``head`` and ``payload``; other captures are resources, and
    a file's own description becomes a ``warcinfo`` record.  An empty file has no records.
    ``payloads=False`` leaves the payloads out but still gives their size and digest.
    """
    return _read(spark, path, arc_records, ARC_SCHEMA, payloads)


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """All records of the WARC files (plain or gzipped) below ``path``; ``refers_to`` is a revisit's original."""
    return _read(spark, path, warc_records, WARC_SCHEMA, payloads)


def _field(name: str, value) -> Column:
    """A header line, or nothing for a null value."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def convert_archives(spark: SparkSession, path: str, prefer: Column | None = None, min_bytes: int = 0) -> str:
    """Write the ARC files below ``path`` as gzipped WARC files and return their folder.

    Of responses with equal payloads of at least ``min_bytes`` the one with the largest ``prefer`` (a column over
    ``read_arc``'s, by default the date) keeps its payload; the others are written as revisits
    of it.  Equal values of ``prefer`` are told apart by the record's identifier, and nulls come last.
    Only duplicated digests are joined to the payloads.
    """
    order = F.struct((F.col("date") if prefer is None else prefer).alias("by"), F.col("record_id").alias("id"))
    captures = read_arc(spark, path, payloads=False).where((F.col("type") == "response") & (F.col("payload_bytes") >= min_bytes))
    originals = captures.groupBy("digest", "payload_bytes").agg(F.max(order)["id"].alias("original"), F.count("*").alias("n"))
    originals = stored(originals.where("n > 1").select("digest", "payload_bytes", "original"), "archive_originals")
    records = read_arc(spark, path).join(originals, ["digest", "payload_bytes"], "left")
    revisit = (F.col("type") == "response") & (F.col("original") != F.col("record_id"))
    revisit = F.coalesce(revisit, F.lit(False))
    block = F.concat("head", F.when(revisit, F.lit(b"")).otherwise(F.col("payload")))
    http = F.col("type") == "response"
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        _field("WARC-Type", F.when(revisit, "revisit").otherwise(F.col("type"))),
        _field("WARC-Record-ID", F.col("record_id")), _field("WARC-Date", F.col("date")),
        _field("WARC-Target-URI", F.when(F.col("type") != "warcinfo", F.col("uri"))),
        _field("WARC-IP-Address", F.when(F.col("type") != "warcinfo", F.col("ip"))),
        _field("WARC-Truncated", F.when(F.col("truncated"), "unspecified")),
        _field("WARC-Payload-Digest", F.when(http, F.concat(F.lit("sha1:"), F.col("digest")))),
        _field("WARC-Refers-To", F.when(revisit, F.col("original"))),
        _field("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        _field("WARC-Payload-Length", F.when(revisit, F.col("payload_bytes").cast("string"))),
        _field("Content-Type", F.when(http, "application/http;msgtype=response").otherwise(F.col("content_type"))),
        _field("Content-Length", F.length(block).cast("string")), F.lit("\r\n"),
    )
    out = new_run_dir(spark, "warc")
    lines = records.select(F.concat(header.cast("binary"), block).cast("string").alias("value"))
    options = {"lineSep": RECORD_END, "compression": "gzip", "zlib.compress.level": "BEST_SPEED", "maxRecordsPerFile": FILE_RECORDS}
    lines.write.options(**options).text(out)
    return out
