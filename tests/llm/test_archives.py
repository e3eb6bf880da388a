"""Conversion of legacy archives on small files of both versions."""

from __future__ import annotations

import gzip
import hashlib
from base64 import b32encode

from pyspark.sql import functions as F

from cinerank.llm import archives


def arc(version, captures, named=True):
    """An ARC file made up for the test from (url, date, block) captures."""
    fields = archives.ARC_FIELDS[b"%d" % version]
    about = b"%d 0 tests\n%s" % (version, fields + b"\n" if named else b"")
    middle = b"200 - - 0 a.arc " if version == 2 else b""
    lines = [b"filedesc://a.arc 0.0.0.0 20010203040506 text/plain %s%d\n%s" % (middle, len(about), about)]
    lines += [b"%s 1.2.3.4 %s text/html %s%d\n%s" % (url, date, middle, len(block), block) for url, date, block in captures]
    return b"\n".join(lines) + b"\n"


def http(payload):
    return b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n" + payload


def digest(payload):
    return b32encode(hashlib.sha1(payload).digest()).decode()


def convert(spark, folder, **options):
    return {r.uri: r for r in archives.read_warc(spark, archives.convert_archives(spark, str(folder), **options)).collect()}


def test_both_versions_keep_payloads_dates_and_digests(spark, tmp_path):
    odd = b"\xff\xfe\x00 raw\r\n\r\nWARC/1.0\r\nURL 1 2 3\n"  # bytes that are no text and look like headers
    first = [(b"http://a/with space", b"20010203040506", http(odd)), (b"http://b", b"2001", http(b"")), (b"dns:c", b"junk", b"1.2.3.4")]
    second = [(b"http://d", b"20020203040506", http("ża".encode() * 50_000)), (b"http://e", b"20020203040506", b"HTTP/1.0 200 OK")]
    (tmp_path / "one.arc").write_bytes(arc(1, first))
    (tmp_path / "two.arc.gz").write_bytes(b"".join(gzip.compress(x) for x in (arc(2, second, named=False), b"")))
    (tmp_path / "none.arc").write_bytes(b"")
    got = convert(spark, tmp_path)
    assert {r.type for u, r in got.items() if u is None} == {"warcinfo"}
    assert bytes(got["http://a/with space"].payload) == odd and got["http://a/with space"].digest == digest(odd)
    assert got["http://a/with space"].date == "2001-02-03T04:05:06Z" and got["http://b"].date == "2001-01-01T00:00:00Z"
    assert got["http://b"].type == "response" and got["http://b"].payload_bytes == 0
    assert (got["dns:c"].type, bytes(got["dns:c"].payload), got["dns:c"].date) == ("resource", b"1.2.3.4", archives.NO_DATE)
    assert got["http://d"].payload_bytes == 150_000 and bytes(got["http://d"].head) == http(b"")
    assert bytes(got["http://e"].payload) == b"HTTP/1.0 200 OK"


def test_equal_payloads_become_revisits(spark, tmp_path):
    for i in range(3):
        captures = [(b"http://%d/%d" % (i, k), b"200%d" % i, http(p)) for k, p in enumerate((b"same", b"own %d" % i, b"x"))]
        (tmp_path / f"{i}.arc").write_bytes(arc(1 + i % 2, captures))
    got = convert(spark, tmp_path, min_bytes=2)
    kept = got["http://2/0"]
    assert kept.type == "response" and bytes(kept.payload) == b"same"
    for i in (0, 1):
        again = got[f"http://{i}/0"]
        assert (again.type, again.refers_to, again.payload, again.payload_bytes) == ("revisit", kept.record_id, None, 4)
        assert again.digest == digest(b"same") and bytes(again.head) == http(b"")
    assert all(got[f"http://{i}/{k}"].type == "response" for i in range(3) for k in (1, 2))
    by_address = convert(spark, tmp_path, prefer=-F.substring("uri", 8, 1).cast("int"))
    assert by_address["http://0/0"].type == by_address["http://0/2"].type == "response" and by_address["http://2/0"].type == "revisit"


def test_damaged_files_keep_what_is_whole(spark, tmp_path):
    whole = arc(1, [(b"http://a", b"2001", http(b"a")), (b"http://b", b"2001", http(b"b" * 99))])
    (tmp_path / "cut.arc").write_bytes(whole.replace(b"\nhttp://a", b"\nno header\nhttp: 1\n\nhttp://a")[:-50])
    records = {r.uri: r for r in archives.read_arc(spark, str(tmp_path)).collect()}
    assert not records["http://a"].truncated and records["http://b"].truncated and records["http://b"].payload_bytes == 50
    assert convert(spark, tmp_path)["http://b"].payload_bytes == 50
    assert convert(spark, tmp_path / "cut.arc")["http://a"].digest == digest(b"a")


def test_no_archives(spark, tmp_path):
    assert convert(spark, tmp_path) == {}
