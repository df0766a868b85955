"""ARC records parsed by hand-written archives, and a conversion round trip."""

from __future__ import annotations

import gzip
import hashlib
import os

from pyspark.sql import functions as F

from ridepulse.llm import archives


def arc(version: int, records: list[tuple[str, bytes]]) -> bytes:
    """An archive made for the tests."""
    fields = " 200 - - 0 f.arc" if version == 2 else ""
    about = f"{version} 0 Tests\nfields\n\n".encode()
    out = f"filedesc://f.arc 0.0.0.0 2001 text/plain{fields} {len(about)}\n".encode() + about
    for url, block in records:
        out += f"{url} 192.0.2.1 20010203040506 text/html{fields} {len(block)}\n".encode() + block + b"\n"
    return out


def http(body: bytes) -> bytes:
    return b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(body) + body


LONG = "é<p>\r\n\r\nWARC/1.1\r\n".encode() * 100


def test_records_follow_declared_lengths():
    records = [("http://a/x y", http(LONG)), ("dns:a", b"1.2.3.4"), ("http://b/", http(b"")), ("http://c/", b"")]
    for version in (1, 2):
        for content in (arc(version, records), gzip.compress(arc(version, records))):
            info, *rows = archives.parse_arc("f.arc", content)
            assert info[1:6] == ("warcinfo", None, "f.arc", "2001-01-01T00:00:00Z", "text/plain")
            assert info[9] == f"{version} 0 Tests\nfields\n\n".encode() and info[0] not in {r[0] for r in rows}
            assert [(r[3], r[8] + r[9]) for r in rows] == records
            assert [r[1] for r in rows] == ["response", "resource", "response", "resource"]
            assert {r[4] for r in rows} == {"2001-02-03T04:05:06Z"} and len({r[0] for r in rows}) == 4
    cut = list(archives.parse_arc("f.arc", arc(1, records[:1])[:-50]))
    assert [(r[1], r[7]) for r in cut] == [("warcinfo", False), ("response", True)]
    junk = arc(1, records[:1]) + b"not a header\n" + arc(1, records[1:2])
    assert [r[3] for r in archives.parse_arc("f.arc", junk)] == ["f.arc", "http://a/x y", "f.arc", "dns:a"]
    assert list(archives.parse_arc("f.arc", b"")) == []


def test_missing_parts_of_dates():
    assert archives.timestamp("2001") == "2001-01-01T00:00:00Z" and archives.timestamp("") == "0001-01-01T00:00:00Z"


def test_conversion_round_trip(spark, tmp_path):
    os.makedirs(tmp_path / "arc")
    bodies = [LONG, b"small", LONG, b"small", b"other" * 400, LONG]
    for i in range(2):
        (tmp_path / "arc" / f"{i}.arc").write_bytes(arc(i + 1, [(f"http://h/{k}", http(b)) for k, b in enumerate(bodies) if k % 2 == i]))
    records = archives.with_revisits(archives.read_arc(spark, str(tmp_path / "arc")), latest=F.col("uri"))
    archives.write_warc(records, str(tmp_path / "warc"))
    found = archives.read_warc(spark, str(tmp_path / "warc")).select("*", archives.digest_hex("payload_digest").alias("hex")).collect()
    about = sorted((r.uri, bytes(r.payload)) for r in found if r.record_type == "warcinfo")
    assert about == [("f.arc", f"{version} 0 Tests\nfields\n\n".encode()) for version in (1, 2)]
    rows = {r.uri: r for r in found if r.record_type != "warcinfo"}
    assert len(rows) == len(bodies)
    for k, body in enumerate(bodies):
        row = rows[f"http://h/{k}"]
        assert row.hex == hashlib.sha1(body).hexdigest() and not row.truncated
        revisit = k in (0, 2)
        assert (row.record_type, row.refers_to) == (("revisit", rows["http://h/5"].record_id) if revisit else ("response", None))
        assert bytes(row.payload) == (b"" if revisit else body)
