"""Convert legacy ARC web archives to WARC, and read WARC archives.

An ARC file opens with a version block that says which fields its record headers have. Each record is a
header line, whose last field is the length of what follows, that many bytes, and a newline.
The converter reads records by these lengths and makes up what WARC needs beyond them:
record ids from the archive's name and the record's offset, ISO timestamps, record types and
payload digests. Archives are read whole by one task each, so write them in pieces of a size
that fits a task's memory, as the writer here does with one file per partition.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.operators.broadcast import broadcast_if_small

# Header fields of ARC version 1 and 2, in order.
ARC_FIELDS = {
    1: ("url", "ip", "date", "mime", "length"),
    2: ("url", "ip", "date", "mime", "status", "checksum", "location", "offset", "file", "length"),
}
RECORD = ("record_id string, record_type string, refers_to string, uri string, date string, mime string, "
          "payload_digest string, truncated boolean, http_header binary, payload binary")
_TYPES = [pa.string()] * 7 + [pa.bool_(), pa.binary(), pa.binary()]


def opened(content: bytes) -> io.BufferedIOBase:
    """An archive's bytes as a stream, unpacked as it is read if they are gzipped."""
    raw = io.BytesIO(content)
    return gzip.GzipFile(fileobj=raw) if content[:2] == b"\x1f\x8b" else raw


def sha1_base32(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """A captured response's header, with its blank line, and its body; no header unless it is HTTP."""
    end = block.find(b"\r\n\r\n") + 4 if block.startswith(b"HTTP/") else 0
    return (block[:end], block[end:]) if end > 3 else (b"", block)


def timestamp(date: str) -> str:
    """An ARC date (up to 14 digits) in ISO form; missing parts are the earliest."""
    digits = "".join(c for c in date if c.isdigit())[:14]
    digits += "00010101000000"[len(digits):]
    return f"{digits[:4]}-{digits[4:6]}-{digits[6:8]}T{digits[8:10]}:{digits[10:12]}:{digits[12:]}Z"


def parse_arc(name: str, content: bytes) -> Iterator[tuple]:
    """Records of one ARC file as ``RECORD`` rows. Its version block is a ``warcinfo`` record, whose uri is the archive's own name.

    Lines that are no header for the file's version are skipped until one is. URLs may hold spaces. A
    record that the file ends in the middle of is kept and marked ``truncated``.
    """
    stream, fields, offset = opened(content), ARC_FIELDS[1], 0
    record_id = lambda start: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{start}')}>"
    while line := stream.readline():
        start, offset = offset, offset + len(line)
        parts = line.rstrip(b"\r\n").decode("utf-8", "replace").rsplit(" ", len(fields) - 1)
        if line.startswith(b"filedesc:"):
            length = int(parts[-1]) if parts[-1].isdigit() else 0
            block = stream.read(length)
            version = block.split(b" ", 1)[0]
            fields = ARC_FIELDS[int(version) if version in (b"1", b"2") else 1]
            offset += len(block)
            about = line.rstrip(b"\r\n").decode("utf-8", "replace")
            parts = about.rsplit(" ", len(fields) - 1)
            if len(parts) != len(fields):  # a version 2 archive may open with a header of version 1
                parts = about.rsplit(" ", len(ARC_FIELDS[1]) - 1)
            header = dict(zip(ARC_FIELDS[1], parts))
            yield (record_id(start), "warcinfo", None, header["url"].removeprefix("filedesc:").removeprefix("//"),
                   timestamp(header.get("date", "")), header.get("mime"), sha1_base32(block), len(block) < length, b"", block)
            continue
        if len(parts) != len(fields) or not parts[-1].isdigit():
            continue
        header = dict(zip(fields, parts))
        block = stream.read(int(header["length"]))
        offset += len(block)
        http, payload = split_http(block)
        yield (record_id(start), "response" if http else "resource", None,
               header["url"], timestamp(header["date"]), header["mime"], sha1_base32(payload),
               len(block) < int(header["length"]), http, payload)


def parse_warc(name: str, content: bytes) -> Iterator[tuple]:
    """Records of one WARC file as ``RECORD`` rows."""
    stream = opened(content)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        header: dict[str, str] = {}
        while (line := stream.readline()).strip():
            key, _, value = line.decode("utf-8", "replace").partition(":")
            header[key.strip().lower()] = value.strip()
        length = int(header.get("content-length", 0))
        block = stream.read(length)
        http, payload = split_http(block)
        yield (header.get("warc-record-id"), header.get("warc-type"), header.get("warc-refers-to"),
               header.get("warc-target-uri", header.get("warc-filename")),
               header.get("warc-date"), header.get("warc-identified-payload-type"), header.get("warc-payload-digest"),
               "warc-truncated" in header or len(block) < length, http, payload)


def _records(parse: Callable, batch_bytes: int = 16 << 20) -> Callable:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        pack = lambda: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _TYPES)],
                                                  names=[f.split()[0] for f in RECORD.split(", ")])
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                for row in parse(name.as_py().rsplit("/", 1)[-1], content.as_py()):
                    rows.append(row)
                    held += len(row[-1])
                    if held > batch_bytes:
                        yield pack()
                        rows, held = [], 0
        if rows:
            yield pack()
    return read


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Records of the ARC archives in a folder, with the ids, dates, types and digests of WARC."""
    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(_records(parse_arc), RECORD)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of the WARC archives in a folder. A revisit has no payload of its own."""
    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(_records(parse_warc), RECORD)


def with_revisits(records: DataFrame, latest: Column, min_bytes: int = 1_000) -> DataFrame:
    """Turn records into revisits of the last one, by ``latest``, that has an equal payload.

    Payloads below ``min_bytes`` and ``warcinfo`` records stay as they are. Equal ``latest`` values go to the larger record id.
    ``records`` is read twice; only digests are shuffled, and only those that repeat are joined back.
    """
    compared = (F.octet_length("payload") >= min_bytes) & (F.col("record_type") != "warcinfo")
    repeated = (records.where(compared)
                .groupBy("payload_digest").agg(F.max(F.struct(latest.alias("latest"), "record_id")).alias("last"), F.count(F.lit(1)).alias("n"))
                .where("n > 1").select("payload_digest", F.col("last.record_id").alias("original")))
    revisit = F.col("original").isNotNull() & (F.col("original") != F.col("record_id")) & compared
    return (records.join(broadcast_if_small(repeated), "payload_digest", "left")
            .withColumns({"refers_to": F.when(revisit, F.col("original")), "payload": F.when(~revisit, F.col("payload")),
                          "record_type": F.when(revisit, "revisit").otherwise(F.col("record_type"))}).drop("original"))


def write_warc(records: DataFrame, path: str) -> None:
    """Write records as gzipped WARC 1.1 archives, one per partition, in a new folder.

    The text writer's line separator is the two line breaks that end every WARC record.
    """
    line = lambda name, value: F.when(F.col(value).isNotNull(), F.concat(F.lit(f"{name}: "), F.col(value).cast("string"), F.lit("\r\n")))
    block = F.concat("http_header", F.coalesce("payload", F.lit(b"")))
    header = F.concat_ws(
        "", F.lit("WARC/1.1\r\n"), line("WARC-Type", "record_type"), line("WARC-Record-ID", "record_id"),
        line("WARC-Date", "date"),
        F.when(F.col("record_type") == "warcinfo", line("WARC-Filename", "uri")).otherwise(line("WARC-Target-URI", "uri")), line("WARC-Identified-Payload-Type", "mime"),
        line("WARC-Payload-Digest", "payload_digest"), line("WARC-Refers-To", "refers_to"),
        F.when(F.col("record_type") == "revisit", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"),
        F.when(F.col("truncated"), "WARC-Truncated: length\r\n"),
        F.when(F.col("http_header") != F.lit(b""), "Content-Type: application/http;msgtype=response\r\n"),
        F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit("\r\n\r\n"))
    (records.select(F.concat(header.cast("binary"), block).cast("string").alias("value"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path))


def digest_hex(digest: Column | str) -> Column:
    """A ``sha1:BASE32`` digest as 40 lower-case hex digits."""
    @F.arrow_udf("string")
    def convert(digests: pa.Array) -> pa.Array:
        return pa.array([None if d is None else base64.b32decode(d.removeprefix("sha1:")).hex() for d in digests.to_pylist()], pa.string())
    return convert(digest)
