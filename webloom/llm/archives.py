"""Conversion of legacy ARC web archives to WARC.

An ARC file opens with a version block that says how its header lines read;
each record is one such line and as many bytes as it declares. A WARC record
also needs an identifier, an ISO date, a type and digests, which are derived
here from the ARC record alone, so a repeated conversion gives the same files.
"""

from __future__ import annotations

import gzip
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Fields of a header line after the URL, by ARC version.
ARC_FIELDS = {
    1: ("ip", "date", "content_type", "length"),
    2: ("ip", "date", "content_type", "status", "checksum", "location", "offset", "filename", "length"),
}
CAPTURES = ("archive string, position long, version int, url string, ip string, date string, content_type string, "
            "head binary, payload binary, problem string")
RECORDS = ("record_type string, record_id string, refers_to string, url string, date string, content_type string, "
           "payload_digest string, head binary, payload binary")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CRLF = "\r\n"
# Payload bytes that a reader sends on at a time.
BATCH_BYTES = 8_000_000


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """The HTTP head (with its blank line) and the payload; no head if it isn't HTTP."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    head, blank, payload = block.partition(b"\r\n\r\n")
    return head + blank, payload


def parse_arc(data: bytes) -> Iterator[dict]:
    """The captures of one ARC file, in order.

    The version block itself gives none. Text that is no header line, and a
    record that ends before its declared length, give a capture with a
    ``problem``; reading goes on at the next header line.
    """
    version, at = 1, 0
    while at < len(data):
        end = data.find(b"\n", at)
        end = len(data) if end < 0 else end
        line = data[at:end].rstrip(b"\r")
        if not line:
            at = end + 1
            continue
        names = ARC_FIELDS[version]
        fields = line.decode("utf-8", "replace").rsplit(" ", len(names))
        if line.startswith(b"filedesc://"):
            # Its own line always has the fields of version 1.
            fields, names = line.decode("utf-8", "replace").rsplit(" ", len(ARC_FIELDS[1])), ARC_FIELDS[1]
        known = dict(zip(("url", *names), fields, strict=False))
        if len(fields) != len(names) + 1 or not known["length"].isdecimal() or not known["date"].isdecimal():
            yield {"position": at, "version": version, "payload": line, "problem": "not a header line"}
            at = end + 1
            continue
        block = data[end + 1:end + 1 + int(known["length"])]
        if line.startswith(b"filedesc://"):
            declared = re.match(rb"(\d+) ", block)
            version = int(declared[1]) if declared and int(declared[1]) in ARC_FIELDS else 1
        else:
            head, payload = _split_http(block)
            yield {"position": at, "version": version, "url": known["url"], "ip": known["ip"], "date": known["date"],
                   "content_type": known["content_type"], "head": head, "payload": payload,
                   "problem": "cut short" if len(block) < int(known["length"]) else None}
        at = end + 1 + int(known["length"])


def parse_warc(data: bytes) -> Iterator[dict]:
    """The records of one WARC file, in order; ends at the first broken one with an error."""
    at = 0
    while at < len(data):
        end = data.find(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8", "replace").split(CRLF)
        fields = dict(line.split(": ", 1) for line in lines[1:] if ": " in line)
        if end < 0 or not lines[0].startswith("WARC/") or "Content-Length" not in fields:
            raise ValueError(f"no WARC record at byte {at}")
        stop = end + 4 + int(fields["Content-Length"])
        head, payload = _split_http(data[end + 4:stop])
        yield {"record_type": fields.get("WARC-Type"), "record_id": fields.get("WARC-Record-ID"),
               "refers_to": fields.get("WARC-Refers-To"), "url": fields.get("WARC-Target-URI"),
               "date": fields.get("WARC-Date"), "content_type": fields.get("Content-Type"),
               "payload_digest": fields.get("WARC-Payload-Digest"), "head": head, "payload": payload}
        at = stop + 4


def _read_archives(spark: SparkSession, path: str, parse: Callable[[bytes], Iterator[dict]], schema: str) -> DataFrame:
    """One row per record of the archives in the folder ``path``; a task holds one archive at a time."""
    kinds = {name: {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}.get(kind, pa.string())
             for name, kind in (field.split() for field in schema.split(", "))}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch.column(0), batch.column(1), strict=True):
                data, name = content.as_py(), archive.as_py()
                rows, held = [], 0
                for row in parse(gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data):
                    rows.append({"archive": name, **row})
                    held += len(row["payload"])
                    if held >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, pa.schema(kinds.items()))
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, pa.schema(kinds.items()))

    files = spark.read.format("binaryFile").load(path)
    return files.where(F.col("length") > 0).select("path", "content").mapInArrow(read, schema)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """The captures of all ARC files in ``path``, plain or gzipped; see ``CAPTURES`` for the columns."""
    return _read_archives(spark, path, parse_arc, CAPTURES)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC files in ``path``, plain or gzipped; see ``RECORDS`` for the columns."""
    return _read_archives(spark, path, parse_warc, RECORDS)


def _record_id(archive: Column, position: Column) -> Column:
    """A name-based UUID (version 5 layout) of a record's place."""
    digest = F.sha1(F.concat_ws("#", archive, position))
    parts = [F.substring(digest, 1, 8), F.substring(digest, 9, 4), F.concat(F.lit("5"), F.substring(digest, 14, 3)),
             F.concat(F.lit("8"), F.substring(digest, 18, 3)), F.substring(digest, 21, 12)]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _iso_date(date: Column) -> Column:
    """``yyyyMMdd[HHmm[ss]]`` as an ISO date-time in UTC."""
    return F.regexp_replace(F.rpad(date, 14, "0"), r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")


def arc_to_warc(captures: DataFrame, min_revisit_bytes: int = 1000, order: Column | None = None) -> DataFrame:
    """WARC records equivalent to ARC ``captures`` (as ``read_arc`` gives them).

    HTTP captures become ``response`` records and others ``resource`` records.
    Of HTTP captures with equal payloads of at least ``min_revisit_bytes``, the
    latest stays whole; the others become ``revisit`` records that refer to it.
    ``order`` tells which is the latest, where dates of a second are too coarse.
    Captures with a ``problem`` are left out; an empty table gives none.
    """
    sound = captures.where(F.col("problem").isNull()).select(
        _record_id(F.col("archive"), F.col("position")).alias("record_id"), "url", "ip", "date", "content_type",
        "head", "payload", F.sha1("payload").alias("digest"), (F.col("date") if order is None else order).alias("order"))
    shared = (F.octet_length("payload") >= min_revisit_bytes) & (F.octet_length("head") > 0)
    whole = (sound.where(shared).groupBy(F.col("digest").alias("same"))
             .agg(F.max(F.struct("order", "record_id")).alias("latest"), F.count(F.lit(1)).alias("captures"))
             .where(F.col("captures") > 1).select("same", F.col("latest.record_id").alias("whole_id")))
    # Captures that can't be revisits get a key of their own, which keeps short payloads apart.
    keyed = sound.withColumn("same", F.when(shared, F.col("digest")).otherwise(F.col("record_id")))
    refers_to = F.when(F.col("whole_id") != F.col("record_id"), F.col("whole_id"))
    kind = (F.when(F.octet_length("head") == 0, "resource").when(F.col("refers_to").isNotNull(), "revisit")
            .otherwise("response"))
    return (keyed.join(whole, "same", "left").withColumn("refers_to", refers_to)
            .select(kind.alias("record_type"), "record_id", "refers_to", "url", "ip", _iso_date(F.col("date")).alias("date"),
                    F.when(F.octet_length("head") == 0, F.col("content_type"))
                    .otherwise("application/http; msgtype=response").alias("content_type"),
                    F.col("digest").alias("payload_digest"), "head",
                    F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(F.lit(b"")).alias("payload")))


def write_warc(records: DataFrame, path: str, compression: str = "none", max_records: int = 20_000) -> None:
    """Write ``records`` (as ``arc_to_warc`` gives them) as WARC 1.1 files into the new folder ``path``.

    Digests are written in hexadecimal. ``compression="gzip"`` packs each file
    as a whole. A file holds at most ``max_records`` records.
    """
    def field(name: str, value: Column) -> Column:
        return F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value, F.lit(CRLF))).otherwise("")

    block = F.concat("head", "payload")
    record = F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        field("WARC-Type", F.col("record_type")), field("WARC-Record-ID", F.col("record_id")),
        field("WARC-Date", F.col("date")), field("WARC-Target-URI", F.col("url")), field("WARC-IP-Address", F.col("ip")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        field("WARC-Refers-To", F.col("refers_to")),
        field("WARC-Profile", F.when(F.col("record_type") == "revisit", REVISIT_PROFILE)),
        field("Content-Type", F.col("content_type")), field("Content-Length", F.octet_length(block).cast("string")),
        F.lit(CRLF), block.cast("string"))
    # Spark's text writer puts the bytes as they are and ends each record with two line ends, as WARC asks.
    (records.select(record.alias("value")).write.option("lineSep", CRLF * 2).option("compression", compression)
     .option("maxRecordsPerFile", max_records).text(path))
