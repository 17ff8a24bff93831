"""Convert legacy ARC web archives to WARC, and read WARC archives.

An ARC file starts with a version block; each document follows a header line
whose fields depend on the version and whose last field is the document's
length. The converter walks the declared lengths and gives every document an
equivalent WARC record: type, target, time, identifier and digests.

Of captures with equal payloads the first stays a response, and the others
become revisits that refer to it and store no payload. The archives are read
twice for this: once for digests, of which only repeated ones are kept, and
once for the contents, which are never shuffled while the repeated digests are
few enough to be sent to every task.

An archive is read as a whole by one task, record by record, so its size
should stay within some hundred MB, as is usual for both formats.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Callable, Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.textbytes import BATCH_BYTES, bounded_batches
from marketlens.operators.relational import join_bounded

#: fields of an ARC header line by version of the archive
ARC_FIELDS = {
    1: ("url", "ip", "date", "content_type", "length"),
    2: ("url", "ip", "date", "content_type", "result_code", "checksum", "location", "offset", "filename", "length"),
}
NO_DATE = "19700101000000"


class Capture(NamedTuple):
    """A document of an ARC archive; ``offset`` counts uncompressed bytes."""

    offset: int
    url: str
    ip: str
    date: str
    content_type: str
    truncated: bool
    block: bytes


def opened(content: bytes) -> BinaryIO:
    """The archive as a stream, whether gzipped (as a whole or by record) or plain."""
    raw = io.BytesIO(content)
    return io.BufferedReader(gzip.GzipFile(fileobj=raw), 1 << 16) if content[:2] == b"\x1f\x8b" else raw


def header_fields(line: bytes, version: int) -> dict[str, str] | None:
    """The named fields of a header line, or None if it is none. Only the url may hold blanks."""
    names = ARC_FIELDS[version]
    values = line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", len(names) - 1)
    fields = dict(zip(names, values))
    usable = len(values) == len(names) and fields["length"].isdecimal() and fields["date"].isdecimal()
    return fields if usable else None


def arc_captures(stream: BinaryIO) -> Iterator[Capture]:
    """All documents of an ARC archive, its version block first.

    Lines between documents that are no header are skipped, so that reading
    goes on after a wrong length. A document that ends early is marked.
    """
    version, offset = 1, 0
    for line in iter(stream.readline, b""):
        start, offset = offset, offset + len(line)
        described = line.startswith(b"filedesc:")
        fields = header_fields(line, 2 if described and line.count(b" ") >= len(ARC_FIELDS[2]) - 1 else 1 if described else version)
        if fields is None:
            continue
        length = int(fields["length"])
        block = stream.read(length)
        offset += len(block)
        if described:
            version = 2 if block.startswith(b"2 ") else 1
        yield Capture(start, fields["url"], fields["ip"], fields["date"], fields["content_type"], len(block) < length, block)


def sha1_text(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def warc_date(digits: str) -> str:
    """``2001-02-03T04:05:06Z`` of up to 14 digits; missing parts take their smallest value."""
    d = digits[:14] + NO_DATE[len(digits) :]
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Head (with the empty line that ends it) and payload of an HTTP message."""
    ends = [(at, at + len(mark)) for mark in (b"\r\n\r\n", b"\n\n") if (at := block.find(mark)) >= 0]
    end = min(ends)[1] if ends else len(block)
    return block[:end], block[end:]


def equivalent(archive: str, capture: Capture) -> dict:
    """The WARC record of a capture, in parts. The identifier depends only on the archive's name and the place in it."""
    name = f"{archive}:{capture.offset}:{capture.url}"
    record = {"record_id": f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}", "target_uri": capture.url, "date": warc_date(capture.date)}
    head, payload, kind, content_type = b"", capture.block, "resource", capture.content_type
    if capture.url.startswith("filedesc:"):
        kind = "warcinfo"
    elif capture.block.startswith(b"HTTP/"):
        head, payload = split_http(capture.block)
        kind, content_type = "response", "application/http; msgtype=response"
    digest = sha1_text(payload)
    fields = [f"WARC-Record-ID: <{record['record_id']}>", f"WARC-Date: {record['date']}", f"Content-Type: {content_type}", f"WARC-Payload-Digest: sha1:{digest}"]
    fields += [f"WARC-Filename: {archive}"] if kind == "warcinfo" else [f"WARC-Target-URI: {capture.url}"]
    fields += [f"WARC-IP-Address: {capture.ip}"] if capture.ip.strip("0.-") else []
    fields += ["WARC-Truncated: unspecified"] if capture.truncated else []
    return record | {"type": kind, "fields": "\r\n".join(fields), "http_head": head, "payload": payload, "payload_digest": digest, "payload_bytes": len(payload)}


CONVERTED = "record_id string, type string, target_uri string, date string, fields string, http_head binary, payload binary, payload_digest string, payload_bytes long"


def _records(files: DataFrame, read: Callable[[str, BinaryIO], Iterator[dict]], schema: str, keep_payload: bool) -> DataFrame:
    """Rows that ``read`` makes of each archive, in batches bounded by bytes."""
    bounded_batches(files.sparkSession)
    columns = [c.split()[0] for c in schema.split(", ")]
    types = {"binary": pa.binary(), "long": pa.int64(), "boolean": pa.bool_(), "string": pa.string()}
    arrow = pa.schema([(c.split()[0], types[c.split()[1]]) for c in schema.split(", ")])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                held, size = [], 0
                for record in read(path.as_py().rpartition("/")[2], opened(content.as_py())):
                    size += len(record["payload"]) + 500
                    held.append([record[c] if keep_payload or c != "payload" else None for c in columns])
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*held), arrow.types)], schema=arrow)
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*held), arrow.types)], schema=arrow)

    return files.select("path", "content").mapInArrow(rows, schema)


def archive_files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.format("binaryFile").load(folder)


def arc_records(spark: SparkSession, folder: str, keep_payload: bool = True) -> DataFrame:
    """The WARC equivalents of all captures in the ARC files of ``folder``, in parts."""
    read = lambda name, stream: (equivalent(name, capture) for capture in arc_captures(stream))
    return _records(archive_files(spark, folder), read, CONVERTED, keep_payload)


def first_captures(records: DataFrame, first_by: str, least_bytes: int) -> DataFrame:
    """For each payload that several responses share: its digest and the record to refer to."""
    place = F.struct(F.expr(first_by).alias("place"), "record_id", "target_uri", "date")
    shared = records.where((F.col("type") == "response") & (F.col("payload_bytes") >= least_bytes))
    shared = shared.groupBy("payload_digest").agg(F.count("record_id").alias("n"), F.min(place).alias("first")).where("n > 1")
    return shared.select("payload_digest", *[F.col(f"first.{c}").alias(f"first_{c}") for c in ("record_id", "target_uri", "date")])


def _lines(*parts: Column) -> Column:
    return F.concat(*[p.cast("binary") for p in parts])


def convert_archives(spark: SparkSession, source: str, target: str, first_by: str = "date", least_bytes: int = 0) -> None:
    """Write a gzipped WARC file to the new folder ``target`` for the ARC files in ``source``, plain or gzipped.

    Of responses whose payloads are equal and hold ``least_bytes`` or more,
    the one with the smallest ``first_by`` (an expression over record_id,
    target_uri, date and http_head; ties by record_id) keeps its payload.
    Empty documents are records without payload; repeated documents are
    separate captures; empty files and folders of no captures give no records.
    """
    first = first_captures(arc_records(spark, source, keep_payload=False), first_by, least_bytes)
    records = join_bounded(arc_records(spark, source), first, "payload_digest", "left")
    repeats = (F.col("type") == "response") & (F.col("payload_bytes") >= least_bytes) & (F.col("first_record_id") != F.col("record_id"))
    refers = F.when(
        repeats,
        F.concat(
            F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: <"), "first_record_id",
            F.lit(">\r\nWARC-Refers-To-Target-URI: "), "first_target_uri", F.lit("\r\nWARC-Refers-To-Date: "), "first_date", F.lit("\r\n"),
        ),
    )
    block = F.when(repeats, F.col("http_head")).otherwise(F.concat("http_head", "payload"))
    record = _lines(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(repeats, "revisit").otherwise(F.col("type")), F.lit("\r\n"), F.col("fields"), F.lit("\r\n"),
        F.coalesce(refers, F.lit("")), F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit("\r\n\r\n"), block, F.lit("\r\n\r"),
    )
    # the line separator ends each record
    write_archives(records.select(record.alias("value")), target)


def write_archives(records: DataFrame, target: str) -> None:
    """Write one gzipped archive per partition to a new folder; each ``value`` is a record without its last line feed."""
    text = records.select(F.col("value").cast("string").alias("value"))
    text.write.option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED").option("lineSep", "\n").text(target)


def warc_blocks(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Named fields (in lower case) and block of every record of a WARC archive."""
    for line in iter(stream.readline, b""):
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        yield fields, stream.read(int(fields.get("content-length", 0)))


def described(fields: dict[str, str], block: bytes) -> dict:
    http = fields.get("content-type", "").startswith("application/http")
    head, payload = split_http(block) if http else (b"", block)
    stored = fields.get("warc-payload-digest", "").rpartition(":")[2] or None
    revisit = fields.get("warc-type") == "revisit"
    digest = stored if revisit else sha1_text(payload)
    return {
        "record_id": fields.get("warc-record-id", "").strip("<>"), "type": fields.get("warc-type"), "target_uri": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"), "http_head": head.decode("latin-1"), "payload": payload, "payload_bytes": None if revisit else len(payload),
        "payload_digest": digest, "intact": stored in (None, digest), "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
    }


READ = "record_id string, type string, target_uri string, date string, http_head string, payload binary, payload_bytes long, payload_digest string, intact boolean, refers_to string"


def read_archives(spark: SparkSession, folder: str, keep_payload: bool = True) -> DataFrame:
    """One row per record of the WARC files in ``folder``.

    Digests are computed from the payload; ``intact`` tells whether the
    record states the same one. A revisit has the digest that it states and no
    payload or length of its own.
    """
    read = lambda name, stream: (described(*record) for record in warc_blocks(stream))
    return _records(archive_files(spark, folder), read, READ, keep_payload)


def with_originals(records: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``first_<column>`` of the record that each revisit refers to, null for other records.

    Only records that are referred to are joined, once each, however many revisits they have.
    """
    targets = records.where("refers_to IS NOT NULL").select(F.col("refers_to").alias("record_id")).distinct()
    originals = records.where("type = 'response'").join(targets, "record_id")
    return join_bounded(records, originals.select(F.col("record_id").alias("refers_to"), *[F.col(c).alias(f"first_{c}") for c in columns]), "refers_to", "left")
