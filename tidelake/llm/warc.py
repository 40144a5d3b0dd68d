"""Web archives (WARC): writing pages as records, and reading archives in parallel from any place in a file.

Each record is a gzip member of its own. A reading task scans its range of
bytes for the start of a member, accepts a candidate only if it unpacks to a
WARC header, and reads every record that starts inside its range to the end.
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
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.llm.storage import create, open_file, stored
from tidelake.llm.text import blocks

#: Bytes of an archive that one task scans.
RANGE_BYTES = 8 << 20
#: First bytes of a gzip member, and of what a WARC record unpacks to.
MEMBER, RECORD = b"\x1f\x8b\x08", b"WARC/"
BREAK = b"\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Payload bytes from which a repeated payload is stored once.
MIN_REVISIT = 1000
COLUMNS = "record_id string, record_type string, target_uri string, refers_to string, payload_bytes long, payload_sha1 string, payload binary"


def with_revisits(pages: DataFrame, min_bytes: int = MIN_REVISIT) -> DataFrame:
    """``pages`` (page_id, url, payload) plus the payload's sha1 and the page that it repeats, if any.

    Of pages with equal payloads of at least ``min_bytes``, the one with the
    largest page_id holds the payload and the others refer to it. Pages
    without an id refer to none.
    """
    hashed = pages.select("page_id", "url", F.coalesce("payload", F.lit(b"")).alias("payload")).withColumn("sha1", F.sha1("payload"))
    holders = hashed.filter(F.octet_length("payload") >= min_bytes).groupBy(F.col("sha1").alias("same")).agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).filter("n > 1")
    holder = F.when(F.col("page_id") < F.col("holder"), F.col("holder")).alias("refers_to")
    return hashed.join(holders, hashed.sha1 == holders.same, "left").select("page_id", "url", "payload", "sha1", holder)


def record(page_id: int | None, url: str | None, payload: bytes, sha1: str, refers_to: int | None, date: str) -> bytes:
    """One record: a response with its payload, or a revisit with the HTTP header alone."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d" % len(payload) + BREAK
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7f]", lambda x: f"%{ord(x[0]):02X}", url),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(sha1)).decode(),
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else SAME_PAYLOAD,
        "Content-Type": "application/http;msgtype=response",
    }
    block = http + (payload if refers_to is None else b"")
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    return b"WARC/1.1\r\n" + head.encode() + b"Content-Length: %d" % len(block) + BREAK + block + BREAK


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write the rows of ``with_revisits`` as archives, one for each task; returns path, bytes and records of each."""
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out, records = None, None, 0
        for block in blocks(batches, "payload"):
            if out is None:
                path, out = create(folder, ".warc.gz")
            for row in block.to_pylist():
                out.write(gzip.compress(record(row["page_id"], row["url"], row["payload"], row["sha1"], row["refers_to"], date), 6))
                records += 1
        if out is not None:
            size = out.tell()
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "bytes": [size], "records": [records]})

    return stored(pages.mapInArrow(write, "path string, bytes long, records long"), f"{folder}/archives")


#: Ranges that one task reads, one after another.
RANGES_PER_TASK = 4


def read_archives(archives: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of the archives (columns path, bytes): ids, type, address and payload.

    ``payload_bytes`` and ``payload_sha1`` of a response are those of the
    payload read; a revisit has no payload and gives what its headers say of
    it. A record cut off at the end of a file is left out. An archive that is
    itself part of a payload, stored without compression, can be taken for
    records if a range starts inside that payload.
    """
    ranges = archives.select("path", F.explode(F.expr(f"sequence(0L, greatest(bytes - 1, 0L), {range_bytes}L)")).alias("first"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in COLUMNS.split(", ")]
        for batch in batches:
            for part in batch.to_pylist():
                with open_file(part["path"]) as file:
                    rows, size = [], 0
                    for data in members(file, part["first"], part["first"] + range_bytes):
                        rows.append(parsed(data))
                        size += len(data)
                        if size >= range_bytes:
                            yield _batch(rows, names)
                            rows, size = [], 0
                    if rows:
                        yield _batch(rows, names)

    # Ranges are tiny rows, which Spark would put into one task unless told how many to use.
    tasks = max(1, ranges.count() // RANGES_PER_TASK)
    return ranges.repartition(tasks, "path", "first").mapInArrow(read, COLUMNS)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    types = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names=names)


def members(file: pa.NativeFile, start: int, stop: int, ahead: int = 1 << 18) -> Iterator[bytes]:
    """Unpacked records whose first byte lies from ``start`` up to ``stop``."""
    data, at = file.read_at(stop - start + ahead, start), 0
    while 0 <= (at := data.find(MEMBER, at, stop - start + len(MEMBER) - 1)):
        unpacker, parts, place = zlib.decompressobj(31), [], at
        try:
            while not unpacker.eof:
                if place == len(data):
                    more = file.read_at(max(ahead, len(data)), start + len(data))
                    if not more:
                        return
                    data += more
                parts.append(unpacker.decompress(data[place : place + (1 << 14)]))
                place = min(place + (1 << 14), len(data))
                if len(parts) == 1 and not parts[0].startswith(RECORD):
                    raise zlib.error("not a WARC record")
        except zlib.error:
            at += 1
            continue
        yield b"".join(parts)
        at = place - len(unpacker.unused_data)


def parsed(data: bytes) -> tuple:
    """A record's columns."""
    head, _, rest = data.partition(BREAK)
    fields = _fields(head)
    http, _, payload = rest[: int(fields.get("content-length", 0))].partition(BREAK)
    kind = fields.get("warc-type")
    if kind == "revisit":
        size = _fields(http).get("content-length")
        algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
        sha1 = base64.b32decode(digest).hex() if algorithm == "sha1" else None
        return fields.get("warc-record-id"), kind, fields.get("warc-target-uri"), fields.get("warc-refers-to"), size and int(size), sha1, None
    return fields.get("warc-record-id"), kind, fields.get("warc-target-uri"), None, len(payload), hashlib.sha1(payload).hexdigest(), payload


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}
