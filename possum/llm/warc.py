"""Web archives (WARC): written in gzip members, read back in byte ranges.

Every record is a gzip member of its own, as the format asks for, so reading can start at any record. The
reader does not need one task per file: a task takes a byte range, looks for the first bytes of a gzip
member, decodes what follows to see whether it is a record, and owns the records that start in its range.

Pages with equal payloads are stored once. The page with the smallest id is a ``response``, the others
are ``revisit`` records that name it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from possum.llm.binaryfiles import write_files
from possum.llm.common import table
from possum.session import run_location

MAGIC = b"\x1f\x8b\x08"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("page_id long, record_id string, record_type string, url string, payload_digest string, payload_bytes long, "
           "refers_to long, payload binary")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record as a gzip member; a revisit carries the HTTP header without the payload."""
    name = "" if page_id is None else page_id
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{name}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~')}",
            f"WARC-Payload-Digest: sha1:{payload_digest(payload)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return gzip.compress("\r\n".join(head).encode() + block + b"\r\n\r\n", 6, mtime=0)


def _fields(head: bytes) -> dict[str, str]:
    """Header lines by lower-case name; the first line has no name."""
    lines = (x.partition(":") for x in head.decode(errors="replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, colon, value in lines if colon}


def parse(content: bytes) -> tuple:
    """The columns of ``RECORDS`` of one decoded record.

    Archives of other writers hold more than pages: ``warcinfo``, ``request``, ``metadata`` and other records come back
    with their block as payload. What a record does not state is null; a missing digest is worked out from a payload.
    ``page_id`` and ``refers_to`` are null unless the ids were given by ``write_archives``. A response whose payload differs from
    its digest is an error, unless it was cut or stored in chunks, for which writers take digests in different ways.
    """
    head, _, block = content.partition(b"\r\n\r\n")
    fields = _fields(head)
    if "content-length" in fields:
        block = block[:int(fields["content-length"])]
    kind, http, payload = fields.get("warc-type"), {}, block
    if block.startswith(b"HTTP/"):
        http_head, _, payload = block.partition(b"\r\n\r\n")
        http = _fields(http_head)
    number = lambda x: int(m[1]) if x and (m := re.fullmatch(r"<urn:page:(-?\d+)>", x)) else None
    digest = fields.get("warc-payload-digest")
    digest = digest and digest.removeprefix("sha1:")
    stated = http.get("content-length", "")
    size = int(stated) if kind == "revisit" and stated.isdecimal() else None if kind == "revisit" else len(payload)
    if kind != "revisit":
        own = payload_digest(payload)
        if kind == "response" and re.fullmatch("[A-Z2-7]{32}", digest or "") and digest != own and not (
                "warc-truncated" in fields or "transfer-encoding" in http):
            raise ValueError(f"damaged payload in {fields.get('warc-record-id')}")
        digest = digest or own
    return (number(fields.get("warc-record-id")), fields.get("warc-record-id"), kind, fields.get("warc-target-uri"), digest, size,
            number(fields.get("warc-refers-to")), None if kind == "revisit" else payload)


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z",
                   archive_bytes: int = 16_000_000) -> None:
    """Write a record per row of ``pages`` to archives of about ``archive_bytes`` in the new folder ``path``.

    Null ``html`` is an empty payload, null ``url`` an empty one. Equal payloads of at least ``min_revisit_bytes``
    are stored once. Repeated rows of the page that is stored are stored again; rows without a page
    id are always stored.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("html"))
    named = rows.where(F.col("page_id").isNotNull() & (F.length("html") >= min_revisit_bytes)).select(
        "page_id", F.sha1("html").alias("digest"))
    first = named.groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).where(
        F.col("first") < F.col("last"))
    revisits = named.join(first.drop("last"), "digest").where(F.col("page_id") != F.col("first"))
    # A page id with several payloads refers to the page each payload was first seen on.
    revisits = revisits.select("page_id", "digest", F.col("first").alias("refers_to")).distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for b in batches:
            for page_id, url, html, refers_to in zip(*b.columns):
                held.append(record(page_id.as_py(), url.as_py(), html.as_py(), refers_to.as_py(), date))
                size += len(held[-1])
                if size >= archive_bytes:
                    yield pa.RecordBatch.from_arrays([pa.array([b"".join(held)], pa.binary())], ["content"])
                    held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([b"".join(held)], pa.binary())], ["content"])

    linked = rows.withColumn("digest", F.sha1("html")).join(revisits, ["page_id", "digest"], "left").select(
        "page_id", "url", "html", "refers_to")
    write_files(linked.mapInArrow(run, "content binary"), "content", path)


class _Member:
    """A gzip member that may arrive in several fragments."""

    def __init__(self):
        self.decoder, self.content = zlib.decompressobj(31), b""

    def feed(self, data: bytes) -> bool:
        """Whether the data so far can be a record (or an empty member)."""
        try:
            self.content += self.decoder.decompress(data)
        except zlib.error:
            return False
        return self.content[:5] == b"WARC/"[:len(self.content)]

    @property
    def complete(self) -> bool:
        return self.decoder.eof


def records(fragments: Iterator[tuple[tuple, bytes]], loose: list[tuple]) -> Iterator[tuple]:
    """Records of fragments that each begin with the first bytes of a gzip member.

    The bytes can also occur inside a member, so a fragment that does not decode to a record continues the
    member before it. Members that began in another byte range, or end in one, are left in ``loose`` as (file, range
    start, number, bytes).
    """
    member, parts, own = None, [], None
    for number, (place, data) in enumerate(fragments):
        if place != own:
            loose += parts
            member, parts, own = None, [], place
        if member is None:
            member = _Member()
            if not member.feed(data):
                loose.append((*place, number, data))
                member = None
                continue
            parts = []
        elif not member.feed(data):
            if len(member.content) >= 5:
                raise ValueError(f"damaged member in {place[0]}")
            # What was held did not begin a record after all.
            loose += parts
            member, parts = _Member(), []
            if not member.feed(data):
                loose.append((*place, number, data))
                member = None
                continue
        parts.append((*place, number, data))
        if member.complete:
            if member.content:
                yield parse(member.content)
            member, parts = None, []
    loose += parts


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """The records of all archives in ``path``, with the columns of ``RECORDS``.

    ``payload`` is null for revisits, and for all records unless ``with_payload``. File names must not end in
    ``.gz``, or Spark decodes whole files in one task.
    """
    ranges = spark.read.option("encoding", "ISO-8859-1").option("lineSep", MAGIC.decode("latin-1")).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("at"),
        F.col("value").cast("binary").alias("value"))
    kind = f"{RECORDS}, loose struct<file: string, at: long, number: long, data: binary>"
    names = [x.split()[0] for x in RECORDS.split(", ")]
    types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.binary(),
             pa.struct([("file", pa.string()), ("at", pa.int64()), ("number", pa.int64()), ("data", pa.binary())])]

    def batch(found: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*found)) if found else [[] for _ in types]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [*names, "loose"])

    def out(fragments: Iterator[tuple[tuple, bytes]], keep_loose: bool) -> Iterator[pa.RecordBatch]:
        loose: list[tuple] = []
        held, size = [], 0
        for r in records(fragments, loose):
            held.append((*(r if with_payload else (*r[:-1], None)), None))
            size += len(r[-1] or b"") if with_payload else 100
            if size > 4_000_000:
                yield batch(held)
                held, size = [], 0
        rest = [(*[None] * len(names), dict(zip(("file", "at", "number", "data"), x))) for x in loose]
        if rest and not keep_loose:
            raise ValueError(f"incomplete members in {loose[0][0]}")
        yield batch(held + rest)

    def fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, bytes]]:
        own = None
        for b in batches:
            for f, at, v in zip(*b.columns):
                place = (f.as_py(), at.as_py())
                # What stands before the first member of a file is no fragment.
                if place == own or place[1]:
                    yield place, MAGIC + v.as_py()
                own = place

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from out(fragments(batches), keep_loose=True)

    def stitch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from out((((f.as_py(), 0), v.as_py()) for b in batches for f, v in zip(b.column(0), b.column(3))),
                       keep_loose=False)

    scanned = ranges.mapInArrow(scan, kind)
    # Members cut by the end of a range: few, since the first bytes of a member rarely occur inside one.
    cut = scanned.where(F.col("loose").isNotNull()).select("loose.*").repartition("file").sortWithinPartitions(
        "file", "at", "number")
    return scanned.where(F.col("loose").isNull()).drop("loose").unionByName(cut.mapInArrow(stitch, kind).drop("loose"))


def archived_pages(spark: SparkSession, location: str) -> DataFrame:
    """Type, payload size and digest of every page's record, read back from newly written archives."""
    path = run_location(spark, "archives")
    write_archives(table(spark, location, "pages"), path)
    return read_archives(spark, path, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
