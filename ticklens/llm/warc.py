"""Write web pages as WARC archives, and read archives back even where they are damaged."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticklens.llm.batches import arrow_types, staged

END = "\r\n\r\n"
VERSION = re.compile(rb"WARC/1\.[01]\r\n")
GZIP = b"\x1f\x8b\x08"
STARTS = re.compile(VERSION.pattern + b"|" + re.escape(GZIP))
CHUNK = 1 << 20
ARCHIVE_BYTES = 32 << 20
RECORD_ID = "urn:page:"
RECORDS = (
    "archive string, offset long, length long, problem string, type string, record_id string, uri string, "
    "refers_to string, payload_digest string, payload_bytes long, payload binary"
)


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page: str | None, url: str | None, html: str | None, original: str | None) -> str:
    """A response record, or a revisit record without payload if the same payload is stored for ``original``."""
    payload = (html or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}{END}"
    body = http if original is not None else http + (html or "")
    head = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<{RECORD_ID}{'' if page is None else page}>",
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{base32_sha1(payload)}",
        "WARC-Block-Digest": f"sha1:{base32_sha1(body.encode())}",
        "WARC-Profile": None if original is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": None if original is None else f"<{RECORD_ID}{original}>",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(body.encode()),
    }
    return "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None) + "\r\n" + body


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) to archives in a new folder.

    Of pages with equal payloads of at least ``least_bytes``, the one with the
    largest id holds the payload and the others refer to it.  A null payload is
    empty, a null URL is left out, and rows without an id never refer to others.
    Other columns of ``pages`` are ignored.  An archive has at most
    ``archive_bytes``, or a single larger record, so that each can be read as a
    whole.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", "html", F.sha1(html.cast("binary")).alias("sha1"))
    alike = pages.where(F.octet_length(html) >= least_bytes).select("page_id", "sha1")
    last = alike.groupBy("sha1").agg(F.max("page_id").alias("original"), F.min("page_id").alias("least"))
    repeats = last.where(F.col("least") < F.col("original")).select("sha1", "original")
    # Written first, so that Spark knows their size when it chooses how to join the pages with them.
    revisits = alike.join(repeats, "sha1").where(F.col("page_id") < F.col("original")).distinct()
    known = pages.join(staged(revisits, "revisits"), ["page_id", "sha1"], "left")
    texts = known.select(F.col("page_id").cast("string"), "url", "html", F.col("original").cast("string"))

    def archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        whole = lambda: pa.RecordBatch.from_arrays([pa.array([END.encode().join(held)]).cast(pa.string())], names=["value"])
        for batch in batches:
            columns = (batch.column(c) for c in ("page_id", "url", "html", "original"))
            for row in zip(*columns, strict=True):
                data = record(*(value.as_py() for value in row)).encode()
                if held and size + len(data) > archive_bytes:
                    yield whole()
                    held, size = [], 0
                held.append(data)
                size += len(data) + len(END)
        if held:
            yield whole()

    # A row is an archive, and goes to a file of its own.
    texts.mapInArrow(archives, "value string").write.option("maxRecordsPerFile", 1).text(folder, lineSep=END)


@dataclass
class Found:
    """A record or a gap in an archive: its place, and its bytes if it is whole."""

    offset: int
    end: int
    head: dict[str, str] | None = None
    body: bytes = b""
    problem: str | None = None


def member(data: bytes, at: int) -> tuple[bytes, int]:
    """The content of the gzip member at some place, and where it ends; ValueError if it is damaged."""
    unpack, out, fed = zlib.decompressobj(31), [], at
    try:
        while not unpack.eof and fed < len(data):
            out.append(unpack.decompress(data[fed : fed + CHUNK]))
            fed += CHUNK
    except zlib.error as error:
        raise ValueError(f"damaged gzip member: {error}") from error
    if not unpack.eof:
        raise ValueError("truncated gzip member")
    return b"".join(out), min(fed, len(data)) - len(unpack.unused_data)


def parsed(data: bytes, at: int) -> tuple[dict[str, str], bytes, int]:
    """Headers, block and end of the plain record at some place; ValueError if it fails a check."""
    version = VERSION.match(data, at)
    stop = data.find(b"\r\n\r\n", at)
    if not version or stop < 0:
        raise ValueError("no version line or no end of the headers")
    lines = data[version.end() : stop].decode("utf-8", "replace").split("\r\n")
    head = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    if not head.get("content-length", "").isdecimal():
        raise ValueError("no length")
    start = stop + 4
    end = start + int(head["content-length"])
    if data[end : end + 4] != b"\r\n\r\n":
        raise ValueError("the record doesn't end where its length says")
    body = data[start:end]
    digest = head.get("warc-block-digest", "")
    if digest.startswith("sha1:") and digest[5:].upper() != base32_sha1(body):
        raise ValueError("the block doesn't have its digest")
    return head, body, end + 4


def salvage(data: bytes) -> Iterator[Found]:
    """All whole records of an archive, plain or with one gzip member each, and the gaps between them.

    Where a record fails a check, the search goes on behind its first byte for
    the next version line or gzip member that starts a whole record.
    """
    at = 0
    gap: tuple[int, str] | None = None
    while at < len(data):
        try:
            if data.startswith(GZIP, at):
                content, end = member(data, at)
                head, body, used = parsed(content, 0)
                if used != len(content):
                    raise ValueError("more than one record in a gzip member")
            else:
                head, body, end = parsed(data, at)
        except ValueError as error:
            gap = gap or (at, str(error))
            start = STARTS.search(data, at + 1)
            at = start.start() if start else len(data)
            continue
        if gap:
            yield Found(gap[0], at, problem=gap[1])
            gap = None
        yield Found(at, end, head, body)
        at = end
    if gap:
        yield Found(gap[0], len(data), problem=gap[1])


def fields(archive: str, found: Found) -> tuple:
    """A row of the result for a record or a gap."""
    place = (archive, found.offset, found.end - found.offset, found.problem)
    if found.head is None:
        return (*place, *[None] * 7)
    head, payload, size = found.head, found.body, len(found.body)
    if head.get("content-type", "").startswith("application/http"):
        http, _, payload = found.body.partition(b"\r\n\r\n")
        declared = re.search(rb"(?im)^content-length:\s*([0-9]+)", http)
        size = int(declared[1]) if declared and head.get("warc-type") == "revisit" else len(payload)
    bare = lambda name: head[name].strip("<>") if name in head else None
    digest = head.get("warc-payload-digest", "").removeprefix("sha1:") or None
    return (*place, head.get("warc-type"), bare("warc-record-id"), head.get("warc-target-uri"), bare("warc-refers-to"), digest, size, payload)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of all archives in a folder, and every gap that held no readable record.

    A gap has a ``problem`` and its place in the archive, and nothing else.
    ``payload_bytes`` is the size of the full payload, also for revisits.  An
    archive is read by one task as a whole, so it has to fit there; empty
    archives give no rows.
    """
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    schema = T.StructType.fromDDL(RECORDS)
    types = arrow_types(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content"), strict=True):
                rows, held = [], 0
                for found in salvage(content.as_py()):
                    rows.append(fields(path.as_py(), found))
                    held += len(found.body)
                    if held > CHUNK:
                        yield rows_batch(rows, types, schema.names)
                        rows, held = [], 0
                if rows:
                    yield rows_batch(rows, types, schema.names)

    return files.mapInArrow(run, schema)


def rows_batch(rows: list[tuple], types: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    columns = [pa.array(v, t) for v, t in zip(zip(*rows, strict=True), types, strict=True)]
    return pa.RecordBatch.from_arrays(columns, names=names)


def archived_pages(archives: DataFrame) -> DataFrame:
    """The pages behind records written by ``write_archives``: id, payload size and digest, and what a revisit refers to."""
    number = lambda name: F.expr(f"try_cast(substring({name}, {len(RECORD_ID) + 1}) AS long)")
    return archives.where("problem IS NULL").select(
        number("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        F.col("type").alias("record_type"),
        number("refers_to").alias("refers_to"),
    )
