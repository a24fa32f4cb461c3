"""Web captures as WARC archives: written from pages, read back and put together again.

A capture is a transaction of several records: the request, the response and metadata.
The other records name the response, or the response names them, as *concurrent*;
:func:`assemble` joins them through these identifiers to one nested row per capture.
A page whose payload another page has already is stored as a revisit of that one,
without the payload.

Tasks write and read archives as streams of compressed records, so the size of an
archive does not matter.  The list of finished archives is a table; a file that a
failed task left is not on it and is never read.
"""

from __future__ import annotations

import gzip
import io
import re
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from hashlib import md5, sha1
from uuid import UUID, uuid4

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadlake.llm import texts
from roadlake.workspace import checkpoint_root

#: Bytes after which a task begins another archive.
ARCHIVE = 512 << 20
#: Bytes of payload, and records, that are handed to Spark at once.
BLOCK, MOST_RECORDS = 4 << 20, 2000
#: Up to this many repeated payloads are sent to every task; beyond it they are joined.
FEW = 200_000
#: Records that stand for a capture; all others belong to one of them.
CAPTURES = ("response", "revisit", "resource")
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE = re.compile(rb"[\x00-\x20\x7F-\xFF]")

FILE_SCHEMA = "path string, n_records long, n_bytes long"
RECORD_SCHEMA = (
    "record_id string, record_type string, concurrent_to array<string>, refers_to string, uri string, date string, "
    "content_type string, http_head string, payload binary, payload_bytes long, payload_digest string"
)


def _open(folder: str) -> tuple[arrow_fs.FileSystem, str]:
    """File system and path of a Hadoop-style URI or plain path."""
    scheme, found, rest = folder.partition(":")
    if not found:
        return arrow_fs.FileSystem.from_uri("file://" + folder)
    if scheme == "file":
        return arrow_fs.FileSystem.from_uri("file:///" + rest.lstrip("/"))
    return arrow_fs.FileSystem.from_uri({"s3a": "s3"}.get(scheme, scheme) + ":" + rest)


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives have it."""
    return b32encode(sha1(payload).digest()).decode()


def _record_id(kind: str, page_id: int | None, payload_digest: str) -> str:
    return f"<{UUID(bytes=md5(f'{kind}:{page_id}:{payload_digest}'.encode()).digest()).urn}>"


def _record(kind: str, record_id: str, date: str, content_type: str, block: bytes, *more: tuple[str, str | None]) -> bytes:
    fields = [("WARC-Type", kind), ("WARC-Record-ID", record_id), ("WARC-Date", date), *more]
    fields += [("Content-Type", content_type), ("Content-Length", str(len(block)))]
    head = "".join(f"{name}: {value}\r\n" for name, value in fields if value is not None)
    return gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def capture_records(page_id: int | None, url: str | None, payload: bytes, original: int | None, date: str) -> list[bytes]:
    """Request, response or revisit, and metadata of one page, each compressed on its own."""
    uri = None if url is None else _UNSAFE.sub(lambda m: b"%%%02X" % m[0][0], url.encode()).decode()
    _, _, place = (uri or "").partition("://")
    host, slash, path = place.partition("/")
    found = digest(payload)
    repeats = original is not None and original != page_id
    kind = "revisit" if repeats else "response"
    capture = _record_id("capture", page_id, found)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    links = [("WARC-Refers-To", _record_id("capture", original, found)), ("WARC-Profile", _SAME_PAYLOAD)] if repeats else []
    notes = [("page-id", page_id), ("original-page-id", original if repeats else None)]
    fields = "".join(f"{name}: {value}\r\n" for name, value in notes if value is not None)
    beside = ("WARC-Target-URI", uri), ("WARC-Concurrent-To", capture)
    asked = f"GET {slash + path or '/'} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    about = ("WARC-Target-URI", uri), ("WARC-Payload-Digest", f"sha1:{found}")
    return [
        _record("request", _record_id("request", page_id, found), date, "application/http; msgtype=request", asked, *beside),
        _record(kind, capture, date, "application/http; msgtype=response", http if repeats else http + payload, *about, *links),
        _record("metadata", _record_id("metadata", page_id, found), date, "application/warc-fields", fields.encode(), *beside),
    ]


def _write(batches: Iterator[pa.RecordBatch], folder: str, date: str, size: int) -> Iterator[pa.RecordBatch]:
    system, base = _open(folder)
    system.create_dir(base, recursive=True)
    out, done = None, []
    for block in texts.blocks(batches, BLOCK):
        for page_id, url, text, original in zip(*(block.column(c).to_pylist() for c in ("page_id", "url", "text", "original"))):
            if out is None:
                name = f"{uuid4().hex}.warc.gz"
                out, records, written = system.open_output_stream(f"{base}/{name}", compression=None), 1, 0
                info = _record("warcinfo", f"<{uuid4().urn}>", date, "application/warc-fields", b"format: WARC File Format 1.1\r\n")
                written += out.write(info)
            for record in capture_records(page_id, url, (text or "").encode(), original, date):
                written += out.write(record)
                records += 1
            if written >= size:
                out.close()
                out = None
                done.append((f"{folder}/{name}", records, written))
    if out is not None:
        out.close()
        done.append((f"{folder}/{name}", records, written))
    if done:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=["path", "n_records", "n_bytes"])


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, date: datetime | None = None, size: int = ARCHIVE) -> DataFrame:
    """Write a capture for each page into archives under the new folder ``folder``; returns their list.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are not stored.  A null
    ``html`` is an empty payload, and characters that a header cannot hold are escaped in
    addresses.  Of pages with equal payloads of ``least_bytes`` or more, the one with the
    smallest ``page_id`` becomes the response and the others revisits of it; pages without
    ``page_id`` count as the largest.  ``date`` is the time of the captures, by default now.
    The list has ``path``, ``n_records`` and ``n_bytes`` of every archive.
    """
    checkpoint_root(pages.sparkSession)
    known = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("text"))
    known = known.withColumn("hash", F.sha1(F.col("text").cast("binary")))
    repeated = (
        known.where(F.octet_length("text") >= least_bytes)
        .groupBy("hash")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("pages"))
        .where("pages > 1")
        .select("hash", "original")
        .checkpoint()
    )
    # both ways give the same rows; the broadcast only saves shuffling the payloads
    marked = known.join(F.broadcast(repeated) if repeated.count() <= FEW else repeated, "hash", "left").drop("hash")
    stamp = (date or datetime.now(timezone.utc)).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    written = marked.mapInArrow(partial(_write, folder=f"{folder}/archives", date=stamp, size=size), FILE_SCHEMA)
    written.write.parquet(f"{folder}/written")
    return pages.sparkSession.read.schema(FILE_SCHEMA).parquet(f"{folder}/written")


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, list[str]], bytes]]:
    """Header fields (names in lower case) and block of every record of an uncompressed archive."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a record: {line[:40]!r}")
        fields: dict[str, list[str]] = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields.setdefault(name.strip().lower(), []).append(value.strip())
        length = int(fields["content-length"][0])
        block = stream.read(length)
        if len(block) < length:
            raise ValueError("the archive ends within a record")
        yield fields, block


def _row(fields: dict[str, list[str]], block: bytes) -> tuple:
    kind, content_type = fields["warc-type"][0], fields.get("content-type", [None])[0]
    head, payload = None, block
    if (content_type or "").startswith("application/http"):
        head, _, payload = block.partition(b"\r\n\r\n")
        head = head.decode("utf-8", "replace")
    length, found = len(payload), None
    if kind == "revisit":
        # the payload is elsewhere; its length and digest are in the headers
        stated = re.search(r"(?im)^content-length: *(\d+)", head or "")
        length = int(stated[1]) if stated else None
        found = fields.get("warc-payload-digest", [None])[0]
        found = found and found.partition(":")[2]
        payload = None
    elif kind in CAPTURES:
        found = digest(payload)
    one = [fields.get(f"warc-{name}", [None])[0] for name in ("refers-to", "target-uri", "date")]
    return (fields["warc-record-id"][0], kind, fields.get("warc-concurrent-to", []), *one, content_type, head, payload, length, found)


def _read(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    for path in (p for b in batches for p in b.column("path").to_pylist()):
        folder, _, name = path.rpartition("/")
        system, base = _open(folder)
        with system.open_input_file(f"{base}/{name}") as file:
            packed = file.read(2) == b"\x1f\x8b"
            file.seek(0)
            stream = io.BufferedReader(file, 1 << 20)
            rows, size = [], 0
            for fields, block in parse_records(io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 17) if packed else stream):
                rows.append(_row(fields, block))
                size += len(block)
                if size >= BLOCK or len(rows) >= MOST_RECORDS:
                    yield batch(rows)
                    rows, size = [], 0
            if rows:
                yield batch(rows)


def read_archives(files: DataFrame) -> DataFrame:
    """The records of all archives that the column ``path`` lists, plain or compressed.

    The payload of an HTTP message is what follows its head.  A revisit has none of its
    own; ``payload_bytes`` and ``payload_digest`` are then those of the one it refers to.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))
    spread = files.select("path").repartition(max(files.count(), 1))
    return spread.mapInArrow(partial(_read, schema=schema), RECORD_SCHEMA)


def assemble(records: DataFrame) -> DataFrame:
    """One nested row for each response, revisit or resource, with its requests and metadata.

    Records belong together if either names the other as concurrent.  ``requests`` and
    ``metadata`` are lists, empty without such records; records that belong to no capture
    are left out.  Payloads of captures are not carried along; :func:`with_payloads` adds them.
    """
    checkpoint_root(records.sparkSession)
    is_capture = F.col("record_type").isin(*CAPTURES)
    text = F.when(~is_capture, F.col("payload").cast("string")).alias("text")
    narrow = records.where("record_type != 'warcinfo'").select(*(c for c in records.columns if c != "payload"), text).checkpoint()
    captures, others = narrow.where(is_capture), narrow.where(~is_capture)
    named = F.explode("concurrent_to")
    links = others.select("record_id", named.alias("capture_id")).unionAll(
        captures.select(named.alias("record_id"), F.col("record_id").alias("capture_id"))
    )
    beside = F.struct("record_id", "uri", "date", "content_type", "http_head", "text")
    parts = {"requests": F.col("record_type") == "request", "metadata": F.col("record_type") == "metadata"}
    grouped = (
        others.join(links.distinct(), "record_id")
        .groupBy("capture_id")
        .agg(*(F.array_sort(F.collect_list(F.when(kind, beside))).alias(name) for name, kind in parts.items()))
        .withColumnRenamed("capture_id", "record_id")
    )
    none = F.array().cast(grouped.schema["requests"].dataType)
    own = [c for c in captures.columns if c not in ("text", "concurrent_to")]
    return captures.join(grouped, "record_id", "left").select(*own, *(F.coalesce(name, none).alias(name) for name in parts))


def with_payloads(captures: DataFrame, records: DataFrame) -> DataFrame:
    """Add ``payload`` to assembled captures; a revisit gets that of the response it refers to."""
    stored = records.where("record_type in ('response', 'resource')").select(F.col("record_id").alias("stored_id"), "payload")
    wanted = F.coalesce("refers_to", "record_id") == F.col("stored_id")
    return captures.join(stored.dropDuplicates(["stored_id"]), wanted, "left").drop("stored_id")
