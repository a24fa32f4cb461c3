"""Archives written, read and assembled again, on small invented pages and records."""

import gzip
from base64 import b32encode
from hashlib import sha1

import pytest

from roadlake.llm import web_archives

SCHEMA = "page_id long, url string, html string, payload string, record_id int"
#: Made-up pages: copies, null and empty texts, record and header marks in texts and addresses.
PAGES = [
    (3, "http://a.example/x?y=1", "<p>one</p>"),
    (1, "http://b.example", "<p>one</p>"),
    (7, None, "<p>one</p>"),
    (4, "http://a.example/é b\r\nX: y", "WARC/1.1\r\n\r\n\r\nContent-Length: 5\r\n\r\n"),
    (5, "no address", None),
    (6, "", ""),
    (8, "http://c.example/", "long é " * 100_000),
    (None, "http://d.example/", "without id"),
]


def expected(pages, least_bytes):
    rows, first = [], {}
    for page_id, _, html in pages:
        if page_id is not None:
            first[html or ""] = min(page_id, first.get(html or "", page_id))
    for page_id, _, html in pages:
        data = (html or "").encode()
        original = first.get(html or "", page_id) if len(data) >= least_bytes else page_id
        repeats = original != page_id
        rows.append((page_id, len(data), b32encode(sha1(data).digest()).decode(), "revisit" if repeats else "response", original if repeats else None))
    return sorted(rows, key=repr)


@pytest.mark.parametrize(("least_bytes", "size", "few"), [(0, 1 << 20, 100), (5, 1000, 0)])
def test_pages_come_back_whole(spark, tmp_path, monkeypatch, least_bytes, size, few):
    monkeypatch.setattr(web_archives, "FEW", few)
    pages = spark.createDataFrame([(*p, "clash", 1) for p in PAGES], SCHEMA).repartition(2)
    files = web_archives.write_archives(pages, str(tmp_path / "new"), least_bytes, size=size)
    assert files.count() >= (2 if size > 1000 else 3)
    records = web_archives.read_archives(files)
    found = web_archives.with_payloads(web_archives.assemble(records), records).collect()
    rows = []
    for row in found:
        assert len(row["requests"]) == len(row["metadata"]) == 1
        notes = dict(line.split(": ") for line in row["metadata"][0]["text"].splitlines())
        page_id, original = (int(notes[k]) if k in notes else None for k in ("page-id", "original-page-id"))
        rows.append((page_id, row["payload_bytes"], row["payload_digest"], row["record_type"], original))
        assert bytes(row["payload"]).decode() == ({p[0]: p[2] for p in PAGES}[page_id] or "")
    assert sorted(rows, key=repr) == expected(PAGES, least_bytes)


def test_links_in_both_directions_and_plain_archives(spark, tmp_path):
    """Made-up records: a response that names its request, metadata that name the response, and a stray."""

    def record(kind, name, more, block):
        return f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <{name}>\r\n{more}Content-Length: {len(block)}\r\n\r\n{block}\r\n\r\n".encode()

    http = "Content-Type: application/http\r\n"
    archive = [
        record("request", "q", http, "GET / HTTP/1.1\r\n\r\n"),
        record("response", "r", http + "WARC-Concurrent-To: <q>\r\n", "HTTP/1.1 200 OK\r\n\r\nbody\r\n\r\n"),
        record("metadata", "m1", "WARC-Concurrent-To: <r>\r\n", "a: 1"),
        record("metadata", "m2", "WARC-Concurrent-To: <q>\r\nWARC-Concurrent-To: <r>\r\n", "b: 2"),
        record("metadata", "stray", "", "c: 3"),
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(archive))
    (tmp_path / "packed.warc.gz").write_bytes(b"".join(map(gzip.compress, archive)))
    for name in ("plain.warc", "packed.warc.gz"):
        files = spark.createDataFrame([(f"file:{tmp_path}/{name}",)], "path string")
        records = web_archives.read_archives(files)
        assert records.count() == 5
        (row,) = web_archives.with_payloads(web_archives.assemble(records), records).collect()
        assert bytes(row["payload"]) == b"body\r\n\r\n"
        assert [r["record_id"] for r in row["requests"]] == ["<q>"]
        assert [m["text"] for m in row["metadata"]] == ["a: 1", "b: 2"]


def test_no_pages(spark, tmp_path):
    files = web_archives.write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path / "none"))
    assert files.count() == 0
    assert web_archives.assemble(web_archives.read_archives(files)).count() == 0
