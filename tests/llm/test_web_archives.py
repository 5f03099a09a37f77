"""Web archives: what was written comes back, whatever the pages hold."""

import gzip
import hashlib

import pytest

from railscope.llm import web_archives

LONG = "é" * 600
PAGES = [
    (1, "http://a.example/x?q=1#top", LONG), (2, "http://b.example", LONG), (7, "http://a.example/y", LONG), (7, "http://a.example/y", LONG),
    (3, None, None), (4, "not a url\r\nWARC-Type: no", ""), (5, "http://c.example/WARC/1.1", "short"), (6, "http://c.example/", "short"),
    # A made-up page that holds what looks like the end of one record and the beginning of another.
    (8, "http://d.example/", "<p>\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.1" * 40 + "\r\n\r\n"),
    (None, "http://e.example/", LONG), (None, "http://f.example/", "z" * 2000), (None, "http://f.example/", "z" * 2000), (9, "ftp://g.example/", "W" * 3_000_000),
]


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame([(*page, "own") for page in PAGES], "page_id long, url string, html string, payload string").repartition(3)


def test_report_equals_the_pages(pages):
    first = {LONG: 7}
    expected = []
    for page_id, _, html in PAGES:
        held = (html or "").encode()
        original = first.get(html) if first.get(html) != page_id else None
        expected.append((page_id, len(held), hashlib.sha1(held).hexdigest(), "revisit" if original else "response", original))
    assert sorted(map(tuple, web_archives.archive_report(pages).collect()), key=str) == sorted(expected, key=str)


def test_captures_have_payload_request_and_metadata(spark, pages, tmp_path):
    web_archives.write_archives(pages.where("page_id in (1, 5, 8)"), str(tmp_path / "out"))
    held = {row.metadata["page"]: row for row in web_archives.captures(web_archives.read_records(spark, str(tmp_path / "out"))).collect()}
    assert {int(page): bytes(row.response.payload).decode() for page, row in held.items()} == {p[0]: p[2] for p in PAGES if p[0] in (1, 5, 8)}
    assert held["1"].request.payload == "" and held["1"].target_uri == "http://a.example/x?q=1#top"
    assert held["5"].response.http["content-type"] == "text/html; charset=utf-8"


def test_foreign_and_damaged_archives(spark, tmp_path):
    # A made-up archive of another writer: older version, one stream a record, binary payload, several metadata records.
    def record(kind, block, *lines):
        head = "\r\n".join(["WARC/1.0", f"WARC-Type: {kind}", *lines, f"Content-Length: {len(block)}"])
        return gzip.compress(head.encode() + b"\r\n\r\n" + block + b"\r\n\r\n")

    about = "Content-Type: application/warc-fields", "WARC-Concurrent-To: <r>"
    content = record("warcinfo", b"software: x\r\n", "WARC-Record-ID: <i>") + record(
        "response", b"HTTP/1.1 200 OK\r\nX-A: b\r\n\r\n\xff\x00\xfe", "WARC-Record-ID: <r>", "Content-Type: application/http") + record(
        "metadata", b"a: 1\r\n", *about, "WARC-Record-ID: <m>") + record("metadata", b"a: 0\r\na: 2\r\n", *about, "WARC-Record-ID: <n>")
    (tmp_path / "one.warc.gz").write_bytes(content)
    # Cut off on purpose.
    (tmp_path / "two.warc.gz").write_bytes(gzip.compress(b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 50\r\n\r\nabc"))
    records = web_archives.read_records(spark, str(tmp_path)).cache()
    assert sorted((row.record_type, row.complete) for row in records.collect()) == [
        ("metadata", True), ("metadata", True), ("response", False), ("response", True), ("warcinfo", True)]
    whole, = web_archives.captures(records.where("complete")).collect()
    assert bytes(whole.response.payload) == b"\xff\x00\xfe" and whole.metadata == {"a": "2"} and whole.request is None
    records.unpersist()


def test_empty_table(pages):
    assert web_archives.archive_report(pages.limit(0)).count() == 0
