"""Web archives: exact round trips, revisits, oversized payloads and damaged files. All pages are made up for the tests."""

import glob
import gzip
from base64 import b32encode
from hashlib import sha1

import pytest

from cadence.llm import warc

SCHEMA = "page_id long, url string, html string, digest string, version string"


def payload_digest(data):
    return b32encode(sha1(data).digest()).decode()


@pytest.fixture()
def pages():
    long = "".join(f"<p>Zeile {i} – ü\r\n\r\nWARC/1.1\n" for i in range(900))
    return [
        (3, "http://a.example/ x\n", "same"), (1, None, "same"), (2, "http://a.example/2", long), (7, "http://b.example", None),
        (5, "http://b.example/5", ""), (None, "http://c.example", "same"), (None, "http://c.example", long + "end"), (2, "http://a.example/2", long),
    ]


@pytest.mark.parametrize("chunk_bytes", [1 << 20, 1000])
def test_archives_round_trip(spark, tmp_path, pages, chunk_bytes):
    path = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame([(*p, "clash", "clash") for p in pages], SCHEMA).repartition(3), path, chunk_bytes=chunk_bytes)
    got = warc.archived_pages(spark, path).collect()
    want = set()
    for page_id, _, html in pages:
        data = (html or "").encode()
        same = [k for k, _, other in pages if (other or "").encode() == data]
        first = min((k for k in same if k is not None), default=None)
        kind = ("response", None) if page_id == first else ("revisit", first)
        want.add((page_id, len(data), payload_digest(data), *kind, True))
    assert len(got) == len(want) and set(map(tuple, got)) == want

    stored = {}
    for row in sorted(warc.read_archives(spark, path, chunk_bytes=chunk_bytes).where("record_type = 'response'").collect(), key=lambda r: (r.record_id, r.chunk_no)):
        stored[row.record_id] = stored.get(row.record_id, b"") + row.data
        assert len(row.data) <= chunk_bytes and row.payload_bytes == len(stored[row.record_id])
        assert row.digest == payload_digest(stored[row.record_id])
    assert sorted(stored.values()) == sorted({(html or "").encode() for *_, html in pages})


def test_short_payloads_are_stored_each_time(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "a"), min_revisit_bytes=3)
    got = {r.page_id: r.refers_to for r in warc.archived_pages(spark, str(tmp_path / "a")).collect()}
    assert got == {1: None, 2: None, 3: None, 4: 3}


def test_no_pages(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path / "none"))
    assert warc.archived_pages(spark, str(tmp_path / "none")).count() == 0


def test_archives_of_other_writers_and_damaged_ones(spark, tmp_path):
    """Records in gzip members of their own, without chunked coding; then a changed byte and a missing end."""
    def record(kind, block, *fields):
        head = ["WARC/1.0", f"WARC-Type: {kind}", "WARC-Record-ID: <urn:uuid:1>", *fields, f"Content-Length: {len(block)}"]
        return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"

    http = b"HTTP/1.1 200 OK\r\nX-Long: a\r\n b\r\n\r\npay\nload"
    page = record("response", http, "Content-Type: application/http;msgtype=response", f"WARC-Payload-Digest: sha1:{payload_digest(b'pay\nload')}")
    info = record("warcinfo", b"software: made up\r\n", "Content-Type: application/warc-fields")
    (tmp_path / "w").mkdir()
    (tmp_path / "w" / "a.warc.gz").write_bytes(gzip.compress(info) + gzip.compress(page))
    (tmp_path / "w" / "b.warc.gz").write_bytes(gzip.compress(page.replace(b"pay\nload", b"pay\nloaf")))
    (tmp_path / "w" / "c.warc.gz").write_bytes(gzip.compress(page[:-9]))
    (tmp_path / "w" / "d.warc.gz").write_bytes(gzip.compress(page))
    got = warc.read_archives(spark, str(tmp_path / "w")).select("record_type", "data", "intact").collect()
    assert sorted(got, key=str) == sorted([
        ("warcinfo", b"software: made up\r\n", True), ("response", b"pay\nload", True), ("response", b"pay\nload", True),
        ("response", b"pay\nloaf", False), ("response", None, False),
    ], key=str)


def test_records_are_valid_text(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a.example/", "<p>é")], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "a"), date="2026-01-02T03:04:05Z")
    text = b"".join(gzip.open(f).read() for f in glob.glob(f"{tmp_path}/a/part-*"))
    head, http, body = text.split(b"\r\n\r\n", 2)
    assert head.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and b"WARC-Date: 2026-01-02T03:04:05Z" in head
    assert body == b"5\r\n<p>\xc3\xa9\r\n0\r\n\r\n\r\n\r\n"
    assert int(head.rsplit(b" ", 1)[1]) == len(http) + 4 + len(body) - 4
