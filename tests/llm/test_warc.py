import gzip
import hashlib

import pytest

from hitcount.llm import warc

PAGES = "page_id long, url string, html string, digest string"


def test_round_trip(spark, tmp_path):
    long, odd = "é" * 700, "a\x00b\r\n\r\nWARC/1.1\r\n" * 90
    rows = [(1, "http://a", long), (2, "http://b", long), (3, None, long), (3, None, long), (4, "u\r\nv", "short"),
            (5, "http://c", "short"), (6, "", None), (7, "x", ""), (None, "n", long), (8, "y", odd), (9, "z", "q" * 999),
            (10, "z", "q" * 999), (11, "big", "ab" * 9_000_000)]
    folder = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame([(*r, "x") for r in rows], PAGES), folder, archive_bytes=1)
    found = warc.read_archives(spark, folder).collect()
    expected = []
    for page_id, url, html in rows:
        data = (html or "").encode()
        revisits = html == long and page_id in (1, 2)
        expected.append((page_id, url and url.replace("\r\n", "%0D%0A"), "revisit" if revisits else "response",
                         3 if revisits else None, len(data), hashlib.sha1(data).hexdigest(), None if revisits else data))
    assert len({str(f.parent) for f in (tmp_path / "archives").rglob("part-*")}) > 1
    as_rows = [(*r[:6], None if r.payload is None else bytes(r.payload)) for r in found]
    assert sorted(as_rows, key=lambda r: str(r[:6])) == sorted(expected, key=lambda r: str(r[:6]))


def test_each_record_is_a_gzip_member():
    a, b = (warc.write_record(i, "u", b"hello", hashlib.sha1(b"hello").hexdigest(), None) for i in (1, 2))
    assert list(warc.gzip_members(a + gzip.compress(b"") + b)) == [gzip.decompress(a), gzip.decompress(b)]
    assert [r["page_id"] for r in warc.read_records(a + b)] == [1, 2]


def test_damage_is_reported():
    good = gzip.decompress(warc.write_record(1, "u", b"hello", hashlib.sha1(b"hello").hexdigest(), None))
    for damaged in (good.replace(b"hello", b"hallo"), good[:-1], b"HTTP" + good,
                    good.replace(hashlib.sha1(b"hello").hexdigest().encode(), b"0" * 40)):
        with pytest.raises(ValueError):
            list(warc.read_records(gzip.compress(damaged)))
    with pytest.raises(ValueError):
        list(warc.read_records(gzip.compress(good)[:-9]))


def test_no_pages(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], PAGES), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).collect() == []


def test_archives_of_other_programs(spark, tmp_path):
    """Made-up records as common crawlers write them: UUIDs, base-32 digests, and records that are no pages."""
    import base64
    body = "<p>é</p>".encode()
    digest = "sha1:" + base64.b32encode(hashlib.sha1(body).digest()).decode()
    http = b"HTTP/1.1 200 OK\r\ncontent-type:text/html\r\n\r\n" + body
    told = [("warcinfo", "application/warc-fields", b"software: x\r\n", ""),
            ("request", "application/http; msgtype=request", b"GET / HTTP/1.1\r\nHost: a.example\r\n\r\n", ""),
            ("response", "application/http; msgtype=response", http, f"WARC-Payload-Digest: {digest}\r\n"),
            ("revisit", "application/http; msgtype=response", b"HTTP/1.1 200 OK\r\n\r\n", f"WARC-Payload-Digest: {digest}\r\n")]
    data = b"".join(gzip.compress((
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:{i}>\r\nWARC-Date: 2024-03-01T00:00:00Z\r\n{more}"
        f"Content-Type: {content}\r\nContent-Length: {len(block)}\r\n\r\n").encode() + block + b"\r\n\r\n")
        for i, (kind, content, block, more) in enumerate(told))
    (tmp_path / "crawl.warc.gz").write_bytes(data)
    found = {r.record_type: r for r in warc.read_archives(spark, str(tmp_path)).collect()}
    assert bytes(found["response"].payload) == body and found["response"].record_id == "<urn:uuid:2>"
    assert found["revisit"].payload_digest == found["response"].payload_digest == hashlib.sha1(body).hexdigest()
    assert found["revisit"].payload_bytes is None and bytes(found["warcinfo"].payload) == b"software: x\r\n"
    with pytest.raises(ValueError):
        list(warc.read_records(gzip.compress(gzip.decompress(data).split(b"WARC/1.0")[3].join([b"WARC/1.0", b""]).replace(body, b"<p>ee</p>"))))


def test_every_record_has_a_date():
    record = gzip.decompress(warc.write_record(1, "u", b"", hashlib.sha1(b"").hexdigest(), None, "2024-03-01T10:00:00Z"))
    assert b"\r\nWARC-Date: 2024-03-01T10:00:00Z\r\n" in record
