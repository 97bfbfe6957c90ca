"""Archives: exact round trips and damaged records."""

from __future__ import annotations

import hashlib

import pytest
import zstandard
from corpus import read

from tessella.llm import jobs, warc

PAGES = "page_id long, url string, html string"


def expected(pages) -> dict:
    first, out = {}, {}
    rows = sorted((int(i), (h or "").encode()) for i, h in zip(pages.page_id, pages.html))
    for i, body in rows:
        seen = first.setdefault(body, i) if len(body) >= 100 else i
        out[i] = (len(body), hashlib.sha256(body).hexdigest(), "response" if seen == i else "revisit", None if seen == i else seen)
    return out


def test_pages_come_back(spark, mid_dir):
    got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in jobs.page_archives(spark, mid_dir).collect()}
    assert got == expected(read(spark, mid_dir, "pages"))


def test_odd_pages(spark, tmp_path):
    """Made-up pages: null, empty, repeated, with line ends in the address, and very long."""
    rows = [(1, "http://a/", None), (2, None, ""), (3, "http://a/\r\nX: y", "<p>é</p>"), (9, "u", "b" * 99), (4, "u", "b" * 99), (8, "u", "é" * 50), (5, "v", "é" * 50), (6, "w", "é" * 50), (7, "x", "long \r\n\r\n" * 300_000)]
    frame = spark.createDataFrame(rows, PAGES)
    samples = [f"<html><head><title>page {i}</title></head><body><p>text {i * 7}</p></body></html>".encode() for i in range(500)]
    for name, dictionary in (("plain", b""), ("trained", warc.train_dictionary(samples, 2048))):
        assert bool(dictionary) == (name == "trained")
        path = str(tmp_path / name)
        warc.write_archives(warc.mark_revisits(frame), path, dictionary, archive_bytes=1000)
        records = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
        assert {i: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for i, r in records.items()} == expected(frame.toPandas())
        assert bytes(records[7].payload).decode() == rows[-1][2] and records[6].payload is None


def test_no_pages(spark, tmp_path):
    warc.write_archives(warc.mark_revisits(spark.createDataFrame([], PAGES)), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).collect() == []


def test_frames_are_plain_zstandard():
    """Any Zstandard reader can read the archive, and a damaged record is noticed."""
    page = {"page_id": 1, "url": "u", "refers_to": None, "payload_bytes": 3, "payload_digest": hashlib.sha256(b"abc").hexdigest()}
    record = warc.record_header(page) + b"abc\r\n\r\n"
    frame = zstandard.ZstdCompressor(write_checksum=True).compress(record)
    archive = frame + warc.SEPARATOR + frame
    assert list(warc.read_frames(archive)) == [record, record]
    assert warc.parse_record(record)["payload"] == b"abc"
    # Deliberately corrupted records.
    for bad in (record.replace(b"abc", b"abd"), record[:-1], record.replace(b"Content-Length: 3", b"Content-Length: 2"), b"HTTP" + record):
        with pytest.raises(ValueError):
            warc.parse_record(bad)
    with pytest.raises(ValueError):
        list(warc.read_frames(archive + b"junk junk"))
