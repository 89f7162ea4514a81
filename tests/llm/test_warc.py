"""Web archives: exact round trips, and members that can be read alone."""

from __future__ import annotations

import gzip
import hashlib
import io

import pytest

from tillsight.llm.warc import _page_id, _record_id, normalised, read_pages, split_members, write_pages

SCHEMA = "page_id long, url string, html string, digest string, file string, salt int"


def test_ids_survive_the_record_id():
    for page_id in (0, 1, -1, 2**62 + 5, 2**63 - 1, -(2**63)):
        assert _page_id(_record_id(page_id)) == page_id


def test_pages_come_back(spark, scratch):
    long = "<p>ünï 漢字 😀\r\n\r\nWARC/1.1\r\n</p>" * 50_000
    shared, short = "x" * 100, "y" * 99
    html = {1: shared, 2: short, 3: shared, 4: None, 5: "", 6: long, 7: short, 8: shared, 9: "\r\n\r\n", 10: long, -3: shared}
    rows = [(i, None if i == 2 else f"http://a.example/ü b\n{i}", text, "x", "x", 1) for i, text in html.items()]
    rows += [(None, "http://a.example/", "left out", "", "", 0), rows[4]]
    archives = write_pages(spark.createDataFrame(rows, SCHEMA).repartition(3), f"{scratch}/streams")
    index = normalised(archives, f"{scratch}/members")
    got = sorted(map(tuple, read_pages(index).select("page_id", "html", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()), key=str)
    want = []
    for i, text in [*html.items(), (5, "")]:
        body = (text or "").encode()
        first = min(j for j, other in html.items() if (other or "") == (text or "")) if len(body) >= 100 else i
        revisit = first != i
        want.append((i, None if revisit else text or "", len(body), hashlib.sha256(body).hexdigest(), "revisit" if revisit else "response", first if revisit else None))
    assert got == sorted(want, key=str)
    for entry in index.collect():
        with open(entry.file.removeprefix("file:"), "rb") as file:
            file.seek(entry.offset)
            record = gzip.decompress(file.read(entry.length))
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n") and entry.record_id.encode() in record


def test_no_pages(spark, scratch):
    pages = spark.createDataFrame([], SCHEMA)
    assert read_pages(normalised(write_pages(pages, f"{scratch}/a"), f"{scratch}/b")).count() == 0


def test_cut_archive_is_an_error():
    # A record made up for the test: it ends before its stated length.
    cut = gzip.compress(b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 50\r\n\r\nshort")
    with pytest.raises(EOFError):
        list(split_members(io.BytesIO(cut), io.BytesIO()))
