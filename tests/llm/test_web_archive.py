"""Derivative records of responses made up for the test: headers, encodings and
broken pages."""

from __future__ import annotations

import gzip
import time
import zlib

import pytest

from fareline.llm.warc import derive_records, derived, page_links, page_text, page_title

HTML = "<title>A &amp; B</title><p>one<br>two <b>three</b>"


def message(body: bytes, *headers: str) -> bytes:
    return "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body


def text_of(body: bytes, *headers: str) -> str | None:
    records = derived({"WARC-Record-ID": "<urn:uuid:1>"}, message(body, *headers))
    return records[1]["block"].decode() if len(records) > 1 else None


def test_all_source_headers_survive():
    source = {"WARC-Record-ID": "<urn:uuid:1>", "WARC-Type": "response", "WARC-IP-Address": "192.0.2.1", "WARC-Date": "2024-05-01T00:00:00Z"}
    metadata, conversion = derived(source, message(HTML.encode(), "Set-Cookie: a=1", "Set-Cookie: b=2", "Content-Type: text/html"))
    lines = metadata["block"].decode().split("\r\n")
    assert [x for x in lines if "set-cookie" in x] == ["http-header-set-cookie: a=1", "http-header-set-cookie: b=2"]
    assert {"source-header-warc-ip-address: 192.0.2.1", "source-header-warc-type: response", "title: A & B"} <= set(lines)
    assert metadata["headers"]["WARC-Date"] == conversion["headers"]["WARC-Date"] == source["WARC-Date"]
    assert metadata["headers"]["WARC-Refers-To"] == conversion["headers"]["WARC-Refers-To"] == "<urn:uuid:1>"


def test_bodies_are_unpacked_and_only_text_becomes_text():
    page, want = HTML.encode(), "one\ntwo three"
    raw = zlib.compressobj(wbits=-15)
    chunked = b"5\r\n" + page[:5] + b"\r\n%x;x=y\r\n" % len(page[5:]) + page[5:] + b"\r\n0\r\n\r\n"
    assert text_of(page) == text_of(gzip.compress(page), "Content-Encoding: gzip") == text_of(zlib.compress(page), "Content-Encoding: deflate") == want
    assert text_of(raw.compress(page) + raw.flush(), "Content-Encoding: deflate") == text_of(chunked, "Transfer-Encoding: chunked") == want
    assert text_of("a < b\n café".encode("latin-1"), "Content-Type: text/plain; charset=latin-1") == "a < b\n café"
    assert text_of(page, "Content-Type: text/html; charset=none-such") == text_of(page, "Content-Type: text/html; charset=hex") == want
    assert text_of(b"\x89PNG", "Content-Type: image/png") is None
    assert text_of(page, "Content-Encoding: br") is text_of(page, "Content-Encoding: gzip") is None


def test_links():
    page = "<a class=x href='/a?b=1&amp;c'>1</a><A\nHREF = \"x>y\">2</a><a href=plain>3</a><a data-href=no>4</a><a href>5</a><abbr href=no><a href=\"open"
    assert list(page_links(page)) == ["/a?b=1&c", "x>y", "plain"]
    assert list(page_links("<a href=>x</a><a href=\"unclosed>y</a>")) == ["", '"unclosed']


@pytest.mark.parametrize("part", ["<title>", "<a ", "<a href=\"", "<a href='x", "<", "</p", "<!--", "<script", "<a <p>", "</title ", "&", "<a href= "])
def test_broken_pages_take_seconds(part):
    page, began = part * (5_000_000 // len(part)), time.monotonic()
    for broken in (page, page + ">"):
        page_title(broken), page_text(broken), sum(1 for _ in page_links(broken))
    assert time.monotonic() - began < 30


def test_empty_table_and_other_columns(spark):
    rows = spark.createDataFrame([({"WARC-Type": "response"}, None, "x")], "headers map<string,string>, block binary, type string")
    assert [r.type for r in derive_records(rows).collect()] == ["metadata", "conversion"]
    assert derive_records(rows.limit(0)).count() == 0
