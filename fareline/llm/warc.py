"""Derivative web-archive records: for every response record a metadata record
and, where its body is text, a plain-text conversion record that refer back to it.

Records are rows of ``headers`` (their named fields), ``block`` (the bytes after
the headers) and ``type``. `serialised` gives the bytes of a record in a WARC/1.1
file, which may be concatenated, and `parse_record` reads them.
"""

from __future__ import annotations

import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORD = "type string, headers map<string,string>, block binary"

#: Bodies that unpack to more than this are not read; Spark values end at 2 GB.
LARGEST_BODY = 1 << 30
#: Source headers that the derived records have under their own or another name.
CARRIED = ("WARC-Target-URI", "WARC-Date", "WARC-Warcinfo-ID")
RENAMED = ("WARC-Record-ID", "WARC-Payload-Digest", "WARC-Block-Digest")

_CHARSET = re.compile(r"charset=[\"']?([\w.:-]+)", re.I)
_TITLE, _TITLE_END = re.compile(r"<title[^>]*>", re.I), re.compile(r"</title\s*>", re.I)
_ANCHOR, _HREF = re.compile(r"<a\s([^>]*)>", re.I), re.compile(r"(?<![\w-])href\s*=\s*", re.I)
_BARE_VALUE = re.compile(r"[^\s>]*")
_UNSEEN = re.compile(r"<!--.*?(?:-->|$)|<(script|style|noscript|template|head|title)\b.*?(?:</\1\s*>|$)", re.I | re.S)
_TAG = re.compile(r"<(?:/?([a-zA-Z][a-zA-Z0-9]*)|[/!?])[^>]*>")
_BLANKS = re.compile(r"[^\S\n]+")
#: Elements that start a line of their own.
_BLOCKS = set(
    "p div br li ul ol h1 h2 h3 h4 h5 h6 tr table section article header footer nav aside main blockquote pre hr dd dt".split()
)


def _to_last_tag(page: str) -> str:
    """The page up to its last ``>``. There every tag that opens also ends, so a
    search for tags reads each character once, however broken the page is."""
    return page[: page.rfind(">") + 1]


def page_text(page: str) -> str:
    """The visible text of an HTML page, a line per block of text."""
    page = _UNSEEN.sub(" ", page)
    tagged = _to_last_tag(page)
    seen = _TAG.sub(lambda tag: "\n" if (tag[1] or "").lower() in _BLOCKS else "", tagged) + page[len(tagged) :]
    lines = (_BLANKS.sub(" ", line).strip() for line in html.unescape(seen).split("\n"))
    return "\n".join(line for line in lines if line)


def page_title(page: str) -> str | None:
    """The text of the first title element, if it ends."""
    start = _TITLE.search(_to_last_tag(page))
    end = start and _TITLE_END.search(page, start.end())
    return html.unescape(page[start.end() : end.start()]) if end else None


def page_links(page: str) -> Iterator[str]:
    """The addresses that a page's links name, in order."""
    for tag in _ANCHOR.finditer(_to_last_tag(page)):
        named = _HREF.search(tag[1])
        if named:
            start = tag.start(1) + named.end()
            quote = page[start]
            end = page.find(quote, start + 1) if quote in "\"'" else -1
            yield html.unescape(page[start + 1 : end] if end >= 0 else _BARE_VALUE.match(page, start)[0])


def http_message(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """The status line, headers in order (names in lower case, repeated ones each
    time) and body of an HTTP response; a block without a blank line is all body."""
    head, blank, body = block.partition(b"\r\n\r\n")
    if not blank or not head.startswith(b"HTTP/"):
        return "", [], block
    status, *lines = head.decode("latin-1").split("\r\n")
    return status, [(name.strip().lower(), value.strip()) for name, _, value in (line.partition(":") for line in lines)], body


def _joined_chunks(body: bytes) -> bytes:
    """A body sent in chunks, put together; one that is not, as it is."""
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        try:
            size = int(body[at:end].partition(b";")[0], 16)
        except ValueError:
            return body
        if size <= 0:
            break
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size
    return b"".join(parts) if parts else body


def _unpacked(body: bytes, coding: str) -> bytes | None:
    """The body without its content coding; None if it can't be read."""
    if coding in ("", "identity"):
        return body
    if coding not in ("gzip", "x-gzip", "deflate"):
        return None
    for window in (47, -15):  # gzip or zlib by their header, or raw deflate
        try:
            unpacking = zlib.decompressobj(window)
            data = unpacking.decompress(body, LARGEST_BODY)
            return None if unpacking.unconsumed_tail else data
        except zlib.error:
            continue
    return None


def readable(headers: list[tuple[str, str]], body: bytes) -> tuple[str, str] | None:
    """The media type and the text of a response's body; None where it is not text
    or can't be unpacked. A response that names no type counts as an HTML page."""
    of = dict(headers)
    media = of.get("content-type", "").partition(";")[0].strip().lower() or "text/html"
    if not media.startswith("text/") and media not in ("application/xhtml+xml", "application/xml", "application/json"):
        return None
    if "chunked" in of.get("transfer-encoding", "").lower():
        body = _joined_chunks(body)
    data = _unpacked(body, of.get("content-encoding", "").strip().lower())
    if data is None:
        return None
    named = _CHARSET.search(of.get("content-type", "")) or _CHARSET.search(data[:2048].decode("latin-1"))
    try:
        return media, data.decode(named[1] if named else "utf-8", "replace")
    except (LookupError, UnicodeError):  # a name that is unknown, or no text encoding
        return media, data.decode("utf-8", "replace")


def _digest(data: bytes) -> str:
    return "sha256:" + hashlib.sha256(data).hexdigest()


def _record(kind: str, source: dict[str, str], block: bytes, content_type: str) -> dict:
    """A record of a kind that refers to its source. Its id follows from the
    source's, so that a repeated run gives the same records."""
    refers_to = source.get("WARC-Record-ID", "")
    headers = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {refers_to}')}>",
        "WARC-Refers-To": refers_to,
        "WARC-Block-Digest": _digest(block),
        "Content-Type": content_type,
        "Content-Length": str(len(block)),
    }
    headers |= {name: source[name] for name in CARRIED if source.get(name)}
    return {"type": kind, "headers": headers, "block": block}


def derived(source: dict[str, str], block: bytes) -> list[dict]:
    """The metadata record of a response and, if its body is text, the conversion.

    The metadata lists the source's digests and other headers, HTTP status and
    headers, and an HTML page's title and links. The conversion holds the text in
    UTF-8: what is visible of an HTML page, any other text as it is.
    """
    status, http_headers, body = http_message(block)
    media, text = readable(http_headers, body) or ("", None)
    fields = [("source-payload-digest", source.get("WARC-Payload-Digest") or _digest(body)), ("source-block-digest", source.get("WARC-Block-Digest") or _digest(block))]
    fields += [(f"source-header-{name.lower()}", value) for name, value in source.items() if name not in (*CARRIED, *RENAMED)]
    fields += [("http-status", status)] * bool(status) + [(f"http-header-{name}", value) for name, value in http_headers]
    if media in ("text/html", "application/xhtml+xml"):
        title = page_title(text)
        fields += [("title", title)] if title is not None else []
        for address in page_links(text):
            try:
                fields.append(("outlink", urljoin(source.get("WARC-Target-URI", ""), address)))
            except ValueError:
                fields.append(("outlink", address))
        text = page_text(text)
    lines = "".join(f"{name}: {' '.join(value.split())}\r\n" for name, value in fields)
    records = [_record("metadata", source, lines.encode("utf-8", "replace"), "application/warc-fields")]
    return records if text is None else [*records, _record("conversion", source, text.encode("utf-8", "replace"), "text/plain; charset=utf-8")]


def derive_records(responses: DataFrame) -> DataFrame:
    """A metadata record for every response record, then a conversion record if
    its body is text.

    ``responses`` has ``headers`` and ``block`` as above; other columns are left
    out. Null headers count as none and a null block as an empty page; repeated
    responses give repeated records with the same ids. Pages of any length are read
    whole, in time that grows with their length. An empty table gives no records.
    """

    @F.pandas_udf(f"array<struct<{RECORD.replace(' ', ':').replace(',:', ',')}>>")
    def both(headers: pd.Series, blocks: pd.Series) -> pd.Series:
        return pd.Series([derived({k: v or "" for k, v in dict(of or {}).items()}, bytes(block or b"")) for of, block in zip(headers, blocks, strict=True)])

    return responses.select(F.inline(both("headers", "block")))


def serialised(records: DataFrame) -> DataFrame:
    """The bytes of each record in a WARC/1.1 file, as ``record``."""

    @F.pandas_udf("binary")
    def written(headers: pd.Series, blocks: pd.Series) -> pd.Series:
        fields = headers.map(lambda of: "".join(f"{name}: {value}\r\n" for name, value in dict(of).items()).encode())
        return pd.Series([b"WARC/1.1\r\n" + head + b"\r\n" + bytes(block) + b"\r\n\r\n" for head, block in zip(fields, blocks, strict=True)])

    return records.select(written("headers", "block").alias("record"))


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """The headers and the block of the first record in a WARC file's bytes."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = {name: value.strip() for name, _, value in (line.partition(":") for line in head.decode().split("\r\n")[1:])}
    return headers, rest[: int(headers["Content-Length"])]
