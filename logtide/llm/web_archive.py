"""Metadata and plain-text records derived from archived web responses.

Every response record of a web archive gives a ``metadata`` record with the HTTP
status, headers, title and links of the page, and, if it holds text, a
``conversion`` record with the page as plain text.  Both refer to the response by
its record id and keep its address, date and digests; the metadata record also
names its conversion.  New record ids follow from the response's, so that a
repeated run writes the same records.

Defined results: a response that is null, cut off or not HTTP still gives a
metadata record, without status or headers; a response without text content
gives no conversion record; repeated responses give repeated records.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NAMESPACE = uuid.uuid5(uuid.NAMESPACE_URL, "urn:derived-record")
RECORD_SCHEMA = (
    "record_id string, record_type string, refers_to string, concurrent_to string, target_uri string, date string, "
    "content_type string, source_payload_digest string, source_block_digest string, block_digest string, "
    "content_length bigint, block string"
)
FIELDS = {
    "WARC-Type": "record_type",
    "WARC-Record-ID": "record_id",
    "WARC-Refers-To": "refers_to",
    "WARC-Concurrent-To": "concurrent_to",
    "WARC-Target-URI": "target_uri",
    "WARC-Date": "date",
    "WARC-Block-Digest": "block_digest",
    "Content-Type": "content_type",
    "Content-Length": "content_length",
}
HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|title|svg)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
BREAK = re.compile(
    r"</?(?:address|article|aside|blockquote|body|br|dd|div|dl|dt|fieldset|figcaption|figure|footer|form|h[1-6]|header|hr|li|"
    r"main|nav|ol|option|p|pre|section|table|td|th|tr|ul)\b[^>]*>",
    re.I,
)
TAG = re.compile(r"</?[a-zA-Z!?][^>]*>")
TITLE = re.compile(r"<title\b[^>]*>(.*?)</title\s*>", re.S | re.I)
TITLE_END = re.compile("</title", re.I)
CUT_OFF = re.compile(r"<[a-zA-Z/!?]")
LINK = re.compile(r"""<a\s(?:[^>]*?\s)?href\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
CHARSET = re.compile(rb"""charset\s*=\s*["']?\s*([\w.:-]+)""", re.I)


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_response(message: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers and decoded body of an HTTP message; a message without them is all body."""
    if not message.startswith(b"HTTP/"):
        return "", [], message
    head, _, body = message.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    headers = [(n.strip(), v.strip()) for n, sep, v in (x.partition(":") for x in lines) if sep]
    named = {n.lower(): v.lower() for n, v in headers}
    if "chunked" in named.get("transfer-encoding", ""):
        body = _join_chunks(body)
    if named.get("content-encoding") in ("gzip", "x-gzip", "deflate"):
        packed, body = body, _unpack(body, 47)  # with a gzip or zlib header
        if not body and named["content-encoding"] == "deflate":
            body = _unpack(packed, -15)  # some servers send no header
    return status, headers, body


def _unpack(body: bytes, window: int) -> bytes:
    """All that can be read of a compressed body, up to where it is cut off or damaged."""
    parts = []
    while body:
        unpacker = zlib.decompressobj(window)
        try:
            parts.append(unpacker.decompress(body))
        except zlib.error:  # again in single bytes, which keeps what stands before the damage
            unpacker = zlib.decompressobj(window)
            try:
                for i in range(len(body)):
                    parts.append(unpacker.decompress(body[i : i + 1]))
            except zlib.error:
                break
        body = unpacker.unused_data if window > 0 else b""  # gzip bodies can have several members
    return b"".join(parts)


def _join_chunks(body: bytes) -> bytes:
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        try:
            size = int(body[at:end].split(b";")[0], 16)
        except ValueError:
            return body if not parts else b"".join(parts)  # the header was wrong, or the rest is damaged
        if not size:
            break
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size
    return b"".join(parts)


def _decode(body: bytes, content_type: str) -> str:
    found = CHARSET.search(content_type.encode()) or CHARSET.search(body[:1024])
    try:
        return body.decode(found[1].decode() if found else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def plain_text(page: str) -> str:
    """All visible text of a page, one line per block, with white space reduced."""
    page = HIDDEN.sub(" ", page)
    last = page.rfind(">") + 1  # behind it a tag can only be cut off
    page = TAG.sub("", BREAK.sub("\0", page[:last])) + CUT_OFF.split(page[last:], maxsplit=1)[0]
    return "\n".join(line for x in html.unescape(page).split("\0") if (line := " ".join(x.split())))


def links(page: str) -> list[str]:
    """Where the page's links lead; tags are tried once each, so that broken ones cost no more than others."""
    found = (LINK.match(page, tag.start()) for tag in TAG.finditer(page, 0, page.rfind(">") + 1))
    return [html.unescape("".join(x.groups(""))).strip() for x in found if x]


def derive(record_id: str | None, message: bytes | None) -> tuple[tuple[str, str], tuple[str, str] | None]:
    """``(record id, block)`` of the metadata record, and of the conversion record if there is text."""
    status, headers, body = split_response(message or b"")
    content_type = next((v for n, v in headers if n.lower() == "content-type"), "")
    is_text = bool(body) and re.match(r"(text/|application/xhtml)|$", content_type, re.I) is not None
    page = _decode(body, content_type) if is_text else ""
    is_html = is_text and not re.match("text/(?!html)", content_type, re.I)
    text = plain_text(page) if is_html else page
    title = TITLE.search(page) if is_html and TITLE_END.search(page) else None
    lines = [("http-status", status)] if status else []
    lines += [(f"http-header-{n.lower()}", v) for n, v in headers]
    lines += [("title", " ".join(html.unescape(title[1]).split()))] if title else []
    lines += [("outlink", x) for x in links(page)] if is_html else []
    block = "".join(f"{n}: {' '.join(v.split())}\r\n" for n, v in lines)
    new_id = f"<urn:uuid:{uuid.uuid5(NAMESPACE, f'metadata {record_id}')}>"
    conversion = (f"<urn:uuid:{uuid.uuid5(NAMESPACE, f'conversion {record_id}')}>", text) if text.strip() else None
    return (new_id, block), conversion


def derived_records(responses: DataFrame) -> DataFrame:
    """Metadata and conversion records of ``responses(record_id, target_uri, date, payload_digest, block_digest, block)``."""
    names = [x.split()[0] for x in RECORD_SCHEMA.split(", ")]
    schema = pa.schema([(n, pa.int64() if n == "content_length" else pa.string()) for n in names])

    def derived(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 256):
                rows = []
                for source in batch.slice(lo, 256).to_pylist():
                    metadata, conversion = derive(source["record_id"], source["block"])
                    kept = (source["target_uri"], source["date"])
                    digests = (source["payload_digest"], source["block_digest"])
                    for kind, made, other, mime in (
                        ("metadata", metadata, conversion, "application/warc-fields"),
                        ("conversion", conversion, metadata, "text/plain; charset=utf-8"),
                    ):
                        if made:
                            data = made[1].encode("utf-8", "replace")
                            rows.append(
                                (made[0], kind, source["record_id"], other and other[0], *kept, mime, *digests)
                                + (digest(data), len(data), data.decode())
                            )
                columns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    wanted = ("record_id", "target_uri", "date", "payload_digest", "block_digest")
    columns = [F.col(c).cast("string").alias(c) for c in wanted]
    return responses.select(*columns, F.col("block").cast("binary").alias("block")).mapInArrow(derived, RECORD_SCHEMA)


def write_archive(records: DataFrame, path: str) -> None:
    """Write records as gzipped WARC 1.1 files, one per partition."""
    lines = [F.concat(F.lit(f"{field}: "), F.regexp_replace(F.col(c).cast("string"), r"[\r\n]+", " "), F.lit("\r\n")) for field, c in FIELDS.items()]
    for field in ("payload", "block"):
        c = F.col(f"source_{field}_digest")
        lines.append(F.concat(F.lit(f"WARC-Source-{field.title()}-Digest: "), c, F.lit("\r\n")))
    head = F.concat(F.lit("WARC/1.1\r\n"), *(F.coalesce(x, F.lit("")) for x in lines), F.lit("\r\n"))
    records.select(F.concat(head, "block").alias("value")).write.option("lineSep", "\r\n\r\n").text(path, compression="gzip")
