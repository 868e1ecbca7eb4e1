"""Derived web-archive records: metadata and plain text from stored responses."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from bazaar.llm.html_blocks import html_blocks

DERIVED = T.StructType(
    [
        T.StructField("record_id", T.StringType()),
        T.StructField("record_type", T.StringType()),
        T.StructField("refers_to", T.StringType()),
        T.StructField("target_uri", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("block_digest", T.StringType()),
        T.StructField("source_digest", T.StringType()),
        T.StructField("record", T.BinaryType()),
    ]
)
BATCH_RECORDS = 256
CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)
CHUNK_SIZE = re.compile(rb"[ \t]*([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
LINK = re.compile(r"<a\s[^>]*?href\s*=\s*[\"']([^\"'>]+)", re.I)
TITLE = re.compile(r"<title\b[^>]*>(.*?)</title", re.I | re.S)


def digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def headers_of(block: bytes) -> tuple[str, dict[str, str], bytes]:
    """The first line, the named fields and the rest of a record or an HTTP message.
    Names are in lower case; a folded line continues the field before it."""
    head, _, rest = block.partition(b"\r\n\r\n")
    first, *lines = re.sub(rb"\r\n[ \t]+", b" ", head).split(b"\r\n")
    fields = (line.decode("utf-8", "replace").partition(":") for line in lines)
    return first.decode("utf-8", "replace"), {name.strip().lower(): value.strip() for name, _, value in fields}, rest


def build_record(fields: dict[str, str], block: bytes) -> bytes:
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.0\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def _unchunked(body: bytes) -> bytes:
    parts, at = [], 0
    while found := CHUNK_SIZE.match(body, at):
        size = int(found[1], 16)
        parts.append(body[found.end() : found.end() + size])
        at = found.end() + size
        if not size or at >= len(body):
            return b"".join(parts)
        if body[at : at + 2] != b"\r\n":
            break
        at += 2
    return b"".join(parts) if parts and at == len(body) else body


def _inflated(body: bytes, window_bits: int) -> bytes | None:
    """All members of a compressed body, or None if it isn't one. A body that was cut off gives what it has."""
    parts, rest = [], body
    while rest:
        member = zlib.decompressobj(window_bits)
        try:
            parts.append(member.decompress(rest))
        except zlib.error:
            break
        rest = member.unused_data
    return b"".join(parts) if parts else None


def decoded_payload(payload: bytes, http: dict[str, str]) -> bytes:
    """The payload without the transfer and content encodings that its headers name: chunked, gzip and deflate.

    Some archives store bodies decoded, but keep the headers. Those are left as they are, as are other encodings.
    """
    named = f"{http.get('content-encoding', '')},{http.get('transfer-encoding', '')}"
    for coding in reversed([name.strip().lower() for name in named.split(",")]):
        if coding == "chunked":
            payload = _unchunked(payload)
        elif coding in ("gzip", "x-gzip", "deflate"):
            inflated = _inflated(payload, zlib.MAX_WBITS | 32)
            if inflated is None and coding == "deflate":  # some servers leave out the zlib header
                inflated = _inflated(payload, -zlib.MAX_WBITS)
            payload = payload if inflated is None else inflated
    return payload


def page_source(content: bytes, content_type: str) -> str | None:
    """An HTML or text payload decoded by the charset that its header or its first lines name; None for other types."""
    kind = content_type.partition(";")[0].strip().lower()
    if kind and not kind.startswith("text/") and "html" not in kind:
        return None
    named = CHARSET.search(content_type) or CHARSET.search(content[:1024].decode("latin-1"))
    try:
        return content.decode(named[1] if named else "utf-8", "replace")
    except LookupError:
        return content.decode("utf-8", "replace")


def derive(record: bytes) -> list[tuple]:
    """The metadata record and, for text, the conversion record of one response; empty for other records."""
    _, source, rest = headers_of(record)
    source_id = source.get("warc-record-id")
    if source.get("warc-type") != "response" or not source_id:
        return []
    length = source.get("content-length", "")
    status, http, payload = headers_of(rest[: int(length)] if length.isdigit() else rest)
    uri, date = source.get("warc-target-uri", ""), source.get("warc-date", "")
    payload_digest = source.get("warc-payload-digest") or digest(payload)
    content = decoded_payload(payload, http)
    page = page_source(content, http.get("content-type", ""))

    notes = [("source-status", status), ("source-payload-digest", payload_digest)]
    notes += [(f"source-header-{name}", value) for name, value in http.items()]
    if page is not None:
        notes += [("title", " ".join(unescape(found).split())) for found in TITLE.findall(page)[:1]]
        notes += [("outlink", " ".join(unescape(link).split())) for link in LINK.findall(page)]
    derived = [("metadata", "application/warc-fields", "".join(f"{name}: {value}\r\n" for name, value in notes))]
    if page is not None:
        plain = http.get("content-type", "").partition(";")[0].strip().lower() == "text/plain"
        # the visible text, one block a line
        text = page if plain else "\n".join(block.text for block in html_blocks(page))
        derived.append(("conversion", "text/plain; charset=utf-8", text))

    out = []
    for kind, content_type, body in derived:
        block = body.encode("utf-8", "replace")
        record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} of {source_id}')}>"
        fields = {
            "WARC-Type": kind,
            "WARC-Record-ID": record_id,
            "WARC-Refers-To": source_id,
            "WARC-Target-URI": uri,
            "WARC-Date": date,
            "WARC-Block-Digest": digest(block),
            "Content-Type": content_type,
        }
        whole = build_record(fields, block)
        out.append((record_id, kind, source_id, uri, date, fields["WARC-Block-Digest"], payload_digest, whole))
    return out


def derive_records(responses: DataFrame, record_col: str = "record") -> DataFrame:
    """Metadata and conversion records for every response in ``record_col``, a whole WARC record as bytes.

    Both refer to the response by its id and keep its address and date. The metadata record also keeps the
    response's HTTP status, headers and payload digest, and lists the page's title and links. The conversion record
    holds the visible text, compressed and chunked payloads being decoded first; responses that aren't text get none. Ids of derived records follow from the
    response's id, so a repeated run gives the same records, as do repeated responses. Null and
    empty records, and those of other types, give nothing.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, len(batch), BATCH_RECORDS):
                rows = [row for record in batch[0][lo : lo + BATCH_RECORDS].to_pylist() if record for row in derive(record)]
                columns = zip(*rows) if rows else [[] for _ in DERIVED]
                types = [pa.string()] * (len(DERIVED) - 1) + [pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=DERIVED.names)

    return responses.select(record_col).mapInArrow(run, DERIVED)
