"""Derived WARC records: a metadata and a plain-text conversion record for every response.

Both refer to the response's record and carry its address, date and digest. The metadata
record keeps the response's status and headers and lists the page's links; the conversion
record holds the text that a reader sees. Transfer and content encodings are undone first.
A body that is not text, or whose encoding cannot be undone, has a metadata record only.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.html_tree import visible_text
from quarry.sources.tables import spread_for_parsing

RECORD = """warc_type STRING, record_id STRING, refers_to STRING, target_uri STRING, date STRING,
content_type STRING, block_digest STRING, source_digest STRING, header STRING, block STRING"""
_NAMES = re.findall(r"(\w+) STRING", RECORD)
_CHUNK = re.compile(rb"[ \t]*([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_TEXT = re.compile(r"\s*(text/|application/([\w.-]+\+)?(xml|json|javascript)\b)", re.I)


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_response(message: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers and body of an HTTP response; a message without headers is a body."""
    head, mark, body = message.partition(b"\r\n\r\n")
    if not message.startswith(b"HTTP/"):
        return "", [], message
    status, *lines = head.decode("latin-1").split("\r\n")
    headers = [(name.strip(), value.strip()) for name, colon, value in (x.partition(":") for x in lines) if colon]
    return status, headers, body if mark else b""


def _header(headers: list[tuple[str, str]], name: str) -> str:
    return ", ".join(v for n, v in headers if n.lower() == name)


def unchunked(body: bytes) -> bytes:
    """The payload of a chunked body; from where the chunks break off, the rest as it is."""
    parts, at = [], 0
    while size := _CHUNK.match(body, at):
        end = size.end() + int(size[1], 16)
        parts.append(body[size.end():end])
        if end == size.end():
            return b"".join(parts)
        at = end + 2 * (body[end:end + 2] == b"\r\n")
    return b"".join([*parts, body[at:]])


def _inflated(data: bytes, bits: int) -> bytes:
    """All members of a zlib, gzip or raw stream; what there is of one that breaks off."""
    parts = []
    while data:
        member = zlib.decompressobj(bits)
        try:
            parts.append(member.decompress(data))
        except zlib.error:
            if not parts:
                raise
            break  # padding after the last member
        data = member.unused_data
    return b"".join(parts)


def uncompressed(payload: bytes, encodings: str) -> bytes | None:
    """``payload`` with its content encodings undone, the last one first; None if one can't be."""
    for encoding in reversed([e.strip().lower() for e in encodings.split(",") if e.strip()]):
        try:
            if encoding in ("gzip", "x-gzip"):
                payload = _inflated(payload, 31)
            elif encoding == "deflate":  # some servers leave out the zlib header
                zlib_header = len(payload) > 1 and payload[0] & 15 == 8 and int.from_bytes(payload[:2]) % 31 == 0
                payload = _inflated(payload, 15 if zlib_header else -15)
            elif encoding == "zstd":
                payload = zstandard.ZstdDecompressor().decompressobj(read_across_frames=True).decompress(payload)
            elif encoding != "identity":
                return None
        except (zlib.error, zstandard.ZstdError):
            return None
    return payload


def page_source(headers: list[tuple[str, str]], payload: bytes) -> str | None:
    """The payload as characters, or None if it is not text."""
    kind = _header(headers, "content-type")
    data = uncompressed(payload, _header(headers, "content-encoding"))
    if data is None or not (_TEXT.match(kind) if kind.strip() else b"\0" not in data):
        return None
    charset = re.search(r"charset=[\"']?([\w.:-]+)", kind, re.I)
    try:
        return data.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        return data.decode("utf-8", "replace")


def derive(record_id: str | None, target_uri: str | None, date: str | None, message: bytes | None) -> list[dict]:
    """The metadata record of one response and, if its body is text, the conversion record."""
    message = message or b""
    status, headers, body = split_response(message)
    payload = unchunked(body) if "chunked" in _header(headers, "transfer-encoding").lower() else body
    source = page_source(headers, payload)
    text, elements = visible_text(source or "")
    name = f"{record_id} {target_uri}" if record_id or target_uri else f"{date} {digest(message)}"
    line = lambda value: re.sub(r"[\r\n]+", " ", value)
    fields = [("http-status", status), *((f"http-header-{n.lower()}", v) for n, v in headers),
              *(("outlink", link) for e in elements if e.tag == "a" and (link := e.attribute("href")))]
    derived = []
    for kind, content_type, block in (
            ("metadata", "application/warc-fields", "".join(f"{n}: {line(v)}\r\n" for n, v in fields)),
            ("conversion", "text/plain; charset=utf-8", text))[:1 if source is None else 2]:
        data = block.encode("utf-8", "replace")
        own = {"warc_type": kind, "record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {name}')}>",
               "refers_to": record_id, "target_uri": target_uri, "date": date, "content_type": content_type,
               "block_digest": digest(data), "source_digest": digest(payload)}
        named = {"WARC-Type": kind, "WARC-Record-ID": own["record_id"], "WARC-Refers-To": record_id, "WARC-Target-URI": target_uri,
                 "WARC-Date": date, "WARC-Block-Digest": own["block_digest"], "WARC-Source-Payload-Digest": own["source_digest"],
                 "Content-Type": content_type, "Content-Length": str(len(data))}
        own["header"] = "WARC/1.1\r\n" + "".join(f"{n}: {line(v)}\r\n" for n, v in named.items() if v is not None) + "\r\n"
        derived.append(own | {"block": data.decode()})
    return derived


def derive_records(responses: DataFrame) -> DataFrame:
    """Derived records of every response (record_id, target_uri, date, message BINARY).

    ``header`` and ``block`` joined, and two line ends after them, are a record as WARC
    files hold it. Text gives two records, other bodies the metadata record alone. A null
    message is an empty text, nulls in the other columns leave the field out, and further
    columns are not read. Record ids depend on the response's id and address, or without
    both on its date and message, so a rerun gives the same records. The source digest is
    that of the payload: without transfer encoding, but compressed if it was.
    """
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                rows = [r for x in zip(*(c.to_pylist() for c in batch.slice(start, 500).columns)) for r in derive(*x)]
                yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], pa.string()) for n in _NAMES], _NAMES)

    source = responses.select("record_id", "target_uri", F.col("date").cast("string").alias("date"), "message")
    return spread_for_parsing(source).mapInArrow(convert, RECORD)
