"""Derived records read back from their WARC text form."""

import gzip
import zlib

import pytest
import zstandard

from quarry.llm.warc_derivatives import derive, derive_records, digest


def test_round_trip(spark):
    body = "<title>t</title><p>Käse <a href='/x'>link</a>".encode("latin-1")
    message = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\nX-A: b\r\n\r\n" + body
    rows = [("<urn:uuid:1>", "http://a.example/", "2026-01-01T00:00:00Z", bytearray(message)), (None, None, None, None),
            ("<urn:uuid:2>", "http://b.example/", None, bytearray(b"no header"))]
    derived = derive_records(spark.createDataFrame(rows, "record_id STRING, target_uri STRING, date STRING, message BINARY")).collect()
    assert len(derived) == 6 and len({r.record_id for r in derived}) == 6
    for record in derived:
        raw = (record.header + record.block).encode()
        head, _, block = raw.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        assert int(fields["Content-Length"]) == len(block)
        assert fields["WARC-Block-Digest"] == digest(block)
        assert fields.get("WARC-Refers-To") == record.refers_to
    metadata, text = (next(r for r in derived if r.refers_to == "<urn:uuid:1>" and r.warc_type == k) for k in ("metadata", "conversion"))
    assert text.block == "t\nKäse link"
    assert metadata.block.split("\r\n")[:-1] == ["http-status: HTTP/1.1 200 OK", "http-header-content-type: text/html; charset=latin-1",
                                                 "http-header-x-a: b", "outlink: /x"]
    assert metadata.source_digest == digest(body)


PAGE = b"<title>t</title><p>" + b"some text " * 300


def chunked(data, size=100):
    parts = [data[i:i + size] for i in range(0, len(data), size)]
    return b"".join(b"%x;ext=1\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\nTrailer: x\r\n\r\n"


def response(body, *headers):
    return "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body


def raw_deflate(data):
    packer = zlib.compressobj(wbits=-15)
    return packer.compress(data) + packer.flush()


@pytest.mark.parametrize("encoding, pack", [
    ("gzip", gzip.compress), ("x-gzip", lambda d: gzip.compress(d[:50]) + gzip.compress(d[50:]) + b"\0\0"), ("deflate", zlib.compress),
    ("deflate", raw_deflate), ("zstd", zstandard.compress), ("identity", bytes), ("deflate, gzip", lambda d: gzip.compress(zlib.compress(d)))])
def test_encodings_are_undone(encoding, pack):
    plain = derive("r", "u", None, response(PAGE, "Content-Type: text/html"))
    packed = pack(PAGE)
    for body, more in ((packed, []), (chunked(packed), ["Transfer-Encoding: chunked"])):
        metadata, text = derive("r", "u", None, response(body, "Content-Type: text/html", f"Content-Encoding: {encoding}", *more))
        assert text["block"] == plain[1]["block"] and len(text["block"]) > 2900
        assert metadata["source_digest"] == digest(packed)


def test_bodies_that_are_not_text_have_metadata_only():
    kinds = lambda *response_parts: [r["warc_type"] for r in derive("r", "u", None, response(*response_parts))]
    assert kinds(PAGE, "Content-Type: image/png") == ["metadata"]
    assert kinds(b"\x89PNG\0\0") == ["metadata"]
    assert kinds(PAGE, "Content-Encoding: unknown") == ["metadata"]
    assert kinds(PAGE, "Content-Encoding: gzip") == ["metadata"]
    assert kinds(PAGE, "Content-Type: application/xhtml+xml") == ["metadata", "conversion"]
    assert kinds(b"") == ["metadata", "conversion"]


def test_broken_chunks_and_streams_keep_what_is_there():
    texts = [derive("r", "u", None, response(*x))[1]["block"] for x in (
        (b"<p>stored without chunks", "Transfer-Encoding: chunked"), (b"5\r\nab", "Transfer-Encoding: chunked"),
        (gzip.compress(PAGE)[:-12], "Content-Encoding: gzip"))]
    assert texts[:2] == ["stored without chunks", "ab"] and texts[2].startswith("t\nsome text")


def test_responses_without_id_and_address_differ():
    ids = {r["record_id"] for body in (b"a", b"b") for r in derive(None, None, None, response(body))}
    assert len(ids) == 4
