"""Test WARC processing. All pages, hosts and cookies are synthetic, and some records are deliberately corrupted."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import time
import zlib

import pyarrow as pa
import pytest

from starloom.llm.warc.derivatives import derive_records
from starloom.llm.warc.files import build_derivatives, read_warc, write_warc
from starloom.llm.warc.pages import parse_page
from starloom.session import create_small_df
from tests.llm.corpus import generate_text, with_conflicting_columns

PAGE = (
    '<!DOCTYPE html><html><head><meta name="description" content="a &amp; b"><title> Café  menu </title>'
    '<style>p{}</style><script src="/a.js">var t="</p>";</script></head><body><!-- <p>ad</p> -->'
    "<ul><li><A title='1 > 0' HREF=/one>First <b>link</b></A></li></ul>"
    "<p>Tea &lt; <i>cof</i>fee,\n  1 < 2<br>next<table><tr><td>a<td>b</table>"
)
PAGE_TEXT = "Café menu\nFirst link\nTea < coffee, 1 < 2\nnext\na b"


def sha1(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def record(name: str, block: bytes, *headers: str, kind: str = "response") -> bytes:
    lines = [
        "WARC/1.0",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <urn:test:{name}>",
        "WARC-Date: 2024-02-03T04:05:06Z",
        f"WARC-Target-URI: https://example.org/{name}",
        *headers,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def build_http_response(body: bytes, *headers: str, status: str = "200 OK") -> bytes:
    return "\r\n".join([f"HTTP/1.1 {status}", *headers]).encode() + b"\r\n\r\n" + body


def parse_and_verify_record(raw_record: bytes) -> tuple[dict[str, str], str]:
    """Return a WARC record's headers and content after verifying its length and digest."""
    raw_headers, _, rest = bytes(raw_record).partition(b"\r\n\r\n")
    headers = dict(
        line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:]
    )
    block = rest[:-4]
    assert (int(headers["Content-Length"]), headers["WARC-Block-Digest"]) == (
        len(block),
        sha1(block),
    )
    assert rest.endswith(b"\r\n\r\n")
    return headers, block.decode()


def as_records(spark, records):
    return with_conflicting_columns(
        create_small_df(spark, [(content,) for content in records], "record binary")
    )


def test_derived_records_reference_source_and_preserve_headers_and_digests(spark):
    block = build_http_response(
        PAGE.encode(),
        "Content-Type: text/html",
        "Set-Cookie: a=1",
        "Set-Cookie: b=2",
        "X-Long: a\r\n b",
    )
    source = record(
        "menu", block, f"WARC-Block-Digest: {sha1(block)}", "WARC-IP-Address: 192.0.2.1"
    )
    conversion, metadata = (
        derive_records(as_records(spark, [source])).orderBy("warc_type").collect()
    )

    for row in (conversion, metadata):
        headers, _ = parse_and_verify_record(row.record)
        assert (headers["WARC-Type"], headers["WARC-Record-ID"]) == (
            row.warc_type,
            row.record_id,
        )
        assert headers["WARC-Refers-To"] == row.refers_to == "<urn:test:menu>"
        assert (
            headers["WARC-Target-URI"] == row.target_uri == "https://example.org/menu"
        )
        assert (row.source_block_digest, row.source_payload_digest) == (
            sha1(block),
            sha1(PAGE.encode()),
        )
        assert row.source_intact and row.problem is None
    assert parse_and_verify_record(conversion.record)[1] == PAGE_TEXT

    headers, content = parse_and_verify_record(metadata.record)
    envelope = json.loads(content)["Envelope"]
    response = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert headers["WARC-Concurrent-To"] == conversion.record_id != metadata.record_id
    assert envelope["WARC-Header-Metadata"]["WARC-IP-Address"] == "192.0.2.1"
    assert response["Headers"] == {
        "Content-Type": "text/html",
        "Set-Cookie": ["a=1", "b=2"],
        "X-Long": "a b",
    }
    assert response["HTML-Metadata"] == {
        "Head": {
            "Title": "Café menu",
            "Metas": [{"name": "description", "content": "a & b"}],
        },
        "Links": [
            {"path": "SCRIPT@/src", "url": "/a.js"},
            {"path": "A@/href", "url": "/one", "text": "First link"},
        ],
    }


def test_decodes_http_encodings_and_charsets(spark):
    body = "<p>é".encode()
    gzipped = gzip.compress("<p>é".encode())
    chunks = b"5;x=1\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (
        gzipped[:5],
        len(gzipped) - 5,
        gzipped[5:],
    )
    blocks = [
        build_http_response(
            chunks, "Transfer-Encoding: chunked", "content-encoding: GZIP"
        ),
        build_http_response(body, "Transfer-Encoding: chunked"),
        build_http_response(zlib.compress(body), "Content-Encoding: deflate"),
        build_http_response(
            zlib.compress(body, wbits=-15), "Content-Encoding: deflate"
        ),
        build_http_response(
            pa.compress(body, "brotli", asbytes=True), "Content-Encoding: br"
        ),
        build_http_response(b"<p>\xe9", "Content-Type: text/html; charset=ISO-8859-1"),
        build_http_response(b'<meta charset="windows-1252"><p>\xe9'),
        build_http_response("<p>é".encode("utf-16")),
        build_http_response(body, "Content-Type: text/html; charset=nonsense"),
        build_http_response("é".encode(), "Content-Type: text/plain"),
    ]
    derived = derive_records(
        as_records(spark, [record(str(i), block) for i, block in enumerate(blocks)])
    )
    texts = [
        parse_and_verify_record(row.record)[1]
        for row in derived.where("warc_type = 'conversion'").collect()
    ]
    assert texts == ["é"] * len(blocks)


def test_handles_malformed_and_unsupported_records(spark):
    records = [
        None,
        b"",
        record("cut", build_http_response(b"<p>text"))[:-9],
        record("request", b"GET / HTTP/1.1\r\n\r\n", kind="request"),
        record("image", build_http_response(b"\x89PNG", "Content-Type: image/png")),
        record("missing", build_http_response(b"<p>gone", status="404 Not Found")),
        record("dns", b"20240203\nexample.org. 60 IN A 192.0.2.1\n\n"),
        record("broken", build_http_response(b"not gzip", "Content-Encoding: gzip")),
        record(
            "bomb",
            build_http_response(gzip.compress(b"a" * 10**6), "Content-Encoding: gzip"),
        ),
        record(
            "altered", build_http_response(b""), f"WARC-Block-Digest: {sha1(b'other')}"
        ),
    ]
    rows = derive_records(as_records(spark, records), max_entity_bytes=1000).collect()
    assert [
        (row.refers_to, row.warc_type, row.source_intact, row.problem) for row in rows
    ] == [
        (None, None, None, "no WARC version line"),
        (None, None, None, "no WARC version line"),
        (None, None, None, "the block is shorter than its Content-Length"),
        ("<urn:test:image>", "metadata", None, None),
        ("<urn:test:missing>", "metadata", None, None),
        ("<urn:test:dns>", "metadata", None, "no HTTP status line"),
        ("<urn:test:broken>", "metadata", None, "the body is not valid gzip"),
        (
            "<urn:test:bomb>",
            "metadata",
            None,
            "the body unpacks to more than 1000 bytes",
        ),
        ("<urn:test:altered>", "metadata", False, None),
        ("<urn:test:altered>", "conversion", False, None),
    ]
    assert parse_and_verify_record(rows[-1].record)[1] == ""


def test_long_page_conversion_is_complete_and_deterministic(spark):
    text = generate_text(1, 400_000)
    rows = derive_records(
        as_records(
            spark, [record("long", build_http_response(f"<p>{text}".encode()))] * 2
        )
    ).collect()
    assert rows[:2] == rows[2:]
    assert parse_and_verify_record(rows[1].record)[1] == text


def test_empty_input_returns_no_rows(spark):
    assert derive_records(as_records(spark, [])).count() == 0


@pytest.mark.parametrize(
    "markup",
    ["<a ", "<!--", "<script>", '<a b="', "<", "<a href=x>y", "&#99999999", "<a b "],
)
def test_parses_unclosed_markup_in_linear_time(markup):
    start = time.process_time()
    parse_page(markup * 100_000)
    assert time.process_time() - start < 5


def test_builds_wat_and_wet_files_from_crawl(spark, tmp_path):
    records = [
        record(str(i), build_http_response(f"<p>page {i}\nWARC/1.0\r\n\r\n".encode()))
        for i in range(6)
    ]
    crawl_dir = tmp_path / "a crawl"
    output_dir = tmp_path / "derived"
    assert write_warc(as_records(spark, [*records[:3], None]), str(crawl_dir)) == 3
    (crawl_dir / "plain.warc").write_bytes(
        b"stray bytes\n" + records[3] + records[4][:-12]
    )
    (crawl_dir / "cut.warc.gz").write_bytes(
        gzip.compress(records[5]) + gzip.compress(records[4])[:-30]
    )
    assert {*records} - {
        bytes(row.record or b"") for row in read_warc(spark, str(crawl_dir)).collect()
    } == {records[4]}

    build_derivatives(spark, str(crawl_dir), str(output_dir))
    texts = [
        parse_and_verify_record(row.record)[1]
        for row in read_warc(spark, str(output_dir / "wet")).collect()
    ]
    assert sorted(texts) == [f"page {i} WARC/1.0" for i in (0, 1, 2, 3, 5)]
    assert read_warc(spark, str(output_dir / "wat")).count() == 5
    assert (
        spark.read.parquet(str(output_dir / "index"))
        .where("problem IS NOT NULL")
        .count()
        == 2
    )
    with pytest.raises(FileExistsError):
        write_warc(as_records(spark, records), str(crawl_dir))
