"""Parse and serialize WARC records, and decode the HTTP responses they may contain."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa

Fields = list[tuple[str, str]]

RECORD_END = b"\r\n\r\n"

_BLANK_LINE = re.compile(rb"\n\r?\n")
_HEADER_FOLD = re.compile(r"\r?\n[ \t]+")
_STATUS_LINE = re.compile(r"(HTTP/[\d.]+) +(\d{3}) *(.*)")
_CHUNK_SIZE = re.compile(rb"\s*([0-9a-fA-F]+)[^\n]*\n")

# HTTP content encodings mapped to Arrow codec names.
_CODECS = {"gzip": "gzip", "x-gzip": "gzip", "br": "brotli", "zstd": "zstd"}


class MalformedRecord(ValueError):
    """Raised when a record cannot be parsed. The message gives the reason."""


class Message(NamedTuple):
    """A WARC record or HTTP response, consisting of a start line, ordered header fields and a body."""

    first_line: str
    fields: Fields
    body: bytes

    def by_name(self) -> dict[str, str]:
        """Return the first value of each header field, keyed by lowercase name."""
        return {name.lower(): value for name, value in reversed(self.fields)}


def parse_record(record: bytes) -> Message:
    if not record.startswith(b"WARC/"):
        raise MalformedRecord("no WARC version line")
    message = parse_message(record)
    length = block_length(message)
    if len(message.body) < length:
        raise MalformedRecord("the block is shorter than its Content-Length")
    return message._replace(body=message.body[:length])


def block_length(header: Message) -> int:
    length = header.by_name().get("content-length", "")
    if not re.fullmatch(r"[0-9]{1,18}", length):
        raise MalformedRecord("no valid Content-Length")
    return int(length)


def format_record(fields: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialize a WARC record, omitting empty fields and adding the block digest and content length."""
    fields = [
        *fields,
        ("WARC-Block-Digest", digest(block)),
        ("Content-Length", str(len(block))),
    ]
    lines = (
        f"{name}: {value}".replace("\r", "%0D").replace("\n", "%0A")
        for name, value in fields
        if value
    )
    return b"".join(
        ["\r\n".join(["WARC/1.1", *lines, "", ""]).encode(), block, RECORD_END]
    )


def digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def digest_matches(expected: str | None, content: bytes) -> bool | None:
    """Verify an ``algorithm:value`` digest in base32 or hex. Return None if it is missing or unsupported."""
    algorithm, _, value = (expected or "").lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, content).digest()
    return value == actual.hex() or value.rstrip("=") == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def parse_response(block: bytes) -> tuple[Message, dict[str, str]]:
    """Parse a record block into an HTTP response and its version, status code and reason phrase."""
    response = parse_message(block)
    if not (status := _STATUS_LINE.fullmatch(response.first_line)):
        raise MalformedRecord("no HTTP status line")
    return response, dict(zip(("Version", "Status", "Reason"), status.groups()))


def decode_body(response: Message, max_bytes: int) -> bytes:
    """Decode the body's transfer and content encodings. Raise if it decompresses to more than ``max_bytes``."""
    headers, body = response.by_name(), response.body
    if "chunked" in headers.get("transfer-encoding", "").lower():
        body = _decode_chunked(body)
    for encoding in reversed(
        headers.get("content-encoding", "").lower().replace(",", " ").split()
    ):
        if body and encoding != "identity":
            body = _decompress(body, encoding, max_bytes)
    return body


def parse_message(content: bytes) -> Message:
    if not (blank_line := _BLANK_LINE.search(content)):
        raise MalformedRecord("a header does not end")
    header_bytes = content[: blank_line.start()]
    try:
        header_text = header_bytes.decode()
    except UnicodeDecodeError:
        header_text = header_bytes.decode("latin-1")
    first_line, *lines = _HEADER_FOLD.sub(" ", header_text).split("\n")
    parts = (line.partition(":") for line in lines)
    fields = [(name.strip(), value.strip()) for name, colon, value in parts if colon]
    return Message(first_line.strip(), fields, content[blank_line.end() :])


def _decode_chunked(body: bytes) -> bytes:
    """Decode chunked transfer encoding.

    Some crawlers dechunk the body but keep the header, so a body without a leading chunk size is returned unchanged.
    """
    chunks, position = [], 0
    while (size_match := _CHUNK_SIZE.match(body, position)) and (
        length := int(size_match[1], 16)
    ):
        position = min(size_match.end() + length, len(body))
        chunks.append(body[size_match.end() : position])
    return b"".join(chunks) if chunks or size_match else body


def _decompress(body: bytes, encoding: str, max_bytes: int) -> bytes:
    if encoding != "deflate" and encoding not in _CODECS:
        raise MalformedRecord(f"unknown content coding {encoding}")
    decompressed = io.BytesIO()
    try:
        if encoding == "deflate":
            window_bits = (
                zlib.MAX_WBITS if body[0] & 0x0F == zlib.DEFLATED else -zlib.MAX_WBITS
            )
            decompressed.write(
                zlib.decompressobj(window_bits).decompress(body, max_bytes + 1)
            )
        else:
            stream = pa.input_stream(pa.py_buffer(body), compression=_CODECS[encoding])
            while decompressed.tell() <= max_bytes and (chunk := stream.read(2**16)):
                decompressed.write(chunk)
    except (OSError, zlib.error) as error:
        raise MalformedRecord(f"the body is not valid {encoding}") from error
    if decompressed.tell() > max_bytes:
        raise MalformedRecord(f"the body unpacks to more than {max_bytes} bytes")
    return decompressed.getvalue()
