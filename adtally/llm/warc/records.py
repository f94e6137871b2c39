"""Parse and serialize WARC records (ISO 28500)."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

GZIP_MAGIC = b"\x1f\x8b"
# The zlib ``wbits`` value for reading and writing gzip members.
GZIP_WBITS = 31
SEPARATOR = b"\r\n\r\n"
_MAX_HEADER_BYTES = 16 << 20
_CHUNK_BYTES = 1 << 20


class MalformedWarcError(ValueError):
    """Raised when a stream contains an invalid or truncated WARC record."""


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase base32, following WARC convention."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items()),
        f"Content-Length: {len(block)}",
    ]
    return b"".join(["\r\n".join(lines).encode(), SEPARATOR, block, SEPARATOR])


def read_header(stream: BinaryIO) -> bytes:
    """Read the next record's header, skipping leading blank lines. Return empty bytes at the end of the stream."""
    header = bytearray()
    while line := stream.readline(_MAX_HEADER_BYTES):
        is_blank = line in (b"\r\n", b"\n")
        if header or not is_blank:
            header += line
            if not header.startswith(b"WARC/") or len(header) > _MAX_HEADER_BYTES:
                raise MalformedWarcError("no record begins where the previous one ends")
            if is_blank:
                return bytes(header)
    if header:
        raise MalformedWarcError("the stream ends inside a record's head")
    return b""


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse a record header into a dict keyed by lowercase field name."""
    lines = (
        header.decode(errors="replace")
        .replace("\r\n", "\n")
        .replace("\n ", " ")
        .replace("\n\t", " ")
        .split("\n")
    )
    return {
        name.lower(): value.strip()
        for name, colon, value in (line.partition(":") for line in lines)
        if colon
    }


def read_block(stream: BinaryIO, fields: Mapping[str, str]) -> Iterator[bytes]:
    """Yield a record's content block in chunks. Only Content-Length delimits it, so it may itself contain WARC data."""
    content_length = fields.get("content-length", "")
    if not content_length.isdecimal():
        raise MalformedWarcError("a record does not declare its length")
    remaining_bytes = int(content_length)
    while remaining_bytes:
        if not (chunk := stream.read(min(remaining_bytes, _CHUNK_BYTES))):
            raise MalformedWarcError("the stream ends inside a record's block")
        remaining_bytes -= len(chunk)
        yield chunk
