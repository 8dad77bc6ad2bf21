"""Read and write WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

UNKNOWN_URI = "urn:shelfwise:unknown"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_GZIP_WBITS = 31
_HEADER_TERMINATOR = b"\r\n\r\n"
_READ_BYTES = 1 << 14


def encode_base32(digest: bytes) -> str:
    """Encode a digest as Base32 for use in WARC headers."""
    return base64.b32encode(digest).decode()


def make_record_id(*names: object) -> str:
    """Return a deterministic record id (a UUIDv5 URN) derived from ``names``."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, '/'.join(map(str, names))).urn}>"


def encode_target_uri(url: str | None) -> str:
    """Percent-encode the characters of a URL that are not allowed in a URI or header line."""
    return quote(url, safe="%/:?#[]@!$&'()*+,;=") if url else UNKNOWN_URI


def build_http_header(payload_bytes: int) -> bytes:
    """Build the header of an HTTP 200 response with an HTML payload."""
    fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": payload_bytes,
    }
    return _serialize_header("HTTP/1.1 200 OK", fields)


def compress_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize and gzip a record, adding its length and block digest and omitting None fields."""
    derived_fields = {
        "WARC-Block-Digest": _block_digest(block),
        "Content-Length": len(block),
    }
    record = (
        _serialize_header("WARC/1.1", {**fields, **derived_fields})
        + block
        + _HEADER_TERMINATOR
    )
    return zlib.compress(record, level, _GZIP_WBITS)


def read_records(archive: BinaryIO) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Yield each record's offset, fields and block. Raise on a truncated or corrupt record."""
    offset, buffer = 0, b""
    while buffer := buffer or archive.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        bytes_read = 0
        while not decompressor.eof:
            if not (chunk := buffer or archive.read(_READ_BYTES)):
                raise ValueError(f"The record at byte {offset} is cut short")
            parts.append(decompressor.decompress(chunk))
            bytes_read = bytes_read + len(chunk)
            buffer = decompressor.unused_data
        fields, body = split_header(b"".join(parts))
        block = body[: int(fields["Content-Length"])]
        if fields["WARC-Block-Digest"] != _block_digest(block):
            raise ValueError(f"The record at byte {offset} does not match its digest")
        yield offset, fields, block
        offset += bytes_read - len(buffer)


def split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC record or HTTP message into its header fields and body."""
    header, _, body = message.partition(_HEADER_TERMINATOR)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _serialize_header(start_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _HEADER_TERMINATOR


def _block_digest(block: bytes) -> str:
    return f"sha1:{encode_base32(hashlib.sha1(block).digest())}"
