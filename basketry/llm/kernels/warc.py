"""Serialize and parse individual WARC 1.1 records and their CDXJ index lines."""

import base64
import hashlib
import json
import re
from collections.abc import Iterable, Iterator

from basketry.llm.kernels.zip_directory import GZIP, decompress_chunks

_HEADER_TERMINATOR = b"\r\n\r\n"
_URL_PATTERN = re.compile(
    r"\w+://(?:[^/@]*@)?(?:www\d*\.)?(?P<host>[^/:?#]+)(?P<port>:\d+)?(?P<rest>[^#]*)"
)


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest in uppercase Base32, the format used by web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def serialize_record(headers: dict[str, str], block: bytes) -> bytes:
    """Serialize headers and a content block as a WARC record."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items()),
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR


def parse_record(content: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a plain or gzipped record into its headers (keyed by lowercase name) and payload (without HTTP headers)."""
    if content.startswith(b"\x1f\x8b"):
        content = b"".join(decompress_chunks([content], GZIP))
    raw_headers, _, remainder = content.partition(_HEADER_TERMINATOR)
    headers = _parse_headers(raw_headers)
    if not raw_headers.startswith(b"WARC/") or not 0 <= int(
        headers.get("content-length", -1)
    ) <= len(remainder):
        raise ValueError("Not a WARC record, or one that is cut short")
    block = remainder[: int(headers["content-length"])]
    if not headers.get("content-type", "").startswith("application/http"):
        return headers, block
    http_headers, _, body = block.partition(_HEADER_TERMINATOR)
    return headers, (
        _decode_chunked_body(body)
        if _parse_headers(http_headers).get("transfer-encoding", "").lower()
        == "chunked"
        else body
    )


def format_index_line(url: str, timestamp: str, **fields: str | int) -> str:
    """Format a CDXJ line that sorts by SURT key (the URL with its hostname reversed), then by timestamp."""
    parts = _URL_PATTERN.match(url.lower())
    key = (
        f"{','.join(parts['host'].split('.')[::-1])}{parts['port'] or ''}){parts['rest'] or '/'}"
        if parts
        else url
    )
    return f"{key} {timestamp} {json.dumps({'url': url, **fields})}\n"


def parse_index_entries(chunks: Iterable[bytes]) -> Iterator[tuple[str, int, int]]:
    """Yield the filename, offset and length of each record in a CDXJ index."""
    for line in _iter_lines(chunks):
        if line.strip() and not line.startswith(b"!"):
            fields = json.loads(line.split(b" ", 2)[2])
            yield fields["filename"], int(fields["offset"]), int(fields["length"])


def _iter_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    unfolded = re.sub(r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace"))
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in fields}


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode HTTP chunked transfer encoding.

    Some crawlers decode the body but keep the header; such a body is returned unchanged.
    """
    chunks = []
    pos = 0
    size_pattern = re.compile(rb"([0-9A-Fa-f]+)(?:;[^\r]*)?\r\n")
    while size_match := size_pattern.match(body, pos):
        if not (size := int(size_match[1], 16)):
            return b"".join(chunks)
        chunks.append(body[size_match.end() : size_match.end() + size])
        pos = min(len(body), size_match.end() + size + 2)
    return body
