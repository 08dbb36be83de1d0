"""Locate the members of a ZIP or ZIP64 archive using range reads of its central directory."""

import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

# Reads a byte range, given as (size, offset).
RangeReader = Callable[[int, int], bytes]

STORED, DEFLATED = 0, 8
GZIP, RAW_DEFLATE = 31, -15


class _RecordLayout(NamedTuple):
    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def fields(self, content: bytes, place: int = 0) -> tuple[int, ...]:
        if (
            not content.startswith(self.signature, place)
            or len(content) < place + self.size
        ):
            raise ValueError(
                f"Damaged ZIP file: expected the record {self.signature!r}"
            )
        return struct.unpack_from(self.layout, content, place)


# Record signatures and layouts from the ZIP specification (APPNOTE.TXT, section 4.3). Unused fields are skipped.
_END = _RecordLayout(b"PK\x05\x06", "<4x 6x H L L H")
_ZIP64_LOCATOR = _RecordLayout(b"PK\x06\x07", "<4x 4x Q 4x")
_ZIP64_END = _RecordLayout(b"PK\x06\x06", "<4x 28x Q Q Q")
_CENTRAL_HEADER = _RecordLayout(b"PK\x01\x02", "<4x 4x H H 8x L L H H H 8x L")
_LOCAL_HEADER = _RecordLayout(b"PK\x03\x04", "<4x 22x H H")
_ZIP64_EXTRA = 1
_SEE_ZIP64 = 0xFFFFFFFF
_LONGEST_COMMENT = 0xFFFF
_ENCRYPTED_FLAG, _UTF8_FLAG = 1, 1 << 11
_CHUNK_BYTES = 1 << 20


class ZipMember(NamedTuple):
    """A file in a ZIP archive, stored as ``size`` bytes after the local header at ``header_offset``."""

    name: str
    method: int
    size: int
    header_offset: int

    def data_offset(self, read: RangeReader) -> int:
        """Return the offset of the file data. Requires reading the local header, whose extra field has its own length."""
        header = read(_LOCAL_HEADER.size, self.header_offset)
        return self.header_offset + len(header) + sum(_LOCAL_HEADER.fields(header))

    def chunks(self, read: RangeReader) -> Iterator[bytes]:
        """Stream the uncompressed content in chunks."""
        if self.method not in (STORED, DEFLATED):
            raise ValueError(
                f"{self.name} uses the unsupported compression method {self.method}"
            )
        start = self.data_offset(read)
        chunks = (
            read(min(_CHUNK_BYTES, self.size - pos), start + pos)
            for pos in range(0, self.size, _CHUNK_BYTES)
        )
        return (
            chunks if self.method == STORED else decompress_chunks(chunks, RAW_DEFLATE)
        )


def members(read: RangeReader, file_size: int) -> Iterator[ZipMember]:
    """Yield a `ZipMember` for each central directory entry."""
    count, size, offset = _locate_central_directory(read, file_size)
    directory, pos = read(size, offset), 0
    for _ in range(count):
        (
            flags,
            method,
            compressed_size,
            uncompressed_size,
            name_len,
            extra_len,
            comment_len,
            header_offset,
        ) = _CENTRAL_HEADER.fields(directory, pos)
        pos += _CENTRAL_HEADER.size
        name = directory[pos : pos + name_len].decode(
            "utf-8" if flags & _UTF8_FLAG else "cp437"
        )
        if flags & _ENCRYPTED_FLAG:
            raise ValueError(f"{name} is encrypted")
        _, compressed_size, header_offset = _resolve_zip64_values(
            [uncompressed_size, compressed_size, header_offset],
            directory[pos + name_len : pos + name_len + extra_len],
        )
        yield ZipMember(name, method, compressed_size, header_offset)
        pos += name_len + extra_len + comment_len


def decompress_chunks(chunks: Iterable[bytes], wbits: int) -> Iterator[bytes]:
    """Decompress a single stream or several concatenated streams."""
    decompressor = None
    for chunk in chunks:
        while chunk:
            if decompressor is None or decompressor.eof:
                decompressor = zlib.decompressobj(wbits)
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
    if decompressor and not decompressor.eof:
        raise ValueError("A compressed stream is cut short")


def _locate_central_directory(
    read: RangeReader, file_size: int
) -> tuple[int, int, int]:
    """Return the central directory's entry count, size and offset."""
    end_size = _END.size
    locator_size = _ZIP64_LOCATOR.size
    tail_size = min(file_size, locator_size + end_size + _LONGEST_COMMENT)
    tail = read(tail_size, file_size - tail_size)
    # The archive comment may also contain the signature. The real record is the one whose comment ends at EOF.
    pos = tail.rfind(_END[0], 0, max(0, tail_size - end_size + 4))
    while pos >= 0 and pos + end_size + _END.fields(tail, pos)[-1] != tail_size:
        pos = tail.rfind(_END[0], 0, pos)
    if pos < 0:
        raise ValueError("Not a ZIP file, or one that is cut short")
    if pos < locator_size or not tail.startswith(_ZIP64_LOCATOR[0], pos - locator_size):
        return _END.fields(tail, pos)[:3]
    [offset] = _ZIP64_LOCATOR.fields(tail, pos - locator_size)
    return _ZIP64_END.fields(read(_ZIP64_END.size, offset))


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace values that overflowed 32 bits with those from the ZIP64 extra field, which stores only those values."""
    while _SEE_ZIP64 in values and len(extra) >= 4:
        tag, size = struct.unpack_from("<HH", extra)
        if tag == _ZIP64_EXTRA:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_SEE_ZIP64)}Q", extra, 4)
            )
            return [
                next(zip64_values) if value == _SEE_ZIP64 else value for value in values
            ]
        extra = extra[4 + size :]
    return values
