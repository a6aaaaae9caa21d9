"""Locate the members of a ZIP file with a few range reads, on any filesystem."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8
READ_CHUNK_BYTES = 1 << 20


class ArchiveError(ValueError):
    """Raised when an archive is corrupt or uses a format that cannot be read in place."""


class Member(NamedTuple):
    """A ZIP member's name, compression method and byte range within the file."""

    name: str
    method: int
    start: int
    size: int


class _RecordLayout(NamedTuple):
    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def parse(self, data: bytes, offset: int = 0) -> tuple:
        if not data.startswith(self.signature, offset) or offset + self.size > len(
            data
        ):
            raise ArchiveError(f"expected the ZIP record {self.signature!r}")
        return struct.unpack_from(self.layout, data, offset)

    def read(self, file: pa.NativeFile, offset: int) -> tuple:
        return self.parse(file.read_at(self.size, offset))


# ZIP record signatures and struct layouts. Unused fields are skipped as padding.
_END_RECORD = _RecordLayout(b"PK\x05\x06", "<4x8xIIH")
_ZIP64_LOCATOR = _RecordLayout(b"PK\x06\x07", "<4x4xQ4x")
_ZIP64_END_RECORD = _RecordLayout(b"PK\x06\x06", "<4x36xQQ")
_CENTRAL_DIRECTORY_ENTRY = _RecordLayout(b"PK\x01\x02", "<4x4xHH8xIIHHH8xI")
_LOCAL_HEADER = _RecordLayout(b"PK\x03\x04", "<4x22xHH")
_ZIP64_FIELD = 0x0001
_SEE_ZIP64 = 0xFFFFFFFF
_MAX_COMMENT = 0xFFFF
_ENCRYPTED, _UTF8_NAME = 0x0001, 0x0800


def _find_end_record_offset(tail: bytes) -> int:
    """Return the offset of the end of central directory record in ``tail``.

    The archive comment may also contain the signature, so a match counts only if its own comment
    ends exactly at the end of the file.
    """
    for offset in range(len(tail) - _END_RECORD.size, -1, -1):
        if tail.startswith(_END_RECORD.signature, offset):
            *_, comment_size = _END_RECORD.parse(tail, offset)
            if offset + _END_RECORD.size + comment_size == len(tail):
                return offset
    raise ArchiveError("no end of central directory")


def _read_central_directory(file: pa.NativeFile) -> bytes:
    tail_size = min(file.size(), _ZIP64_LOCATOR.size + _END_RECORD.size + _MAX_COMMENT)
    tail = file.read_at(tail_size, file.size() - tail_size)
    end_record_offset = _find_end_record_offset(tail)
    size, start, _ = _END_RECORD.parse(tail, end_record_offset)
    locator_offset = end_record_offset - _ZIP64_LOCATOR.size
    if locator_offset >= 0 and tail.startswith(
        _ZIP64_LOCATOR.signature, locator_offset
    ):
        size, start = _ZIP64_END_RECORD.read(
            file, *_ZIP64_LOCATOR.parse(tail, locator_offset)
        )
    if start + size > file.size():
        raise ArchiveError("the central directory lies outside the file")
    return file.read_at(size, start)


def _resolve_zip64_values(values: tuple[int, ...], extra: bytes) -> list[int]:
    """Replace each value that overflowed 32 bits with the next value in the ZIP64 extra field."""
    zip64_values, offset = [], 0
    while offset + 4 <= len(extra):
        header_id, size = struct.unpack_from("<HH", extra, offset)
        if header_id == _ZIP64_FIELD:
            zip64_values = list(struct.unpack_from(f"<{size // 8}Q", extra, offset + 4))
        offset += 4 + size
    return [
        zip64_values.pop(0) if value == _SEE_ZIP64 and zip64_values else value
        for value in values
    ]


def list_members(file: pa.NativeFile) -> Iterator[Member]:
    """Yield each central directory member, resolving its data offset from its local header."""
    directory = _read_central_directory(file)
    offset = 0
    while offset < len(directory):
        flags, method, compressed_size, file_size, *sizes, header_offset = (
            _CENTRAL_DIRECTORY_ENTRY.parse(directory, offset)
        )
        name_size, extra_size, comment_size = sizes
        offset += _CENTRAL_DIRECTORY_ENTRY.size + name_size
        encoding = "utf-8" if flags & _UTF8_NAME else "cp437"
        name = directory[offset - name_size : offset].decode(encoding)
        if flags & _ENCRYPTED:
            raise ArchiveError(f"{name} is encrypted")
        _, compressed_size, header_offset = _resolve_zip64_values(
            (file_size, compressed_size, header_offset),
            directory[offset : offset + extra_size],
        )
        offset += extra_size + comment_size
        start = (
            header_offset
            + _LOCAL_HEADER.size
            + sum(_LOCAL_HEADER.read(file, header_offset))
        )
        yield Member(name, method, start, compressed_size)


def _decompress_chunks(chunks: Iterator[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams, yielding chunks of bounded size."""
    decompressor = zlib.decompressobj(window_bits)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk, READ_CHUNK_BYTES)
            chunk = decompressor.unconsumed_tail
            if decompressor.eof:
                chunk = decompressor.unused_data
                decompressor = zlib.decompressobj(window_bits)
    yield decompressor.flush()


def is_splittable(member: Member) -> bool:
    """Return whether a member is uncompressed and can therefore be read from any offset."""
    return member.method == STORED and not member.name.endswith(".gz")


def read_lines(
    file: pa.NativeFile, member: Member, low: int = 0, high: float = float("inf")
) -> Iterator[bytes]:
    """Yield a member's lines that start in the byte range ``[low, high)``, or all by default.

    Deflated and gzipped members are decompressed on the fly and can only be read in full.
    """
    if member.method not in (STORED, DEFLATED):
        raise ArchiveError(f"{member.name} has the unknown compression {member.method}")
    offset = max(low - 1, 0)
    end = member.start + member.size
    starts = range(member.start + offset, end, READ_CHUNK_BYTES)
    chunks = (
        file.read_at(min(READ_CHUNK_BYTES, end - start), start) for start in starts
    )
    if member.method == DEFLATED:
        chunks = _decompress_chunks(chunks, -zlib.MAX_WBITS)
    if member.name.endswith(".gz"):
        chunks = _decompress_chunks(chunks, 16 + zlib.MAX_WBITS)

    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        for line in lines:
            if offset >= high:
                return
            if offset >= low:
                yield line
            offset += len(line) + 1
    if partial_line and low <= offset < high:
        yield partial_line
