"""Locate ZIP members with range reads, so they can be read without extracting the archive."""

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8


class ArchiveError(ValueError):
    """An archive or record is corrupt, or its layout does not support reading in place."""


class ZipMember(NamedTuple):
    """A central directory entry. ``size`` is the compressed size in bytes."""

    name: str
    method: int
    size: int
    header_offset: int


class _RecordLayout(NamedTuple):
    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def fields(self, data: bytes, offset: int = 0) -> tuple[int, ...]:
        if (
            not data.startswith(self.signature, offset)
            or len(data) < offset + self.size
        ):
            raise ArchiveError("the ZIP directory is damaged")
        return struct.unpack_from(self.layout, data, offset)


# ZIP record types: each has a signature and a struct format that unpacks only the fields used here.
_EOCD = _RecordLayout(
    b"PK\x05\x06", "<12xLLH"
)  # directory size and offset, comment length
_ZIP64_EOCD_LOCATOR = _RecordLayout(
    b"PK\x06\x07", "<8xQ4x"
)  # offset of the ZIP64 EOCD record
_ZIP64_EOCD = _RecordLayout(b"PK\x06\x06", "<40xQQ")  # directory size and offset
_DIRECTORY_ENTRY = _RecordLayout(
    b"PK\x01\x02", "<8xHH8xLLHHH8xL"
)  # flags, method, two sizes, three lengths, header offset
_LOCAL_HEADER = _RecordLayout(
    b"PK\x03\x04", "<26xHH"
)  # lengths of name and extra field
_ZIP64_EXTRA_ID = 1
_ZIP64_SENTINEL = 0xFFFFFFFF
_MAX_COMMENT_BYTES = 0xFFFF
_ENCRYPTED, _UTF8_NAME = 0x1, 0x800

_READ_BYTES = 1 << 20


def read_directory(file: pa.NativeFile) -> dict[str, ZipMember]:
    """Parse the central directory at the end of the file and return its members keyed by name."""
    size, offset = _locate_directory(file)
    directory = read_range(file, offset, size)
    members, pos = {}, 0
    while pos < size:
        (
            flags,
            method,
            compressed_size,
            raw_size,
            name_len,
            extra_len,
            comment_len,
            header_offset,
        ) = _DIRECTORY_ENTRY.fields(directory, pos)
        pos += _DIRECTORY_ENTRY.size
        name = directory[pos : pos + name_len].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ArchiveError(f"the member {name} is encrypted")
        extra = directory[pos + name_len : pos + name_len + extra_len]
        _, compressed_size, header_offset = _resolve_zip64_values(
            [raw_size, compressed_size, header_offset], extra
        )
        members[name] = ZipMember(name, method, compressed_size, header_offset)
        pos += name_len + extra_len + comment_len
    return members


def data_offset(file: pa.NativeFile, member: ZipMember) -> int:
    """Return a member's data offset from its local header, whose extra field may differ from the directory's."""
    header = read_range(file, member.header_offset, _LOCAL_HEADER.size)
    return member.header_offset + len(header) + sum(_LOCAL_HEADER.fields(header))


def read_member(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Stream the uncompressed content of a stored or deflated member in chunks."""
    if member.method not in (STORED, DEFLATED):
        raise ArchiveError(
            f"the member {member.name} has the unknown compression method {member.method}"
        )
    start = data_offset(file, member)
    end = start + member.size
    chunks = (
        read_range(file, pos, min(_READ_BYTES, end - pos))
        for pos in range(start, end, _READ_BYTES)
    )
    return chunks if member.method == STORED else inflate(chunks, -zlib.MAX_WBITS)


def inflate(chunks: Iterator[bytes], wbits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams. ``wbits`` selects the container format, as in ``zlib``."""
    decompressor = zlib.decompressobj(wbits)
    for chunk in chunks:
        while chunk:
            if decompressor.eof:
                decompressor = zlib.decompressobj(wbits)
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
    if not decompressor.eof:
        raise ArchiveError("a compressed member ends early")


def read_range(file: pa.NativeFile, offset: int, length: int) -> bytes:
    """Read exactly ``length`` bytes starting at ``offset``."""
    if offset < 0 or offset + length > file.size():
        raise ArchiveError(
            f"the bytes {offset} to {offset + length} lie outside the file"
        )
    return file.read_at(length, offset)


def _locate_directory(file: pa.NativeFile) -> tuple[int, int]:
    locator_size = _ZIP64_EOCD_LOCATOR.size
    tail_len = min(file.size(), locator_size + _EOCD.size + _MAX_COMMENT_BYTES)
    tail = read_range(file, file.size() - tail_len, tail_len)
    # The archive comment may also contain the signature. The real EOCD record's comment ends exactly at EOF.
    pos = max(len(tail) - _EOCD.size + len(_EOCD.signature), 0)
    while (pos := tail.rfind(_EOCD.signature, 0, pos)) >= 0:
        size, offset, comment_len = _EOCD.fields(tail, pos)
        if pos + _EOCD.size + comment_len != len(tail):
            continue
        if pos < locator_size or not tail.startswith(
            _ZIP64_EOCD_LOCATOR.signature, pos - locator_size
        ):
            return size, offset
        (zip64_eocd_offset,) = _ZIP64_EOCD_LOCATOR.fields(tail, pos - locator_size)
        return _ZIP64_EOCD.fields(read_range(file, zip64_eocd_offset, _ZIP64_EOCD.size))
    raise ArchiveError("the file has no ZIP directory")


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace 32-bit sentinels from the ZIP64 extra field, which lists only the overflowed values, in order."""
    zip64_values: list[int] = []
    while len(extra) >= 4:
        header_id, length = struct.unpack_from("<HH", extra)
        if header_id == _ZIP64_EXTRA_ID:
            zip64_values = list(
                struct.unpack_from(f"<{min(length, len(extra) - 4) // 8}Q", extra, 4)
            )
        extra = extra[4 + length :]
    return [
        zip64_values.pop(0) if value == _ZIP64_SENTINEL and zip64_values else value
        for value in values
    ]
