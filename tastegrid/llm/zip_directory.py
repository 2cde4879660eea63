"""Read the central directory of a ZIP or ZIP64 file using a few range requests at the end of the file."""

import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa

STORED, DEFLATED = 0, 8
_ENCRYPTED_FLAG, _UTF8_FLAG = 0x1, 0x800
_ZIP64_EXTRA = 1
_ZIP64_SENTINEL = 0xFFFFFFFF
_MAX_COMMENT_BYTES = 0xFFFF

GZIP_WINDOW, _RAW_WINDOW = 31, -15
_READ_BYTES = 2**20


class BrokenArchiveError(ValueError):
    """Raised when an archive is truncated, corrupt, or uses a feature that range reads cannot support."""


@dataclass(frozen=True)
class _RecordLayout:
    signature: bytes
    format: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.format)

    def fields(self, record: bytes) -> tuple[int, ...]:
        if len(record) < self.size or not record.startswith(self.signature):
            raise BrokenArchiveError(
                f"expected a record that starts with {self.signature!r}"
            )
        return struct.unpack_from(self.format, record)[1:]


# Fixed-size portions of the ZIP records. Unused fields are skipped as padding.
_EOCD = _RecordLayout(b"PK\x05\x06", "<4s2H2xH2LH")
_ZIP64_EOCD_LOCATOR = _RecordLayout(b"PK\x06\x07", "<4s4xQ4x")
_ZIP64_EOCD = _RecordLayout(b"PK\x06\x06", "<4s28x3Q")
_CENTRAL_HEADER = _RecordLayout(b"PK\x01\x02", "<4s4x2H4x3L3H8xL")
_LOCAL_HEADER = _RecordLayout(b"PK\x03\x04", "<4s22x2H")


@dataclass(frozen=True)
class Member:
    name: str
    method: int
    checksum: int
    size: int
    stored_size: int
    header_at: int

    def data_at(self, file: pa.NativeFile) -> int:
        """Return the member's data offset from its local header, which may differ in length from the central one."""
        name_length, extra_length = _LOCAL_HEADER.fields(
            file.read_at(_LOCAL_HEADER.size, self.header_at)
        )
        return self.header_at + _LOCAL_HEADER.size + name_length + extra_length

    def chunks(self, file: pa.NativeFile) -> Iterator[bytes]:
        """Stream the member's decompressed content in bounded chunks, verifying the CRC-32 at the end."""
        if self.method not in (STORED, DEFLATED):
            raise BrokenArchiveError(
                f"{self.name} uses compression method {self.method}"
            )
        start = self.data_at(file)
        stop, checksum = start + self.stored_size, 0
        raw_chunks = (
            file.read_at(min(_READ_BYTES, stop - offset), offset)
            for offset in range(start, stop, _READ_BYTES)
        )
        for chunk in (
            raw_chunks if self.method == STORED else inflate(raw_chunks, _RAW_WINDOW)
        ):
            checksum = zlib.crc32(chunk, checksum)
            yield chunk
        if checksum != self.checksum:
            raise BrokenArchiveError(f"{self.name} fails its checksum")


def inflate(chunks: Iterable[bytes], wbits: int) -> Iterator[bytes]:
    """Decompress a single stream or concatenated streams, such as a multi-member gzip file."""
    decompressor = zlib.decompressobj(wbits)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk, _READ_BYTES)
            chunk = decompressor.unconsumed_tail
            if decompressor.eof:
                chunk = decompressor.unused_data
                decompressor = zlib.decompressobj(wbits)
    yield decompressor.flush()


def read_directory(file: pa.NativeFile) -> dict[str, Member]:
    """Parse the central directory and return the archive members keyed by name."""
    num_entries, size, start = _locate_central_directory(file)
    directory = file.read_at(size, start)
    position = 0
    members = {}
    for _ in range(num_entries):
        name_offset = position + _CENTRAL_HEADER.size
        flags, method, checksum, stored_size, size, *lengths, header_offset = (
            _CENTRAL_HEADER.fields(directory[position:name_offset])
        )
        extra_offset = name_offset + lengths[0]
        position = name_offset + sum(lengths)
        name = directory[name_offset:extra_offset].decode(
            "utf-8" if flags & _UTF8_FLAG else "cp437"
        )
        if flags & _ENCRYPTED_FLAG:
            raise BrokenArchiveError(f"{name} is encrypted")
        extent = _apply_zip64_extra(
            (size, stored_size, header_offset),
            directory[extra_offset : extra_offset + lengths[1]],
        )
        members[name] = Member(name, method, checksum, *extent)
    return members


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, ...]:
    """Return the central directory's entry count, size and offset."""
    tail_size = min(
        file.size(), _ZIP64_EOCD_LOCATOR.size + _EOCD.size + _MAX_COMMENT_BYTES
    )
    tail = file.read_at(tail_size, file.size() - tail_size)
    # The signature may also occur in the archive comment. The real EOCD record's comment ends exactly at EOF.
    eocd_offset = max(0, len(tail) - _EOCD.size + 1)
    while (
        eocd_offset := tail.rfind(
            _EOCD.signature, 0, eocd_offset + len(_EOCD.signature) - 1
        )
    ) >= 0:
        disk, directory_disk, *extent, comment_length = _EOCD.fields(tail[eocd_offset:])
        if eocd_offset + _EOCD.size + comment_length != len(tail):
            continue
        locator = tail[max(0, eocd_offset - _ZIP64_EOCD_LOCATOR.size) : eocd_offset]
        if locator.startswith(_ZIP64_EOCD_LOCATOR.signature):
            (zip64_eocd_offset,) = _ZIP64_EOCD_LOCATOR.fields(locator)
            return _ZIP64_EOCD.fields(file.read_at(_ZIP64_EOCD.size, zip64_eocd_offset))
        if disk or directory_disk:
            raise BrokenArchiveError("the archive spans several files")
        return tuple(extent)
    raise BrokenArchiveError(
        "there is no end of central directory; the file is cut off or no ZIP"
    )


def _apply_zip64_extra(values: tuple[int, ...], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels from the ZIP64 extra field, which lists only the overflowed values, in order."""
    zip64_values: list[int] = []
    while len(extra) >= 4:
        header_id, length = struct.unpack_from("<2H", extra)
        if header_id == _ZIP64_EXTRA:
            zip64_values = list(struct.unpack_from(f"<{length // 8}Q", extra, 4))
        extra = extra[4 + length :]
    if values.count(_ZIP64_SENTINEL) > len(zip64_values):
        raise BrokenArchiveError("a ZIP64 field is missing")
    return [
        zip64_values.pop(0) if value == _ZIP64_SENTINEL else value for value in values
    ]
