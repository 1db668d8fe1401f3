"""Locate and parse WARC records in a byte range of an archive, either uncompressed or gzipped per record."""

import re
import zlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs

from lentigo.sources.storage import Storage

END_OF_HEADERS = END_OF_RECORD = b"\r\n\r\n"
GZIP_WINDOW = 16 + zlib.MAX_WBITS
PAGE_ID_HEADER = "Page-ID"

_VERSION_LINE = re.compile(rb"WARC/\d\.\d\r\n")
_GZIP_MAGIC = re.compile(rb"\x1f\x8b\x08")
_MAX_HEADER_BYTES = 16 << 20
_READ_BYTES = 8 << 10
_MAX_READ_BYTES = 1 << 20
_LOCAL_STORAGE = Storage(fs.LocalFileSystem(), "")


class WarcRecord(NamedTuple):
    """A parsed record: headers keyed by lowercase name, the next record's offset, and an optional content block."""

    headers: dict[str, str]
    successor: int
    block: bytes | None


class ArchiveSplit:
    """One split of an archive, buffered in memory. Reads past the end of the buffer fall back to the file."""

    def __init__(self, file: pa.NativeFile, start: int, stop: int):
        self.file = file
        self.size = file.size()
        self.start = start
        self.stop = stop
        self.is_gzip = bool(_GZIP_MAGIC.match(file.read_at(min(3, self.size), 0)))
        self.data = file.read_at(min(stop + _READ_BYTES, self.size) - start, start)

    def magic_offsets(self) -> list[int]:
        """Return every offset in the split that matches the magic bytes, including false positives in payloads."""
        matches = (_GZIP_MAGIC if self.is_gzip else _VERSION_LINE).finditer(self.data)
        return [
            offset
            for match in matches
            if (offset := self.start + match.start()) < self.stop
        ]

    def record_at(self, offset: int, with_block: bool) -> WarcRecord | None:
        """Parse the record at ``offset``, or return ``None`` if no valid record starts there."""
        return (
            self._gzip_record(offset)
            if self.is_gzip
            else _parse_record(self._read, offset, with_block)
        )

    def _read(self, offset: int, length: int) -> bytes:
        length = min(length, self.size - offset)
        if length <= 0:
            return b""
        if offset + length <= self.start + len(self.data):
            return self.data[offset - self.start : offset - self.start + length]
        return self.file.read_at(length, offset)

    def _gzip_record(self, offset: int) -> WarcRecord | None:
        member = _GzipMember(self._read, offset)
        try:
            record = _parse_record(member.read, 0, True)
            is_valid = (
                record is not None
                and not member.read(record.successor, 1)
                and member.inflater.eof
            )
        except zlib.error:
            return None
        return (
            record._replace(successor=member.offset - len(member.inflater.unused_data))
            if is_valid
            else None
        )


class _GzipMember:
    """A gzip member that is decompressed lazily as it is read.

    This allows rejecting a member that is not a record, or has trailing data, without fully decompressing it.
    """

    def __init__(self, read_compressed: Callable[[int, int], bytes], offset: int):
        self.read_compressed = read_compressed
        self.offset = offset
        self.inflater = zlib.decompressobj(GZIP_WINDOW)
        self.content = bytearray()

    def read(self, start: int, length: int) -> bytes:
        while len(self.content) < start + length and not self.inflater.eof:
            compressed = self.read_compressed(
                self.offset, max(_READ_BYTES, min(len(self.content), _MAX_READ_BYTES))
            )
            if not compressed:
                break
            max_length = max(start + length - len(self.content), _MAX_READ_BYTES)
            self.content += self.inflater.decompress(compressed, max_length)
            self.offset += len(compressed) - (
                0 if self.inflater.eof else len(self.inflater.unconsumed_tail)
            )
        return bytes(self.content[start : start + length])


@contextmanager
def open_range(
    location: str, start: int, stop: int, storage: Storage = _LOCAL_STORAGE
) -> Iterator[ArchiveSplit]:
    """Open the byte range ``[start, stop)`` of an archive as an ``ArchiveSplit``."""
    with storage.file_system.open_input_file(storage.path_of(location)) as file:
        yield ArchiveSplit(file, start, stop)


def extract_payload(record: WarcRecord) -> bytes:
    """Return the record's content block, stripping the HTTP headers if it is an HTTP message."""
    is_http = record.headers.get("content-type", "").startswith("application/http")
    return record.block.partition(END_OF_HEADERS)[2] if is_http else record.block


def _parse_record(
    read: Callable[[int, int], bytes], offset: int, with_block: bool
) -> WarcRecord | None:
    read_size = 1 << 10
    if not _VERSION_LINE.match(read(offset, read_size)):
        return None
    while (
        END_OF_HEADERS not in (head := read(offset, read_size))
        and len(head) == read_size < _MAX_HEADER_BYTES
    ):
        read_size *= 4
    head, terminator, _ = head.partition(END_OF_HEADERS)
    if not terminator:
        return None
    lines = re.sub(r"\r\n[ \t]+", " ", head.decode(errors="replace")).split("\r\n")[1:]
    headers = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    if not re.fullmatch(r"[0-9]{1,18}", length := headers.get("content-length", "")):
        return None
    block_start = offset + len(head) + len(END_OF_HEADERS)
    block_stop = block_start + int(length)
    if read(block_stop, len(END_OF_RECORD)) != END_OF_RECORD:
        return None
    return WarcRecord(
        headers,
        block_stop + len(END_OF_RECORD),
        read(block_start, int(length)) if with_block else None,
    )
