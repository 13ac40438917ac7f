"""Read and write the records of an uncompressed or gzipped WARC file (ISO 28500)."""

from __future__ import annotations

import io
import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_GZIP_MAGIC = b"\x1f\x8b"
# Header of a gzip member whose only extra field is "sl", the skip lengths proposed by the WARC
# specification: the member's compressed and uncompressed sizes.
_MEMBER_START = _GZIP_MAGIC + b"\x08\x04\x00\x00\x00\x00\x00\xff"
_SKIP_FIELD = b"\x0c\x00sl\x08\x00"
_SIZES_FORMAT = "<II"
_MEMBER_HEADER_BYTES = (
    len(_MEMBER_START) + len(_SKIP_FIELD) + struct.calcsize(_SIZES_FORMAT)
)

_MAX_LINE_BYTES = 1 << 24
_CHUNK_BYTES = 1 << 13
_HEADER_CHUNK_BYTES = 512
_CONTROL_CHAR = re.compile(r"[\x00-\x1f\x7f]")
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")


class Record(NamedTuple):
    """A record's byte offset (or its gzip member's), headers by lowercase name, and content block."""

    offset: int
    headers: dict[str, str]
    block: bytes | None

    def http_parts(self) -> tuple[str | None, bytes | None]:
        """Split the block into its HTTP header section, if any, and its raw payload."""
        is_http = (
            self.headers.get("content-type", "").lower().startswith("application/http")
        )
        if self.block is None or not is_http:
            return None, self.block
        http_head, *payload = _BLANK_LINE.split(self.block, maxsplit=1)
        return http_head.decode(errors="replace"), b"".join(payload)


def serialize_record(headers: Mapping[str, str], block: bytes, compress: bool) -> bytes:
    """Serialize one record. Control characters in header values are percent-encoded."""
    fields = {**headers, "Content-Length": str(len(block))}
    lines = (
        f"{name}: {_CONTROL_CHAR.sub(_percent_encode, value)}\r\n"
        for name, value in fields.items()
    )
    record = f"WARC/1.1\r\n{''.join(lines)}\r\n".encode() + block + b"\r\n\r\n"
    if not compress:
        return record
    body = zlib.compress(record, level=4, wbits=-zlib.MAX_WBITS)
    trailer = struct.pack(_SIZES_FORMAT, zlib.crc32(record), len(record))
    sizes = struct.pack(
        _SIZES_FORMAT, _MEMBER_HEADER_BYTES + len(body) + len(trailer), len(record)
    )
    return b"".join([_MEMBER_START, _SKIP_FIELD, sizes, body, trailer])


def read_records(
    file: BinaryIO, predicate: Callable[[dict[str, str]], bool], with_blocks: bool
) -> Iterator[Record]:
    """Yield records whose headers match ``predicate``, reading blocks only if ``with_blocks`` is set.

    Unneeded blocks are skipped by seeking in uncompressed files and in gzip members that declare
    their size. In other gzip files they are decompressed in chunks and discarded. Corrupt input
    raises ``ValueError``.
    """
    offset = 0
    while prefix := file.read(_MEMBER_HEADER_BYTES):
        file.seek(offset)
        is_gzip = prefix.startswith(_GZIP_MAGIC)
        stream = (
            io.BufferedReader(_GzipMemberReader(file), _HEADER_CHUNK_BYTES)
            if is_gzip
            else file
        )
        member_size = _parse_member_size(prefix)
        while headers := _read_headers(stream):
            size = int(headers["content-length"])
            is_match = predicate(headers)
            should_read_block = is_match and with_blocks
            if is_match:
                yield Record(
                    offset,
                    headers,
                    _read_exactly(stream, size) if should_read_block else None,
                )
            if not should_read_block and member_size:
                file.seek(offset)
                _skip(file, member_size)
                break
            if not should_read_block:
                _skip(stream, size)
            if not is_gzip:
                offset = file.tell() + len(b"\r\n\r\n")
        offset = file.tell()


class _GzipMemberReader(io.RawIOBase):
    """A stream that lazily decompresses the gzip member at a file's current position."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(_CHUNK_BYTES)
            try:
                data = self._inflater.decompress(compressed, len(buffer))
            except zlib.error as error:
                raise ValueError(f"a gzip member is damaged: {error}") from error
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            elif not compressed and not data:
                raise ValueError("the file ends inside a record")
        buffer[: len(data)] = data
        return len(data)


def _percent_encode(character: re.Match) -> str:
    return quote(character[0])


def _parse_member_size(header: bytes) -> int | None:
    has_skip_field = header.startswith(_MEMBER_START[:4]) and header.startswith(
        _SKIP_FIELD, 10
    )
    if has_skip_field and len(header) == _MEMBER_HEADER_BYTES:
        return struct.unpack_from(
            _SIZES_FORMAT, header, len(_MEMBER_START + _SKIP_FIELD)
        )[0]
    return None


def _read_headers(stream: BinaryIO) -> dict[str, str] | None:
    """Read the next record's headers, or return ``None`` at EOF. Repeated headers are comma-joined."""
    while (line := stream.readline(_MAX_LINE_BYTES)).isspace():
        continue
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"a record starts with {line[:20]!r}")
    headers, name = {}, None
    while (
        text := stream.readline(_MAX_LINE_BYTES)
        .rstrip(b"\r\n")
        .decode(errors="replace")
    ):
        if name and text[0] in " \t":
            headers[name] += f" {text.strip()}"
        else:
            name, _, value = text.partition(":")
            name, value = name.lower(), value.strip()
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("a record has no length")
    return headers


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    data = stream.read(size)
    if len(data) < size:
        raise ValueError("the file ends inside a record")
    return data


def _skip(stream: BinaryIO, size: int) -> None:
    """Skip ``size`` bytes. The last byte is always read to detect a truncated file."""
    if size and stream.seekable():
        stream.seek(size - 1, io.SEEK_CUR)
        size = 1
    while size:
        size -= len(_read_exactly(stream, min(size, _CHUNK_BYTES)))
