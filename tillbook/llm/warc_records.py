"""Read and write WARC records (ISO 28500), parsing headers eagerly and payloads lazily."""

from __future__ import annotations

import io
import re
import struct
import zlib
from collections.abc import Iterator, Mapping
from functools import cached_property
from typing import BinaryIO

_GZIP_MAGIC = b"\x1f\x8b"

# A gzip header with one extra field, "sl", holding the member's compressed and uncompressed sizes.
_SIZED_GZIP_START = _GZIP_MAGIC + b"\x08\x04\x00\x00\x00\x00\x00\xff"
_SKIP_LENGTH_FIELD = b"\x0c\x00sl\x08\x00"
_SIZE_FIELDS_FORMAT = "<II"
_SIZED_HEADER_BYTES = len(_SIZED_GZIP_START + _SKIP_LENGTH_FIELD) + struct.calcsize(
    _SIZE_FIELDS_FORMAT
)

# Maximum number of extra bytes decompressed when reading only the headers.
_READ_AHEAD_BYTES = 1024

_LINE_BREAK_PATTERN = re.compile(r"[\r\n]")


class WarcRecord:
    """A WARC record with parsed headers and a lazily read content block.

    Header names are lowercased. A record is only valid until the next one is read from its file.
    """

    def __init__(self, stream: BinaryIO, offset: int) -> None:
        self.offset = offset
        self.headers = _read_headers(iter(stream.readline, b""))
        self.unread = int(self.headers["content-length"])
        self._stream = stream

    @cached_property
    def http(self) -> tuple[int | None, dict[str, str]]:
        """The HTTP status code and headers, or `(None, {})` if the block is not an HTTP message."""
        if not self.headers.get("content-type", "").startswith("application/http"):
            return None, {}
        status_match = re.match(rb"HTTP/\S+ (\d{3})", self._block_line())
        return status_match and int(status_match[1]), _read_headers(
            iter(self._block_line, b"")
        )

    @cached_property
    def payload(self) -> bytes:
        """The raw, undecoded content block, excluding HTTP headers."""
        _ = self.http
        content = self._stream.read(self.unread)
        if len(content) < self.unread:
            raise ValueError("the record is cut off")
        self.unread = 0
        return content

    def _block_line(self) -> bytes:
        line = self._stream.readline(self.unread)
        self.unread -= len(line)
        return line


def read_records(file: io.BufferedReader) -> Iterator[WarcRecord]:
    """Yield the records of an uncompressed or gzipped WARC file.

    Unread content is skipped with a seek, except in gzip members that have no size field.
    """
    if not file.peek(2).startswith(_GZIP_MAGIC):
        yield from _iter_stream_records(file)
        return
    while header := file.read(_SIZED_HEADER_BYTES):
        offset = file.seek(-len(header), io.SEEK_CUR)
        records = _iter_stream_records(
            io.BufferedReader(_GzipMember(file), _READ_AHEAD_BYTES), offset
        )
        if header[:4] == _SIZED_GZIP_START[:4] and header[10:16] == _SKIP_LENGTH_FIELD:
            yield next(records)
            _checked_seek(
                file, offset + struct.unpack(_SIZE_FIELDS_FORMAT, header[16:])[0]
            )
        else:
            yield from records


def format_headers(start_line: str, headers: Mapping[str, object]) -> bytes:
    """Serialize a header section, omitting null values and percent-encoding line breaks."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    escaped = (
        _LINE_BREAK_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", line)
        for line in lines
    )
    return "\r\n".join([start_line, *escaped, "", ""]).encode()


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a complete, uncompressed WARC record."""
    header_bytes = format_headers("WARC/1.1", {**headers, "Content-Length": len(block)})
    return b"".join([header_bytes, block, b"\r\n\r\n"])


def gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record into its own gzip member, with a size field so readers can skip it."""
    compressed = zlib.compress(record, level, wbits=-zlib.MAX_WBITS)
    trailer = struct.pack(_SIZE_FIELDS_FORMAT, zlib.crc32(record), len(record))
    sizes = struct.pack(
        _SIZE_FIELDS_FORMAT,
        _SIZED_HEADER_BYTES + len(compressed) + len(trailer),
        len(record),
    )
    return b"".join([_SIZED_GZIP_START, _SKIP_LENGTH_FIELD, sizes, compressed, trailer])


def _iter_stream_records(
    stream: io.BufferedReader, member_offset: int | None = None
) -> Iterator[WarcRecord]:
    for line in iter(stream.readline, b""):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        record = WarcRecord(
            stream, stream.tell() - len(line) if stream.seekable() else member_offset
        )
        yield record
        if stream.seekable():
            _checked_seek(stream, stream.tell() + record.unread)
        else:
            while skipped := stream.read(min(record.unread, 2**20)):
                record.unread -= len(skipped)


def _checked_seek(file: BinaryIO, offset: int) -> None:
    file.seek(offset - 1)
    if not file.read(1):
        raise ValueError("the record is cut off")


def _read_headers(lines: Iterator[bytes]) -> dict[str, str]:
    headers: dict[str, str] = {}
    name = ""
    for line in lines:
        if line.isspace():
            break
        text = line.decode(errors="replace").rstrip("\r\n")
        if name and text[0] in " \t":
            headers[name] += " " + text.strip(" \t")
        else:
            name, _, value = text.partition(":")
            name, value = name.lower(), value.strip(" \t")
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers


class _GzipMember(io.RawIOBase):
    """A stream that lazily decompresses a single gzip member from the file's current position."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._inflater = zlib.decompressobj(wbits=16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        inflater, content = self._inflater, b""
        while not content and not inflater.eof:
            compressed = inflater.unconsumed_tail or self._file.read(len(buffer))
            content = inflater.decompress(compressed, len(buffer))
            if inflater.eof:
                self._file.seek(-len(inflater.unused_data), io.SEEK_CUR)
            elif not compressed and not content:
                raise ValueError("the record is cut off")
        buffer[: len(content)] = content
        return len(content)
