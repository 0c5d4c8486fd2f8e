"""Serialize and incrementally parse WARC records (ISO 28500)."""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Callable, Iterable
from typing import BinaryIO
from urllib.parse import quote

_MAX_LINE_BYTES = 2**20
_CONTROL_CHARACTERS = re.compile(r"[\x00-\x1f\x7f]")
_STATUS_LINE = re.compile(rb"HTTP/\S+ +(\d{3})")
_VERSION_LINE = re.compile(rb"WARC/\d\.\d\d?\r\n")
_RECORD_END = b"\r\n\r\n"
_GZIP_MAGIC = re.compile(b"\x1f\x8b\x08")
_SEARCH_BYTES, _PROBE_BYTES = 2**20, 2**12


class CorruptArchiveError(ValueError):
    """Raised when a file is truncated mid-record or contains data that is not a valid record."""


def encode_header_block(first_line: str, fields: Iterable[tuple[str, object]]) -> bytes:
    """Encode ``first_line``, the fields whose value is not None, and a terminating blank line.

    Control characters are percent-encoded to prevent header injection.
    """
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields if value is not None),
        "",
    ]
    escaped_lines = (
        _CONTROL_CHARACTERS.sub(lambda match: quote(match[0]), line) for line in lines
    )
    return "".join(f"{line}\r\n" for line in escaped_lines).encode()


def encode_record(fields: Iterable[tuple[str, object]], block: bytes) -> bytes:
    """Encode a complete record from the given header fields and content block."""
    header = encode_header_block("WARC/1.1", [*fields, ("Content-Length", len(block))])
    return b"".join([header, block, _RECORD_END])


class _GzipMemberReader(io.RawIOBase):
    """A raw stream that lazily decompresses concatenated gzip members."""

    def __init__(self, source: BinaryIO):
        self._source = source
        self._member = zlib.decompressobj(wbits=31)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while True:
            decompressor = self._member
            data = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
            data = data or self._source.read(4_096)
            if decompressor.eof:
                self._member = decompressor = zlib.decompressobj(wbits=31)
            decompressed = decompressor.decompress(data, len(buffer))
            if decompressed or not data:
                buffer[: len(decompressed)] = decompressed
                return len(decompressed)


def inflating(source: BinaryIO) -> BinaryIO:
    """Wrap ``source`` to decompress gzip members from its position, with minimal read-ahead."""
    return io.BufferedReader(_GzipMemberReader(source), buffer_size=512)


def find_record_offset(source: BinaryIO, start: int, end: int, compressed: bool) -> int:
    """Return the first likely record offset in ``[start, end)``, or ``end`` if there is none.

    An archive nested in a payload can cause a false positive.
    """
    for chunk_start in range(start, end, _SEARCH_BYTES):
        base_offset = source.seek(max(chunk_start - len(_RECORD_END), 0))
        data = source.read(_SEARCH_BYTES + 2 * _PROBE_BYTES)
        for match in (_GZIP_MAGIC if compressed else _VERSION_LINE).finditer(
            data, chunk_start - base_offset
        ):
            if base_offset + match.start() >= min(chunk_start + _SEARCH_BYTES, end):
                break
            if _is_record_start(data, match.start(), compressed):
                return base_offset + match.start()
    return end


def _is_record_start(data: bytes, offset: int, compressed: bool) -> bool:
    if not compressed:
        return data.endswith(_RECORD_END, 0, offset)
    try:
        prefix = zlib.decompressobj(wbits=31).decompress(
            data[offset : offset + _PROBE_BYTES], 16
        )
    except zlib.error:
        return False
    return bool(_VERSION_LINE.match(prefix))


class Record:
    """A WARC record with parsed ``headers`` (lowercase keys) and a lazily read content block."""

    def __init__(self, stream: BinaryIO, headers: dict[str, str]):
        if not headers.get("content-length", "").isdecimal():
            raise CorruptArchiveError("A record has no valid Content-Length")
        self._stream, self.headers = stream, headers
        self._left = int(headers["content-length"])

    @classmethod
    def next_in(cls, stream: BinaryIO) -> Record | None:
        """Return the next record in ``stream``, or None at end of file."""
        while (line := stream.readline(_MAX_LINE_BYTES)) and not line.strip():
            continue
        if not line:
            return None
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError(f"Expected a record, found {line[:40]!r}")
        return cls(
            stream, _read_header_fields(lambda: stream.readline(_MAX_LINE_BYTES))
        )

    def read_http_head(self) -> tuple[int | None, dict[str, str] | None]:
        """Read the HTTP status and headers, or return ``(None, None)`` for a non-HTTP block."""
        if (
            not self.headers.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return None, None
        status = _STATUS_LINE.match(self._read_line())
        return (int(status[1]) if status else None), _read_header_fields(
            self._read_line
        )

    def read_rest(self) -> bytes:
        """Read the remaining bytes of the content block."""
        return self._read(self._left)

    def skip_rest(self) -> None:
        """Skip the remaining bytes of the content block."""
        if self._stream.seekable() and self._left:
            self._stream.seek(self._left - 1, io.SEEK_CUR)
            self._left = 1
        while self._left:
            self._read(min(self._left, 2**20))

    def _read(self, size: int) -> bytes:
        data = self._stream.read(size)
        if len(data) < size:
            raise CorruptArchiveError("The file ends inside a record")
        self._left -= size
        return data

    def _read_line(self) -> bytes:
        line = self._stream.readline(min(self._left, _MAX_LINE_BYTES))
        self._left -= len(line)
        return line


def _read_header_fields(read_line: Callable[[], bytes]) -> dict[str, str]:
    """Parse header fields up to the first blank line.

    Repeated fields are joined with commas, and folded lines with spaces.
    """
    fields, name = {}, None
    while line := read_line().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name is not None:
            fields[name] += f" {line.strip()}"
            continue
        name, _, value = line.partition(":")
        name = name.strip().lower()
        value = value.strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields
