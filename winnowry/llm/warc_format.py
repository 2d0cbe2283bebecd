"""Encode and decode compressed web archives (WARC, ISO 28500), which store one gzip member per record."""

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

# The start of a gzip member: two magic bytes followed by the deflate compression method code.
GZIP_MAGIC = b"\x1f\x8b\x08"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_HEADER_TERMINATOR = b"\r\n\r\n"
_VERSION_PATTERN = re.compile(rb"WARC/\d+\.\d+\r\n")
_HTTP_HEADER_PATTERN = re.compile(rb"HTTP/.*?\r?\n\r?\n", re.DOTALL)
_FOLDED_LINE_PATTERN = re.compile(r"\r\n[ \t]+")
_FIRST_READ_BYTES, _MAX_READ_BYTES = 4096, 1 << 20
# Maximum size of a stored (uncompressed) deflate block, after which deflate must write a new block header.
_MAX_STORED_BYTES = 65_535


class GzipMember(NamedTuple):
    """The byte range ``[start, end)``: a record, or corrupt data if ``headers`` is None. Header names are lowercase."""

    start: int
    end: int
    headers: dict[str, str] | None = None
    block: bytes | None = None

    @property
    def payload(self) -> bytes | None:
        """The record's content without HTTP response headers. Any content or transfer encoding is left as is."""
        is_http = self.headers and self.headers.get("content-type", "").startswith(
            "application/http"
        )
        header_match = is_http and _HTTP_HEADER_PATTERN.match(self.block)
        return self.block[header_match.end() :] if header_match else self.block


def encode_record(headers: Mapping[str, object], block: bytes, level: int = 6) -> bytes:
    """Encode a record as one gzip member, omitting headers that are None and escaping line breaks in values."""
    fields = {
        name: value
        for name, value in {**headers, "Content-Length": len(block)}.items()
        if value is not None
    }
    lines = (
        f"{name}: {value}".replace("\r", "%0D").replace("\n", "%0A")
        for name, value in fields.items()
    )
    header_bytes = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        b"".join([header_bytes, _HEADER_TERMINATOR, block, _HEADER_TERMINATOR]),
        level,
        _GZIP_WBITS,
    )


class WarcReader:
    """Reads any byte range of an open archive without an index and without scanning from the start of the file."""

    def __init__(self, file: BinaryIO, size: int):
        self._file, self._size = file, size
        self._buffer, self._buffer_start = b"", 0

    def members(self, start: int, end: int) -> Iterator[GzipMember]:
        """Yield the records that start in ``[start, end)``, each followed by any corrupt range directly after it.

        Reading ranges that partition a file gives exactly the same members as reading the whole file at once.
        """
        return self._follow(self._first_record(start, end) if start else 0, end)

    def _follow(self, position: int, end: int) -> Iterator[GzipMember]:
        """Like ``members``, but starting from a known member boundary."""
        while position < end:
            if record := self._decode(position):
                yield record
                position = record.end
                if position < end or position == self._size or self._decode(position):
                    continue
            next_record = self._scan(position + 1, self._size)
            corrupt_range = GzipMember(
                position, next_record.start if next_record else self._size
            )
            yield corrupt_range
            position = corrupt_range.end

    def _first_record(self, start: int, end: int) -> int:
        """Return the offset of the first record in ``[start, end)``, or an offset of at least ``end`` if there is none."""
        candidate = self._scan(start, end)
        if candidate is None:
            return end
        if self._is_outermost(candidate):
            return candidate.start
        # The candidate is nested or closely followed by corrupt data. To tell which, read from an earlier known boundary.
        return max(
            member.end for member in self._follow(self._certain_start(start), start)
        )

    def _is_outermost(self, record: GzipMember) -> bool:
        """Check that a record is not nested inside another.

        A crawled archive can be stored verbatim in a record. Its records look valid, but sequential decoding soon fails.
        """
        current = record
        while (
            current
            and current.end < self._size
            and current.end - record.start <= _MAX_STORED_BYTES
        ):
            current = self._decode(current.end)
        return current is not None

    def _certain_start(self, offset: int) -> int:
        """Find an earlier member boundary. Doubling the lookback keeps the cost proportional to the ambiguous region."""
        lookback = _MAX_STORED_BYTES
        while 2 * lookback < offset:
            candidate = self._scan(offset - 2 * lookback, offset - lookback)
            if candidate and self._is_outermost(candidate):
                return candidate.start
            lookback *= 2
        return 0

    def _scan(self, start: int, end: int) -> GzipMember | None:
        """Scan for gzip magic bytes and return the first valid record that starts in ``[start, end)``."""
        while start < end:
            length = min(_FIRST_READ_BYTES, end - start)
            magic_offset = self._read(start, length + len(GZIP_MAGIC) - 1).find(
                GZIP_MAGIC
            )
            if magic_offset >= 0 and (record := self._decode(start + magic_offset)):
                return record
            start += length if magic_offset < 0 else magic_offset + 1
        return None

    def _decode(self, start: int) -> GzipMember | None:
        """Decode the gzip member at ``start``. Return None unless it has a valid checksum and exactly one WARC record."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        position = start
        read_size = _FIRST_READ_BYTES
        while not decompressor.eof:
            chunk = self._read(position, read_size)
            try:
                content += decompressor.decompress(chunk)
            except zlib.error:
                return None
            if not chunk or not b"WARC/".startswith(content[:5]):
                return None
            position = position + len(chunk)
            read_size = min(2 * read_size, _MAX_READ_BYTES)

        header_bytes, _, body = bytes(content).partition(_HEADER_TERMINATOR)
        lines = _FOLDED_LINE_PATTERN.sub(
            " ", header_bytes.decode(errors="replace")
        ).split("\r\n")[1:]
        headers = {
            name.lower(): value.strip(" \t")
            for name, _, value in (line.partition(":") for line in lines)
        }
        length = headers.get("content-length", "")
        if not (
            _VERSION_PATTERN.match(header_bytes)
            and "warc-type" in headers
            and length.isdecimal()
        ):
            return None
        block = body[: int(length)]
        trailer = body[int(length) :]
        if len(block) < int(length) or trailer.strip(b"\r\n"):
            return None
        return GzipMember(
            start, position - len(decompressor.unused_data), headers, block
        )

    def _read(self, start: int, length: int) -> bytes:
        buffer_end = self._buffer_start + len(self._buffer)
        if start < self._buffer_start or min(start + length, self._size) > buffer_end:
            self._file.seek(start)
            self._buffer, self._buffer_start = (
                self._file.read(length + _MAX_READ_BYTES),
                start,
            )
        return self._buffer[
            start - self._buffer_start : start - self._buffer_start + length
        ]
