"""WARC record serialization (ISO 28500) and a scanner that recovers from corrupt records."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION.pattern)
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DIGESTS = ("md5", "sha1", "sha256", "sha512")
_MAX_MAGIC_BYTES = len(b"WARC/1.1\r\n")
_MAX_HEADER_BYTES = 4 << 20
_BUFFER_BYTES, _STEP_BYTES = 4 << 20, 16 << 10


class Entry(NamedTuple):
    """A byte range of an archive: a valid record, or a gap with the first ``fault`` found in it."""

    offset: int
    length: int
    headers: dict[str, str] | None = None
    payload: bytes | None = None
    fault: str | None = None


class _CorruptRecordError(Exception):
    """Raised when no valid record starts at an offset. The argument names the failed check."""


def encode_record(
    headers: Mapping[str, str | None], payload: bytes, compress: bool
) -> bytes:
    """Serialize a record, adding length and digest headers, optionally as its own gzip member."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    fields = {
        **headers,
        "WARC-Block-Digest": f"sha1:{digest}",
        "Content-Length": str(len(payload)),
    }
    lines = ["WARC/1.1"]
    for name, value in fields.items():
        if value is not None:
            lines.append(
                f"{name}: " + re.sub("[\x00-\x1f\x7f]", lambda m: quote(m[0]), value)
            )
    record = "\r\n".join(lines).encode() + _BLANK_LINE + payload + _BLANK_LINE
    return gzip.compress(record, compresslevel=4, mtime=0) if compress else record


def _parse_headers(data: bytes) -> tuple[dict[str, str], int, int]:
    """Return the headers, keyed by lowercase name, and the block's start and end offsets."""
    if not _VERSION.match(data):
        raise _CorruptRecordError("no_version_line")
    end = data.find(_BLANK_LINE, 0, _MAX_HEADER_BYTES)
    if end < 0:
        raise _CorruptRecordError("bad_header")
    lines = re.sub("\r\n[ \t]+", " ", data[:end].decode(errors="replace")).split(
        "\r\n"
    )[1:]
    fields = [line.partition(":") for line in lines]
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    names = [name.lower() for name, _, _ in fields]
    # A truncated header merges with the next record's header, producing duplicate fields.
    valid = all(names.count(name) == 1 for name in _REQUIRED_HEADERS) and all(
        f[1] for f in fields
    )
    if not valid or not re.fullmatch("[0-9]{1,18}", headers["content-length"]):
        raise _CorruptRecordError("bad_header")
    start = end + len(_BLANK_LINE)
    return headers, start, start + int(headers["content-length"])


def _parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Validate that ``data`` is exactly one record and return its headers and content block."""
    headers, start, end = _parse_headers(data)
    if data[end:] != _BLANK_LINE:
        raise _CorruptRecordError("bad_length")
    block = data[start:end]
    algorithm, _, expected = headers.get("warc-block-digest", "").lower().partition(":")
    if algorithm in _DIGESTS:
        digest = hashlib.new(algorithm, block).digest()
        encodings = (
            digest.hex(),
            base64.b32encode(digest).decode().lower().rstrip("="),
        )
        if expected.rstrip("=") not in encodings:
            raise _CorruptRecordError("bad_digest")
    return headers, block


class Scanner:
    """Bounded-memory reader for archives of uncompressed or individually gzipped records."""

    def __init__(self, file: BinaryIO, size: int, max_record_bytes: int):
        self._file = file
        self._size = size
        self._max_record_bytes = max_record_bytes
        self._buffer, self._buffer_start = b"", 0

    def __iter__(self) -> Iterator[Entry]:
        """Iterate over records and gaps in order, covering every byte of the archive once."""
        return self.entries(0, self._size)

    def entries(self, start: int, end: int) -> Iterator[Entry]:
        """Yield entries starting in ``[start, end)``. The last record may extend past ``end``."""
        offset, gap = start, None
        while offset < end:
            try:
                record = self._record_at(offset)
            except _CorruptRecordError as error:
                gap = gap or Entry(offset, 0, fault=str(error))
                offset = self._next_start(offset + 1, end)
                continue
            if gap:
                yield gap._replace(length=offset - gap.offset)
            yield record
            offset, gap = offset + record.length, None
        if gap:
            yield gap._replace(length=end - gap.offset)

    def seams(self, start: int, end: int) -> tuple[int, int] | None:
        """Return the offsets of a split's first record and of the first record after the split.

        The start and end of the archive serve as the outer boundaries. Return ``None`` if no record
        starts in the split, unless it is the first split.
        """
        first_offset, scan_end = (None if start else 0), start
        for entry in self.entries(start, end):
            if not entry.fault:
                first_offset = entry.offset if first_offset is None else first_offset
            scan_end = entry.offset + entry.length
        if first_offset is None:
            return None
        offsets = (
            entry.offset
            for entry in self.entries(scan_end, self._size)
            if not entry.fault
        )
        return first_offset, next(offsets, self._size)

    def _read(self, offset: int, size: int) -> bytes:
        size = min(size, self._size - offset)
        start = offset - self._buffer_start
        if start < 0 or start + size > len(self._buffer):
            self._file.seek(offset)
            self._buffer = self._file.read(max(size, _BUFFER_BYTES))
            self._buffer_start, start = offset, 0
        return self._buffer[start : start + size]

    def _next_start(self, offset: int, end: int) -> int:
        """Find the next candidate gzip member or version line. The search stops at ``end``."""
        for start in range(offset, end, _STEP_BYTES):
            if match := _RECORD_START.search(
                self._read(start, _STEP_BYTES + _MAX_MAGIC_BYTES)
            ):
                return start + match.start()
        return end

    def _record_at(self, offset: int) -> Entry:
        if self._read(offset, len(_GZIP_MAGIC)) == _GZIP_MAGIC:
            data, length = self._inflate(offset)
        else:
            head = self._read(offset, _STEP_BYTES)
            if _VERSION.match(head) and _BLANK_LINE not in head:
                head = self._read(offset, _MAX_HEADER_BYTES)
            length = _parse_headers(head)[2] + len(_BLANK_LINE)
            if offset + length > self._size:
                raise _CorruptRecordError("cut_off")
            if length > self._max_record_bytes:
                raise _CorruptRecordError("too_large")
            data = self._read(offset, length)
        return Entry(offset, length, *_parse_record(data))

    def _inflate(self, offset: int) -> tuple[bytes, int]:
        """Decompress a gzip member, verify its CRC, and return its data and compressed length."""
        inflater = zlib.decompressobj(zlib.MAX_WBITS + 16)
        data = bytearray()
        end = offset
        while not inflater.eof:
            chunk = self._read(end, _STEP_BYTES)
            if not chunk:
                raise _CorruptRecordError("cut_off")
            try:
                data += inflater.decompress(chunk)
            except zlib.error as error:
                raise _CorruptRecordError("bad_gzip") from error
            if len(data) > self._max_record_bytes:
                raise _CorruptRecordError("too_large")
            end += len(chunk)
        return bytes(data), end - len(inflater.unused_data) - offset
