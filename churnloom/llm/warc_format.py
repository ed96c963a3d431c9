"""WARC 1.1 record serialization and parsing, with recovery from corruption.

An archive is a sequence of records, each uncompressed or inside a gzip member. A record is valid if its
header parses, it ends at its declared length, its block matches its digest, and its member's checksum is
correct. When validation fails, the reader resynchronizes by scanning from the next byte for a gzip header
or version line that starts a valid record. The skipped bytes are reported as a corrupt range. Within a
member, which may contain a whole archive, the reader first scans the decompressed bytes in the same way.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

from churnloom.session import register_module_by_value

register_module_by_value(__name__)

BLANK_LINE = b"\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/\d\.\d\r\n")
_RECORD_START_PATTERN = re.compile(_GZIP_MAGIC + b"|" + _VERSION_LINE.pattern)
_MAX_START_MARKER_BYTES = len(b"WARC/1.1\r\n")

_MAX_HEADER_BYTES = 4 << 20
_READ_BYTES = 4 << 20
_CHUNK_BYTES = 16 << 10


class WarcRecord(NamedTuple):
    """A valid record with lowercase field names. `offset` is the start of the record or its gzip member."""

    offset: int
    fields: dict[str, str]
    block: bytes


class CorruptRange(NamedTuple):
    """A quarantined byte range and its validation error.

    For a range "inside a gzip member", `offset` is the member's start and `length` is in decompressed bytes.
    """

    offset: int
    length: int
    problem: str


class CorruptRecordError(Exception):
    """Raised when a record or gzip member fails validation."""


def sha1_digest(content: bytes) -> str:
    """Return the SHA-1 digest in uppercase Base32, the conventional WARC encoding."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting fields that are None and adding the block's digest and length."""
    headers = {
        **fields,
        "WARC-Block-Digest": f"sha1:{sha1_digest(block)}",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return b"".join(["\r\n".join(lines).encode(), BLANK_LINE, block, BLANK_LINE])


def scan_archive(
    file: pa.NativeFile, max_record_bytes: int
) -> Iterator[WarcRecord | CorruptRange]:
    """Yield an archive's valid records and corrupt ranges, holding one record in memory at a time."""
    archive = _BufferedArchiveReader(file)
    position = 0
    corrupt_range = None
    while position < archive.size:
        stream = _RecordStream(archive, position)
        try:
            for item in stream.records(max_record_bytes):
                if corrupt_range:
                    yield corrupt_range
                corrupt_range = None
                yield item
            position = stream.end
        except CorruptRecordError as error:
            corrupt_range = corrupt_range or CorruptRange(position, 0, str(error))
            position = archive.next_start(position + 1)
            corrupt_range = corrupt_range._replace(
                length=position - corrupt_range.offset
            )
    if corrupt_range:
        yield corrupt_range


class _BufferedArchiveReader:
    """Buffers large file reads and serves them in small chunks."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file, self.size = file, file.size()
        self._start, self._loaded = 0, b""

    def chunk(self, position: int) -> bytes:
        """Return up to `_CHUNK_BYTES` bytes starting at `position`, or empty bytes at EOF."""
        end = min(position + _CHUNK_BYTES, self.size)
        if position < end and not (
            self._start <= position and end <= self._start + len(self._loaded)
        ):
            self._start = position
            self._loaded = self._file.read_at(
                min(_READ_BYTES, self.size - position), position
            )
        return self._loaded[position - self._start : end - self._start]

    def next_start(self, position: int) -> int:
        """Return the first candidate member or record offset from `position`, or the file size if none."""
        while position < self.size:
            if match := _RECORD_START_PATTERN.search(self.chunk(position)):
                return position + match.start()
            position += _CHUNK_BYTES - _MAX_START_MARKER_BYTES
        return self.size


class _RecordStream:
    """Reads one uncompressed record or one gzip member at an offset. `end` tracks the read position."""

    def __init__(self, archive: _BufferedArchiveReader, position: int) -> None:
        self._archive = archive
        self._offset = position
        self.end = position
        is_gzip = archive.chunk(position).startswith(_GZIP_MAGIC)
        self._inflater = zlib.decompressobj(wbits=31) if is_gzip else None
        self._pending = bytearray()

    def records(self, max_bytes: int) -> Iterator[WarcRecord | CorruptRange]:
        """Yield records and corrupt ranges, verifying a member's checksum before yielding its last record."""
        if self._inflater is None:
            yield self._next_record(max_bytes)
            self.end -= len(self._pending)
            return
        has_more = True
        while has_more:
            corrupt_range, record = self._next_in_member(max_bytes)
            has_more = self._fill(1)
            if corrupt_range:
                yield corrupt_range._replace(
                    problem=f"{corrupt_range.problem}, inside a gzip member"
                )
            yield record

    def _next_in_member(self, max_bytes: int) -> tuple[CorruptRange | None, WarcRecord]:
        """Return the skipped corrupt range, if any, and the member's next valid record."""
        corrupt_range = None
        while True:
            try:
                return corrupt_range, self._next_record(max_bytes)
            except CorruptRecordError as error:
                corrupt_range = corrupt_range or CorruptRange(
                    self._offset, 0, str(error)
                )
            if (skipped_bytes := self._skip_to_version_line()) is None:
                raise CorruptRecordError(corrupt_range.problem)
            corrupt_range = corrupt_range._replace(
                length=corrupt_range.length + skipped_bytes
            )

    def _skip_to_version_line(self) -> int | None:
        """Skip to the next version line and return the number of bytes skipped, or None if not found."""
        skipped_bytes = 0
        while not (match := _VERSION_LINE.search(self._pending, 1)):
            skipped_bytes += max(len(self._pending) - _MAX_START_MARKER_BYTES, 0)
            del self._pending[:-_MAX_START_MARKER_BYTES]
            if not self._fill(len(self._pending) + 1):
                return None
        del self._pending[: match.start()]
        return skipped_bytes + match.start()

    def _next_record(self, max_bytes: int) -> WarcRecord:
        self._fill(_MAX_START_MARKER_BYTES)
        if not _VERSION_LINE.match(self._pending):
            raise CorruptRecordError("no version line")
        while (header_end := self._pending.find(BLANK_LINE)) < 0:
            if len(self._pending) > _MAX_HEADER_BYTES or not self._fill(
                len(self._pending) + 1
            ):
                raise CorruptRecordError("header without an end")
        fields = _parse_fields(
            self._pending[_MAX_START_MARKER_BYTES:header_end].decode(errors="replace")
        )
        if (
            not re.fullmatch(r"[0-9]{1,18}", fields.get("content-length", ""))
            or "warc-type" not in fields
        ):
            raise CorruptRecordError("required field missing or malformed")
        if (length := int(fields["content-length"])) > max_bytes:
            raise CorruptRecordError("record too large")

        start = header_end + len(BLANK_LINE)
        end = start + length + len(BLANK_LINE)
        if not self._fill(end):
            raise CorruptRecordError("record cut short")
        if self._pending[start + length : end] != BLANK_LINE:
            raise CorruptRecordError("record does not end at its length")
        block = bytes(self._pending[start : start + length])
        if not _matches_digest(block, fields.get("warc-block-digest", "")):
            raise CorruptRecordError("block differs from its digest")
        del self._pending[:end]
        return WarcRecord(self._offset, fields, block)

    def _fill(self, size: int) -> bool:
        """Buffer at least `size` bytes and return whether that many were available."""
        decompressor = self._inflater
        while len(self._pending) < size and not (decompressor and decompressor.eof):
            chunk = self._archive.chunk(self.end)
            if not chunk and decompressor:
                raise CorruptRecordError("gzip member cut short")
            if not chunk:
                break
            try:
                self._pending += (
                    decompressor.decompress(chunk) if decompressor else chunk
                )
            except zlib.error:
                raise CorruptRecordError("gzip member corrupt") from None
            self.end += len(chunk) - (
                len(decompressor.unused_data) if decompressor else 0
            )
        return len(self._pending) >= size


def _parse_fields(header: str) -> dict[str, str]:
    lines = [
        line.partition(":") for line in re.sub(r"\r\n[ \t]+", " ", header).split("\r\n")
    ]
    fields = {name.lower(): value.strip(" \t") for name, _, value in lines}
    # A truncated header runs into the next record's header, producing a duplicate WARC-Type field.
    type_count = sum(name.lower() == "warc-type" for name, _, _ in lines)
    if type_count > 1 or not all(colon for _, colon, _ in lines):
        raise CorruptRecordError("malformed header")
    return fields


def _matches_digest(block: bytes, labelled_digest: str) -> bool:
    """Check the block against a Base32 or hex digest. A missing or unsupported algorithm always passes."""
    algorithm, _, expected = labelled_digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, block).digest()
    return expected.rstrip("=") in (
        digest.hex(),
        base64.b32encode(digest).decode().lower().rstrip("="),
    )
