"""Encode and parse WARC records (ISO 28500), with an archive scanner that recovers from corruption."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE_PATTERN = re.compile(rb"WARC/[01]\.\d{1,2}\r\n")
_ENTRY_START_PATTERN = re.compile(_GZIP_MAGIC + b"|" + _VERSION_LINE_PATTERN.pattern)
_BLANK_LINE = b"\r\n\r\n"
_HEADER_END_PATTERN = re.compile(_BLANK_LINE + b"|\r\n" + _VERSION_LINE_PATTERN.pattern)
_MAX_MATCH_BYTES = len(b"\r\nWARC/0.18\r\n")
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_WINDOW_BYTES = 1 << 20
_STEP_BYTES = 1 << 13


class CorruptRecordError(Exception):
    """Raised when validation fails. The message is recorded as the gap's `damage`."""


class Record(NamedTuple):
    """A valid record and its byte range in the file. Header names are lowercase."""

    offset: int
    length: int
    headers: dict[str, str]
    payload: bytes


class Gap(NamedTuple):
    """A quarantined byte range and the first validation error found in it."""

    offset: int
    length: int
    damage: str


def encode_record(
    headers: Mapping[str, object], block: bytes, compression_level: int | None
) -> bytes:
    """Encode a record as one gzip member, or uncompressed if the level is None. Headers set to None are omitted."""
    digest = hashlib.sha256(block).hexdigest()
    fields = {
        **headers,
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Length": len(block),
    }
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    record = b"".join([f"WARC/1.1\r\n{header_text}\r\n".encode(), block, _BLANK_LINE])
    if compression_level is None:
        return record
    compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
    return compressor.compress(record) + compressor.flush()


def scan_archive(
    file: pa.NativeFile, max_record_bytes: int, start: int = 0, stop: int | None = None
) -> Iterator[Record | Gap]:
    """Yield the valid records of an uncompressed or gzipped archive, and the gaps between them, in file order.

    After a validation failure, the scan searches for the next gzip member or version line, beginning one byte after
    the start of the failed entry. A candidate ends the gap only if it passes validation.

    `start` and `stop` both advance to the next valid record, so consecutive splits yield the same entries as a full
    scan. The only exception is a boundary that lands on a record nested in another's payload, which raises ValueError.
    """
    reader = _BufferedReader(file)
    position = (
        _find_next_valid_offset(reader, start, max_record_bytes, stop) if start else 0
    )
    gap = None
    if stop is not None and position >= stop:
        return
    stop = (
        reader.size
        if stop is None
        else _find_next_valid_offset(reader, stop, max_record_bytes)
    )
    while position < stop:
        try:
            entries, end = _read_entries_at(reader, position, max_record_bytes)
        except CorruptRecordError as error:
            gap = gap or Gap(position, 0, str(error))
            position = reader.find(_ENTRY_START_PATTERN, position + 1)
            continue
        if gap:
            yield gap._replace(length=position - gap.offset)
        yield from entries
        position, gap = end, None
    if position > stop:
        raise ValueError(
            f"the record at byte {stop} lies inside another, so this archive can't be read in ranges"
        )
    if gap:
        yield gap._replace(length=stop - gap.offset)


class _BufferedReader:
    """Random-access file reader that uses a single buffer to serve many small reads from a few large ones."""

    def __init__(self, file: pa.NativeFile) -> None:
        self.size = file.size()
        self._file = file
        self._start = 0
        self._bytes = b""

    def read(self, start: int, length: int) -> bytes:
        stop = min(start + length, self.size)
        if start >= stop:
            return b""
        if start < self._start or stop > self._start + len(self._bytes):
            self._start = start
            self._bytes = self._file.read_at(
                min(max(length, _WINDOW_BYTES), self.size - start), start
            )
        return self._bytes[start - self._start : stop - self._start]

    def find(
        self, pattern: re.Pattern[bytes], start: int, stop: int | None = None
    ) -> int:
        """Return the next offset of a short pattern, or the file size if not found. May miss matches past `stop`."""
        for position in range(start, self.size if stop is None else stop, _STEP_BYTES):
            if match := pattern.search(
                self.read(position, _STEP_BYTES + _MAX_MATCH_BYTES)
            ):
                return position + match.start()
        return self.size


def _find_next_valid_offset(
    reader: _BufferedReader, start: int, max_bytes: int, stop: int | None = None
) -> int:
    """Return the offset of the first valid gzip member or record from `start`, or the end of the range if none."""
    stop = reader.size if stop is None else min(stop, reader.size)
    while (start := reader.find(_ENTRY_START_PATTERN, start, stop)) < stop:
        try:
            _read_entries_at(reader, start, max_bytes)
            return start
        except CorruptRecordError:
            start += 1
    return stop


def _read_entries_at(
    reader: _BufferedReader, start: int, max_bytes: int
) -> tuple[list[Record | Gap], int]:
    if reader.read(start, len(_GZIP_MAGIC)) != _GZIP_MAGIC:
        record = _read_record_at(reader, start, max_bytes)
        return [record], start + record.length
    content, end = _decompress_member(reader, start, max_bytes)
    # A gzip member may contain several records, and its content may have been corrupted before compression.
    entries = [
        entry._replace(offset=start, length=end - start)
        for entry in _parse_member_entries(content, max_bytes)
    ]
    return entries or [Gap(start, end - start, "empty gzip member")], end


def _parse_member_entries(content: bytes, max_bytes: int) -> Iterator[Record | Gap]:
    """Yield the records in a decompressed gzip member, plus a single gap if any part of it is corrupt."""
    reader = _BufferedReader(pa.BufferReader(content))
    position = 0
    gap_reported = False
    while position < reader.size:
        try:
            record = _read_record_at(reader, position, max_bytes)
        except CorruptRecordError as error:
            if not gap_reported:
                yield Gap(position, 0, str(error))
            position, gap_reported = (
                reader.find(_VERSION_LINE_PATTERN, position + 1),
                True,
            )
        else:
            yield record
            position += record.length


def _decompress_member(
    reader: _BufferedReader, position: int, max_bytes: int
) -> tuple[bytes, int]:
    """Return a gzip member's decompressed content and end offset. zlib verifies the CRC and length."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = bytearray()
    while not decompressor.eof:
        compressed = reader.read(position, _STEP_BYTES)
        if not compressed:
            raise CorruptRecordError("truncated gzip member")
        try:
            content += decompressor.decompress(compressed)
        except zlib.error:
            raise CorruptRecordError("corrupt gzip member") from None
        if len(content) > max_bytes:
            raise CorruptRecordError("oversized gzip member")
        position += len(compressed)
    return bytes(content), position - len(decompressor.unused_data)


def _read_record_at(reader: _BufferedReader, start: int, max_bytes: int) -> Record:
    if not _VERSION_LINE_PATTERN.match(reader.read(start, _MAX_MATCH_BYTES)):
        raise CorruptRecordError("no version line")
    header_end = reader.find(_HEADER_END_PATTERN, start)
    if (
        reader.read(header_end, len(_BLANK_LINE)) != _BLANK_LINE
        or header_end - start > max_bytes
    ):
        raise CorruptRecordError("unfinished header")
    headers = _parse_headers(reader.read(start, header_end - start))
    block_start = header_end + len(_BLANK_LINE)
    block_bytes = int(headers["content-length"])
    if reader.read(block_start + block_bytes, len(_BLANK_LINE)) != _BLANK_LINE:
        raise CorruptRecordError("wrong content length")
    if block_bytes > max_bytes:
        raise CorruptRecordError("oversized record")
    block = reader.read(block_start, block_bytes)
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    if "warc-block-digest" in headers:
        _check_digest(headers["warc-block-digest"], block)
    elif "warc-payload-digest" in headers and headers["warc-type"] != "revisit":
        _check_digest(headers["warc-payload-digest"], payload)
    return Record(
        start, block_start + block_bytes + len(_BLANK_LINE) - start, headers, payload
    )


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    headers: dict[str, str] = {}
    for line in re.sub(r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")).split(
        "\r\n"
    )[1:]:
        name, colon, value = line.partition(":")
        name = name.lower()
        # A duplicate type or id means the header was truncated and runs into the next record.
        if not colon or (name in headers and name in ("warc-type", "warc-record-id")):
            raise CorruptRecordError("malformed header")
        headers.setdefault(name, value.strip(" \t"))
    has_length = re.fullmatch(r"[0-9]{1,18}", headers.get("content-length", ""))
    if not (
        has_length and {"warc-type", "warc-record-id", "warc-date"} <= headers.keys()
    ):
        raise CorruptRecordError("missing mandatory field")
    return headers


def _check_digest(expected_digest: str, content: bytes) -> None:
    """Verify a base16 or base32 digest, as writers use both. Digests with an unknown algorithm pass unchecked."""
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        if value != digest.hex() and value.rstrip("=") != base64.b32encode(
            digest
        ).decode().lower().rstrip("="):
            raise CorruptRecordError("wrong digest")
