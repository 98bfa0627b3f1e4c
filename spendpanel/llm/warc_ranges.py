"""Task-level helpers to scan a WARC byte range for candidate record offsets or read its records.

An archive is uncompressed or, if its name ends in ``.gz``, has one gzip member per record. Ranges
are read through ``pyarrow.fs``, so archives must be on a file system that it supports.
"""

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

_GZIP_MAGIC = re.compile(b"\x1f\x8b\x08")
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_FIELD_LINES = re.compile(rb"(?:(?:[\w-]++:|[ \t])[^\r\n]*+\r\n)*+")
_PARTIAL_LINE = re.compile(rb"[^\r\n]*+\r?\Z")
_CONTENT_LENGTH = re.compile(
    rb"\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r", re.IGNORECASE
)
_BLANK_LINE = b"\r\n\r\n"
_INFLATE_BYTES = 1 << 14
_READ_AHEAD_BYTES = 1 << 20
_BATCH_BYTES = 1 << 22


class CorruptArchiveError(ValueError):
    """Raised when the record chain leads to an offset with no complete record."""


class _RecordBounds(NamedTuple):
    block_start: int
    end: int


class _Record(NamedTuple):
    header: str
    block: bytes
    successor: int


def resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark file URI to a PyArrow file system and path."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe="%/:@"))


def scan_range(file: str, start: int, range_bytes: int) -> pa.RecordBatch:
    """Return each candidate record offset in a range, with its first successor in a later range."""
    with _open(file) as source:
        buffer = _ArchiveBuffer(source, file, start, range_bytes)
        links = [
            (offset, next_offset)
            for offset in buffer.candidates()
            if (next_offset := buffer.successor(offset))
        ]
    offsets, targets = np.array(links, np.int64).reshape(-1, 2).T
    while (is_candidate := np.isin(targets, offsets)).any():
        targets[is_candidate] = targets[np.searchsorted(offsets, targets[is_candidate])]
    exits_range = (targets >= buffer.span) & (targets < buffer.left)
    columns = [
        pa.repeat(file, exits_range.sum()),
        start + offsets[exits_range],
        start + targets[exits_range],
    ]
    return pa.record_batch(columns, ["file", "offset", "target"])


def read_range(
    file: str, entry_offset: int, range_bytes: int, strict: bool
) -> Iterator[pa.RecordBatch]:
    """Yield batches of records, from a verified offset to the last record starting in its range."""
    rows, batch_bytes, offset = [], 0, 0
    with _open(file) as source:
        buffer = _ArchiveBuffer(
            source, file, entry_offset, range_bytes - entry_offset % range_bytes
        )
        while offset < buffer.span and (record := buffer.record(offset)):
            header, block, next_offset = record
            rows.append(
                {
                    "file": file,
                    "offset": entry_offset + offset,
                    "header": header,
                    "block": block,
                }
            )
            batch_bytes, offset = batch_bytes + len(block), next_offset
            if batch_bytes > _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows)
                rows, batch_bytes = [], 0
    if strict and offset < buffer.span:
        raise CorruptArchiveError(
            f"no whole record at byte {entry_offset + offset} of {file}"
        )
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


class _ArchiveBuffer:
    """A buffer of ``span`` archive bytes from ``start``, extended when a record runs past it."""

    def __init__(self, source: pa.NativeFile, name: str, start: int, span: int):
        self._source = source
        self._start = start
        self._data = bytearray()
        self._zipped = name.endswith(".gz")
        self.left = source.size() - start
        self.span = min(span, self.left)
        self._load(self.span)

    def candidates(self) -> list[int]:
        """Return the offsets in the span that look like the start of a record."""
        magic = _GZIP_MAGIC if self._zipped else _VERSION_LINE
        return [
            match.start()
            for match in magic.finditer(self._data)
            if match.start() < self.span
        ]

    def successor(self, offset: int) -> int | None:
        """Return the next record's offset. For uncompressed records, only the header is parsed."""
        parsed = self.record(offset) if self._zipped else self._plain_frame(offset)
        return parsed and parsed[-1]

    def record(self, offset: int) -> _Record | None:
        """Return the complete record at ``offset``, or None if there is none."""
        if self._zipped:
            return self._inflate(offset)
        bounds = self._plain_frame(offset)
        if bounds and bounds.end <= self.left:
            self._load(bounds.end)
        return bounds and _extract_record(self._data, offset, bounds, bounds.end)

    def _plain_frame(self, offset: int) -> _RecordBounds | None:
        """Parse an uncompressed record's bounds, loading more data while the header is partial."""
        while not (bounds := _parse_record_bounds(self._data, offset)):
            if len(self._data) == self.left or not _is_partial_header(
                self._data, offset
            ):
                return None
            self._load(2 * len(self._data) - offset)
        return bounds

    def _inflate(self, offset: int) -> _Record | None:
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        content = bytearray()
        bounds = None
        # Stop decompressing as soon as the gzip member cannot hold exactly one record.
        while offset < self.left and (
            len(content) <= bounds.end if bounds else _may_start_record(content)
        ):
            end = min(
                offset + max(_INFLATE_BYTES, 0 if bounds else len(content) // 4),
                self.left,
            )
            self._load(end)
            try:
                content += decompressor.decompress(self._data[offset:end])
            except zlib.error:
                return None
            offset = end - len(decompressor.unused_data)
            bounds = bounds or _parse_record_bounds(content, 0)
            if decompressor.eof:
                return (
                    _extract_record(content, 0, bounds, offset)
                    if bounds and bounds.end == len(content)
                    else None
                )
        return None

    def _load(self, end: int) -> None:
        loaded_bytes = len(self._data)
        if loaded_bytes < end:
            size = min(end + _READ_AHEAD_BYTES, self.left) - loaded_bytes
            self._data += self._source.read_at(size, self._start + loaded_bytes)


def _open(file: str) -> pa.NativeFile:
    filesystem, path = resolve_uri(file)
    return filesystem.open_input_file(path)


def _find_fields_end(data: bytearray, offset: int) -> int | None:
    """Return the end offset of the complete header field lines that follow a version line."""
    version_match = _VERSION_LINE.match(data, offset)
    return version_match and _FIELD_LINES.match(data, version_match.end()).end()


def _parse_record_bounds(data: bytearray, offset: int) -> _RecordBounds | None:
    """Return the block start and record end, or None if no valid header starts at ``offset``."""
    end = _find_fields_end(data, offset)
    length_match = (
        end
        and data.startswith(b"\r\n", end)
        and _CONTENT_LENGTH.search(data, offset, end)
    )
    return (
        _RecordBounds(end + 2, end + 2 + int(length_match[1]) + len(_BLANK_LINE))
        if length_match
        else None
    )


def _is_partial_header(data: bytearray, offset: int) -> bool:
    """Return whether the data from ``offset`` onwards is a prefix of a record header."""
    end = _find_fields_end(data, offset)
    return bool(end and _PARTIAL_LINE.match(data, end))


def _may_start_record(content: bytearray) -> bool:
    return len(content) < _INFLATE_BYTES or _is_partial_header(content, 0)


def _extract_record(
    data: bytearray, offset: int, bounds: _RecordBounds, next_offset: int
) -> _Record | None:
    block_end = bounds.end - len(_BLANK_LINE)
    if not data.startswith(_BLANK_LINE, block_end):
        return None
    header = data[offset : bounds.block_start].decode(errors="replace")
    return _Record(header, bytes(data[bounds.block_start : block_end]), next_offset)
