"""Executor-side I/O for WARC files (ISO 28500), uncompressed or with one gzip member per record."""

import re
import zlib
from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem

LINE_END = "\r\n"
VERSION_LINE = "WARC/1.1"

# Magic bytes for WARC records and gzip members, and the terminator for headers and records.
_PLAIN_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"

_GZIP_WBITS = 31
_HEADER = re.compile(
    rb"WARC/1\.\d\r\n((?:[!-9;-~]++:[^\r\n]*+\r\n|[ \t][^\r\n]*+\r\n)*+)"
)
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")
_CHUNK_BYTES = 1 << 13


class Record(NamedTuple):
    """A parsed WARC record: headers keyed by lowercase name, content block and end offset."""

    headers: dict[str, str]
    block: bytes | None
    successor: int


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    if re.match(r"\w+:/", path):
        return FileSystem.from_uri(quote(path, safe=":/@"))
    return LocalFileSystem(), path


def write_files(
    records: Iterator[bytes], folder: str, file_bytes: int, gzip_level: int | None
) -> Iterator[tuple[str, int]]:
    """Write records to new files of about ``file_bytes``, yielding each file's path and size."""
    for first_record in records:
        path = f"{folder}/{uuid4().hex}.warc" + ("" if gzip_level is None else ".gz")
        fs, fs_path = _resolve_filesystem(path)
        fs.create_dir(fs_path.rpartition("/")[0])
        size = 0
        with fs.open_output_stream(
            fs_path, compression=None, buffer_size=1 << 20
        ) as stream:
            for record in chain([first_record], records):
                if gzip_level is not None:
                    record = zlib.compress(record, gzip_level, _GZIP_WBITS)
                size += stream.write(record)
                if size >= file_bytes:
                    break
        yield path, size


class Split:
    """Reader for the byte range ``[start, stop)`` of a file. Records may extend past ``stop``."""

    def __init__(self, path: str, start: int, stop: int):
        fs, fs_path = _resolve_filesystem(path)
        self._file: pa.NativeFile = fs.open_input_file(fs_path)
        self._size = self._file.size()
        self.start, self.stop = start, min(stop, self._size)
        self._buffer = self._file.read_at(self.stop - start + _CHUNK_BYTES, start)

    def __enter__(self) -> "Split":
        return self

    def __exit__(self, *exc_info) -> None:
        self._file.close()

    def candidates(self) -> dict[int, int]:
        """Map each well-formed record's start offset to its end, even for those inside payloads."""
        successors = {}
        for magic in (_PLAIN_MAGIC, _GZIP_MAGIC):
            for match in re.finditer(re.escape(magic), self._buffer):
                offset = self.start + match.start()
                if offset < self.stop and (
                    record := self.record_at(offset, with_block=False)
                ):
                    successors[offset] = record.successor
        return successors

    def record_at(self, offset: int, with_block: bool = True) -> Record | None:
        """Parse the record at ``offset``, or return None if it is truncated or malformed."""
        if self._read(offset, len(_GZIP_MAGIC)) != _GZIP_MAGIC:
            return _parse_record(self._read, offset, with_block)
        content, successor = self._inflate(offset)
        record = _parse_record(
            lambda pos, n_bytes: content[pos : pos + n_bytes], 0, with_block
        )
        fills_member = record is not None and record.successor == len(content)
        return record._replace(successor=successor) if fills_member else None

    def _read(self, offset: int, n_bytes: int) -> bytes:
        buffer_offset = offset - self.start
        if buffer_offset + n_bytes <= len(self._buffer):
            return self._buffer[buffer_offset : buffer_offset + n_bytes]
        return self._file.read_at(n_bytes, offset) if offset < self._size else b""

    def _inflate(self, offset: int) -> tuple[bytes, int]:
        """Decompress a gzip member and return its content and end offset.

        The content is empty if the member is corrupt or is not a WARC record.
        """
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        while not decompressor.eof:
            chunk = self._read(offset, _CHUNK_BYTES)
            offset += len(chunk)
            try:
                content += decompressor.decompress(chunk)
            except zlib.error:
                return b"", offset
            if not chunk or not _PLAIN_MAGIC.startswith(content[: len(_PLAIN_MAGIC)]):
                return b"", offset
        return bytes(content), offset - len(decompressor.unused_data)


def _parse_record(
    read: Callable[[int, int], bytes], offset: int, with_block: bool
) -> Record | None:
    read_size = 1 << 10
    while True:
        buffer = read(offset, read_size)
        header = _HEADER.match(buffer)
        if header is None or len(buffer) < read_size or b"\n" in buffer[header.end() :]:
            break
        read_size *= 4
    if header is None or not buffer.startswith(b"\r\n", header.end()):
        return None
    lines = _FOLDED_LINE.sub(" ", header[1].decode(errors="replace")).split(LINE_END)[
        :-1
    ]
    fields = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    content_length = headers.get("content-length", "")
    if not (content_length.isdecimal() and len(content_length) < 19):
        return None
    block_start = offset + header.end() + len(LINE_END)
    block_end = block_start + int(content_length)
    if read(block_end, len(_BLANK_LINE)) != _BLANK_LINE:
        return None
    block = read(block_start, int(content_length)) if with_block else None
    return Record(headers, block, block_end + len(_BLANK_LINE))
