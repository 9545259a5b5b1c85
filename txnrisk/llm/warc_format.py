"""Encoding and header-by-header scanning of WARC records (ISO 28500)."""

import gzip
import io
import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO

Headers = dict[str, str]

COMPRESSION_LEVEL = 1
MAX_HEADER_BYTES = 1 << 24
PEEK_BYTES = 512

_GZIP_MAGIC = b"\x1f\x8b"
# Gzip header with a single extra field, the conventional "sl", holding the member's compressed and uncompressed sizes.
_GZIP_HEADER_FORMAT = "<4s6x6sII"
_GZIP_HEADER_BYTES = struct.calcsize(_GZIP_HEADER_FORMAT)
_WITH_EXTRA_FIELD = b"\x1f\x8b\x08\x04"
_SKIP_LENGTHS = b"\x0c\x00sl\x08\x00"
_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")
_CONTINUATION_PATTERN = re.compile(r"\r?\n[ \t]+")
_LINE_BREAK_ESCAPES = str.maketrans({"\r": "%0D", "\n": "%0A"})


class CorruptArchiveError(ValueError):
    """Raised when a file is truncated or is not a valid WARC file."""


def encode_record(
    headers: Mapping[str, object], block: bytes, compress: bool = True
) -> bytes:
    """Encode a record, by default as a gzip member with its size. Line breaks in header values are percent-encoded."""
    fields = "".join(
        f"{name}: {str(value).translate(_LINE_BREAK_ESCAPES)}\r\n"
        for name, value in headers.items()
    )
    record = (
        f"WARC/1.1\r\n{fields}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )
    if not compress:
        return record
    body = zlib.compress(record, COMPRESSION_LEVEL, wbits=-15) + struct.pack(
        "<II", zlib.crc32(record), len(record)
    )
    return (
        struct.pack(
            _GZIP_HEADER_FORMAT,
            _WITH_EXTRA_FIELD,
            _SKIP_LENGTHS,
            _GZIP_HEADER_BYTES + len(body),
            len(record),
        )
        + body
    )


def split_header_and_body(message: bytes) -> tuple[bytes, bytes]:
    """Split a record or an HTTP message at its first blank line."""
    header, *rest = _BLANK_LINE_PATTERN.split(message, maxsplit=1)
    return header, rest[0] if rest else b""


def _parse_headers(raw_header: bytes) -> Headers:
    """Parse header fields into a dict keyed by lowercase name. Values of repeated fields are joined with commas."""
    version, *lines = (
        _CONTINUATION_PATTERN.sub(" ", raw_header.decode(errors="replace"))
        .strip("\r\n")
        .split("\n")
    )
    headers: Headers = {}
    for line in lines:
        name, _, value = line.partition(":")
        name = name.strip().lower()
        value = value.strip(" \t\r")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if (
        not version.startswith("WARC/")
        or not headers.get("content-length", "").isdecimal()
    ):
        raise CorruptArchiveError(f"Expected a WARC header, found {raw_header[:60]!r}")
    return headers


def _scan_uncompressed(
    stream: BinaryIO, needs_block: Callable[[Headers], bool]
) -> Iterator[tuple[Headers, bytes | None]]:
    while first_line := stream.readline(PEEK_BYTES):
        if not first_line.strip():
            continue
        raw_header = bytearray(first_line)
        while (line := stream.readline(MAX_HEADER_BYTES - len(raw_header))).strip(
            b"\r\n"
        ):
            raw_header += line
        headers = _parse_headers(bytes(raw_header))
        length = int(headers["content-length"])
        block = None
        if needs_block(headers):
            block = stream.read(length)
        else:
            stream.seek(length, io.SEEK_CUR)
        if stream.read(1) not in (b"\r", b"\n"):
            raise CorruptArchiveError(
                f"Record {headers.get('warc-record-id')} does not end where its length says"
            )
        yield headers, block


def scan_records(
    stream: BinaryIO, needs_block: Callable[[Headers], bool]
) -> Iterator[tuple[Headers, bytes | None]]:
    """Yield `(headers, block)` for each record. The block is None unless `needs_block(headers)` is true.

    Unneeded blocks are skipped with a seek in uncompressed files and in gzip members that store their size. In
    other gzip files the end of a block can only be found by decompressing it, so it is read and discarded in chunks.
    """
    offset, file_size = 0, stream.seek(0, io.SEEK_END)
    while offset < file_size:
        stream.seek(offset)
        prefix = stream.read(_GZIP_HEADER_BYTES)
        flags, extra_field, member_size, _ = struct.unpack(
            _GZIP_HEADER_FORMAT, prefix.ljust(_GZIP_HEADER_BYTES)
        )
        if (flags, extra_field) != (_WITH_EXTRA_FIELD, _SKIP_LENGTHS):
            stream.seek(offset)
            uncompressed = (
                gzip.GzipFile(fileobj=stream, mode="rb")
                if prefix.startswith(_GZIP_MAGIC)
                else stream
            )
            yield from _scan_uncompressed(uncompressed, needs_block)
            return
        if not len(prefix) < member_size <= file_size - offset:
            raise CorruptArchiveError(f"The record at byte {offset} is cut short")

        decompressor = zlib.decompressobj(wbits=31)
        remaining = member_size - len(prefix)
        record = decompressor.decompress(prefix)
        while remaining and not _BLANK_LINE_PATTERN.search(record):
            chunk_size = min(remaining, PEEK_BYTES + len(record))
            record += decompressor.decompress(stream.read(chunk_size))
            remaining -= chunk_size
        raw_header, partial_block = split_header_and_body(record)
        headers, block = _parse_headers(raw_header), None
        if needs_block(headers):
            block = (partial_block + decompressor.decompress(stream.read(remaining)))[
                : int(headers["content-length"])
            ]
        yield headers, block
        offset += member_size
