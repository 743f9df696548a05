"""Serialize and parse WARC records (ISO 28500), uncompressed or with one gzip member per record."""

import gzip
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from io import SEEK_CUR, BufferedIOBase, BufferedReader

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header whose only extra field, "sl", stores the member length and the uncompressed record length.
_SIZED_HEADER = "<4s6x6sII"
_SIZED_HEADER_BYTES = struct.calcsize(_SIZED_HEADER)
_WITH_EXTRA = _GZIP_MAGIC + b"\x08\x04"
_SKIP_LENGTHS = b"\x0c\x00sl\x08\x00"
_HEADER_CHUNK_BYTES = 768

Headers = dict[str, str]
Record = tuple[Headers, Callable[[], bytes]]


class DamagedArchiveError(ValueError):
    """Raised when an archive is truncated or has invalid data where a record should start."""


def serialize_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, omitting null headers and percent-encoding line breaks in the others."""
    fields = [
        f"{name}: {value}" for name, value in headers.items() if value is not None
    ]
    lines = [field.replace("\r", "%0D").replace("\n", "%0A") for field in fields]
    header_text = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE])


def build_gzip_member(record: bytes, level: int) -> bytes:
    """Compress ``record`` into a gzip member that stores its own length, so readers can skip it."""
    body = zlib.compress(record, level, -zlib.MAX_WBITS) + struct.pack(
        "<II", zlib.crc32(record), len(record)
    )
    return (
        struct.pack(
            _SIZED_HEADER,
            _WITH_EXTRA,
            _SKIP_LENGTHS,
            _SIZED_HEADER_BYTES + len(body),
            len(record),
        )
        + body
    )


def _parse_headers(header_bytes: bytes) -> Headers:
    """Parse a record header into a dict keyed by lowercase field name. Duplicate fields keep the last value."""
    version, *lines = (
        header_bytes.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\n")
    )
    fields = (line.partition(":") for line in lines)
    headers = {
        name.strip().lower(): value.strip(" \t\r")
        for name, colon, value in fields
        if colon
    }
    if (
        not version.startswith("WARC/")
        or not headers.get("content-length", "").isdecimal()
    ):
        raise DamagedArchiveError(f"Not a record header: {header_bytes[:40]!r}")
    return headers


def _whole(block: bytes, expected_length: int) -> bytes:
    if len(block) != expected_length:
        raise DamagedArchiveError("The archive ends inside a record.")
    return block


def _read_member_record(member: bytes) -> Record:
    """Read the record in a gzip member, decompressing the header eagerly and the block lazily."""
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    buffer = decompressor.decompress(member, _HEADER_CHUNK_BYTES)
    while _BLANK_LINE not in buffer and (
        chunk := decompressor.decompress(decompressor.unconsumed_tail, len(buffer))
    ):
        buffer += chunk
    header_bytes, _, block_prefix = buffer.partition(_BLANK_LINE)
    headers = _parse_headers(header_bytes)
    length = int(headers["content-length"])

    def read_block() -> bytes:
        remainder = decompressor.decompress(decompressor.unconsumed_tail)
        # The checksum is only verified at the end of the member.
        return _whole(
            (block_prefix + remainder)[:length] if decompressor.eof else b"", length
        )

    return headers, read_block


def _iter_stream_records(stream: BufferedIOBase) -> Iterator[Record]:
    for first_line in iter(stream.readline, b""):
        if first_line.isspace():
            continue
        header_bytes = first_line
        while (line := stream.readline()).strip(b"\r\n"):
            header_bytes += line
        headers = _parse_headers(header_bytes)
        length = int(headers["content-length"])
        block_end = stream.tell() + length
        yield headers, lambda length=length: _whole(stream.read(length), length)
        stream.seek(block_end - stream.tell(), SEEK_CUR)


def iter_records(stream: BufferedReader) -> Iterator[Record]:
    """Yield each record's headers and a lazy block reader that is only valid until the next record.

    Unread blocks are skipped in uncompressed files and in gzip members that store their length. In other
    gzip files they must be decompressed to find the next record, and are then discarded.
    """
    while prefix := stream.read(_SIZED_HEADER_BYTES):
        flags, extra_field, member_size, _ = struct.unpack(
            _SIZED_HEADER, prefix.ljust(_SIZED_HEADER_BYTES)
        )
        if (flags, extra_field) != (_WITH_EXTRA, _SKIP_LENGTHS):
            stream.seek(-len(prefix), SEEK_CUR)
            yield from _iter_stream_records(
                gzip.GzipFile(fileobj=stream)
                if prefix.startswith(_GZIP_MAGIC)
                else stream
            )
            return
        yield _read_member_record(
            _whole(prefix + stream.read(member_size - len(prefix)), member_size)
        )


def payload(headers: Headers, block: bytes) -> bytes:
    """Return the raw message body of an HTTP record, or the entire block of any other record."""
    return (
        block.partition(_BLANK_LINE)[2]
        if headers.get("content-type", "").startswith("application/http")
        else block
    )
