"""Read and write WARC 1.1 records (ISO 28500), with one gzip member per record."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

DOUBLE_CRLF = b"\r\n\r\n"

_GZIP_WBITS = zlib.MAX_WBITS | 16
_CHUNK_BYTES = 16 << 10
_MAX_HEADER_BYTES = 16 << 20


@dataclass(frozen=True)
class WarcRecord:
    """A parsed WARC record.

    Attributes:
        offset: Byte offset of the record's gzip member in the file.
        fields: WARC header fields, keyed by lowercase name.
        fault: Validation error message, or None if the framing and digests are valid.
    """

    offset: int
    fields: Mapping[str, str]
    block: bytes = b""
    fault: str | None = None

    def http_message(self) -> tuple[dict[str, str], bytes]:
        """Return the HTTP headers and payload. A non-HTTP block is returned whole as the payload."""
        if not self.fields.get("content-type", "").startswith("application/http"):
            return {}, self.block
        header, _, payload = self.block.partition(DOUBLE_CRLF)
        return _parse_header_fields(header), payload


def format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def build_gzip_member(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize and gzip a record, adding its length and block digest and omitting None fields."""
    digest = format_digest(hashlib.sha1(block).digest())
    fields = {**fields, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    compressor = zlib.compressobj(wbits=_GZIP_WBITS)
    return (
        compressor.compress(header + DOUBLE_CRLF + block + DOUBLE_CRLF)
        + compressor.flush()
    )


def read_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield a file's records in order, holding only one in memory at a time.

    A record with invalid framing or a digest mismatch has `fault` set, and reading continues with
    the next member. Corrupt or truncated gzip data yields a final record with `fault` set.
    """
    reader = _GzipMemberReader(stream)
    while (offset := reader.next()) is not None:
        try:
            record = _read_record(reader, offset)
            while reader.read(_CHUNK_BYTES):
                pass
        except (zlib.error, EOFError) as error:
            yield WarcRecord(offset, {}, fault=f"unreadable from here on: {error}")
            return
        yield record


class _GzipMemberReader:
    """Incrementally decompresses a stream's gzip members, one at a time."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._consumed = 0
        self._pending = b""

    def next(self) -> int | None:
        """Start the next member and return its offset, or None at the end of the stream."""
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        return self._consumed - len(self._pending) if self._refill() else None

    def read(self, size: int) -> bytes:
        """Read `size` decompressed bytes, or fewer if the member ends first."""
        chunks = []
        while size > 0 and not self._inflater.eof:
            if not self._refill():
                raise EOFError("the file ends inside a record")
            chunks.append(self._inflater.decompress(self._pending, size))
            self._pending = self._inflater.unused_data or self._inflater.unconsumed_tail
            size -= len(chunks[-1])
        return b"".join(chunks)

    def _refill(self) -> bool:
        if not self._pending:
            self._pending = self._stream.read(_CHUNK_BYTES)
            self._consumed += len(self._pending)
        return bool(self._pending)


def _read_record(reader: _GzipMemberReader, offset: int) -> WarcRecord:
    buffer = b""
    while DOUBLE_CRLF not in buffer and len(buffer) < _MAX_HEADER_BYTES:
        if not (chunk := reader.read(max(_CHUNK_BYTES, len(buffer)))):
            break
        buffer += chunk
    header, separator, body = buffer.partition(DOUBLE_CRLF)
    if not separator or not header.startswith(b"WARC/"):
        return WarcRecord(offset, {}, fault="no WARC header")

    fields = _parse_header_fields(header)
    length = parse_int64(fields.get("content-length"))
    if length is None or not 0 <= length < 1 << 31:
        return WarcRecord(offset, fields, fault="no usable Content-Length")
    # Request one extra byte to detect trailing data in the gzip member.
    body += reader.read(length + len(DOUBLE_CRLF) + 1 - len(body))
    if body[length:] != DOUBLE_CRLF:
        return WarcRecord(offset, fields, fault="wrong Content-Length")

    record = WarcRecord(offset, fields, body[:length])
    digest_inputs = {"block": record.block}
    if fields.get("warc-type") != "revisit":
        digest_inputs["payload"] = record.http_message()[1]
    for part, content in digest_inputs.items():
        if not _digest_matches(fields.get(f"warc-{part}-digest"), content):
            return WarcRecord(offset, fields, record.block, f"wrong {part} digest")
    return record


def parse_int64(value: str | None) -> int | None:
    """Parse a signed 64-bit integer. Return None if it is missing, invalid or out of range."""
    try:
        number = int(value or "")
    except ValueError:
        return None
    return number if -(1 << 63) <= number < 1 << 63 else None


def _parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse the fields after a header's first line, unfolding continuation lines."""
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    pairs = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.strip().lower(): value.strip(" \t") for name, _, value in pairs}


def _digest_matches(expected: str | None, content: bytes) -> bool:
    """Return whether a base32 or hex digest such as `sha1:...` is absent or matches `content`."""
    if expected is None:
        return True
    algorithm, _, value = expected.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    actual = hashlib.new(algorithm, content).digest()
    base32 = base64.b32encode(actual).decode().lower()
    return value.rstrip("=") in (actual.hex(), base32.rstrip("="))
