"""Serialize and parse WARC 1.1 (ISO 28500) records and the HTTP messages they contain."""

import gzip
import io
import math
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO

CRLF = b"\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")
_STATUS_LINE = re.compile(rb"HTTP/[0-9.]+ ([0-9]{3})")
_READ_BYTES = 1024 * 1024


class FormatError(ValueError):
    """Raised when WARC, gzip or HTTP data is malformed."""


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record with its ``Content-Length`` and trailing CRLFs, omitting None headers."""
    fields = {**headers, "Content-Length": len(block)}
    lines = [
        f"{name}: {value}".encode()
        for name, value in fields.items()
        if value is not None
    ]
    return CRLF.join([b"WARC/1.1", *lines, b"", block, b"", b""])


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers (with lowercase names) and block from a plain or gzipped file."""
    stream = io.BytesIO(archive)
    if archive.startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        for line in filter(bytes.strip, stream):
            if not line.startswith(b"WARC/"):
                raise FormatError("no record starts here")
            headers = _read_headers(stream)
            if not headers.get("content-length", "").isdecimal():
                raise FormatError("a record has no length")
            yield headers, _read_exactly(stream, int(headers["content-length"]))
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise FormatError("the compressed data is damaged") from error


def chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode a payload with HTTP chunked transfer encoding."""
    chunks = [payload[i : i + chunk_bytes] for i in range(0, len(payload), chunk_bytes)]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def parse_response(message: bytes) -> tuple[int, bytes]:
    """Return the status code and payload of an HTTP response, decoding it if chunked."""
    status, parts = stream_response(io.BytesIO(message))
    return status, b"".join(parts)


def stream_response(stream: BinaryIO) -> tuple[int, Iterator[bytes]]:
    """Like ``parse_response``, but read the payload lazily in parts of bounded size."""
    status_match = _STATUS_LINE.match(stream.readline())
    if not status_match:
        raise FormatError("the block is no HTTP response")
    is_chunked = "chunked" in _read_headers(stream).get("transfer-encoding", "").lower()
    return int(status_match[1]), (
        _iter_http_chunks(stream) if is_chunked else _parts(stream)
    )


def concat_blocks(blocks: Iterable[bytes]) -> BinaryIO:
    """Concatenate blocks into a single stream that keeps one block in memory at a time."""
    return io.BufferedReader(_BlockStream(blocks))


class _BlockStream(io.RawIOBase):
    def __init__(self, blocks: Iterable[bytes]):
        self._blocks = filter(None, blocks)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        remaining = self._rest or memoryview(next(self._blocks, b""))
        size = min(len(buffer), len(remaining))
        buffer[:size], self._rest = remaining[:size], remaining[size:]
        return size


def _parts(stream: BinaryIO, size: float = math.inf) -> Iterator[bytes]:
    while size and (part := stream.read(min(size, _READ_BYTES))):
        yield part
        size -= len(part)


def _iter_http_chunks(stream: BinaryIO) -> Iterator[bytes]:
    while size_match := _CHUNK_SIZE.fullmatch(stream.readline()):
        size = int(size_match[1], 16)
        if size == 0:
            return
        yield from _parts(stream, size)
        if stream.read(len(CRLF)) != CRLF:
            break
    raise FormatError("the chunked framing is broken")


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    headers, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            headers[name] += " " + line.strip()
        else:
            raw_name, _, value = line.partition(":")
            name = raw_name.strip().lower()
            headers[name] = value.strip()
    return headers


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    """Read ``size`` bytes incrementally, so a corrupt length can't over-allocate memory."""
    parts = []
    while size:
        parts.append(stream.read(min(size, _READ_BYTES)))
        if not parts[-1]:
            raise FormatError("the file ends inside a record")
        size -= len(parts[-1])
    return b"".join(parts)
