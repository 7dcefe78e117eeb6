"""Decode nested encodings in a text layer by layer, tracking offsets into the original.

Each layer holds text. Decoded bytes are stored as Latin-1, one character per byte, until a later
step interprets them as UTF-8, UTF-16 or a compressed stream.
"""

import base64
import bz2
import html
import lzma
import re
import sys
import unicodedata
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from contextlib import suppress
from itertools import accumulate
from typing import NamedTuple

import zstandard

Span = tuple[int, int]

_B64 = "[A-Za-z0-9+/_-]"
_BASE64 = re.compile(f"{_B64}{{16,}}")
# A literal or escaped line break with surrounding whitespace, and base64 lines separated by one.
_LINE_BREAK = r"[ \t]*+(?:\\?[\r\n]|\\[rn])(?:[ \t\r\n]|\\[trn])*+"
_BASE64_LINE = re.compile(f"({_B64}+)(?:{_LINE_BREAK})?")
_BASE64_LINES = re.compile(f"(?<!{_B64}){_B64}++(?:{_LINE_BREAK}{_B64}++)++")
# Inline escape sequences, with one named group per encoding. The lookahead lists their first
# characters, which lets the search skip plain text quickly.
_ESCAPE = re.compile(
    r"(?=[%\\&\r\n\x00\xc2-\xf4\xad\u200b-\u200d\u2060\ufeff\uff01-\uff5e])"
    r"(?:(?P<url>%[0-9A-Fa-f]{2})"
    r"|(?P<escape>[\\%]u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}|\\x[0-9A-Fa-f]{2})"
    r"""|(?P<backslash>\\["'/\\])"""
    r"|(?P<entity>&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|[a-z]{2,8});)"
    r"|(?P<utf8>[\xc2-\xf4][\x80-\xbf]{1,3})"
    r"|(?P<utf16>\x00(?<=[ -~]\x00))"
    r"|(?P<invisible>[\xad\u200b-\u200d\u2060\ufeff])"
    r"|(?P<fullwidth>[\uff01-\uff5e])"
    rf"|(?P<wrap>(?<={_B64}{{60}})\r?\n(?={_B64})))"
)
# RE2 prefilter that matches every document with an inner layer.
ENCODING_HINT_PATTERN = (
    r"[%\\&\x00\xad\x{200b}-\x{200d}\x{2060}\x{feff}\x{ff01}-\x{ff5e}]|[\xc2-\xf4][\x80-\xbf]"
    f"|{_B64}[A-Z]|[0-9+/_-]{{15}}|{_B64}{{60}}"
    rf"|{_B64}[ \t]*[\r\n][ \t\r\n]*[A-Z0-9+/_-]"
)
_UNESCAPE: dict[str, Callable[[str], str]] = {
    "url": lambda escaped: chr(int(escaped[1:], 16)),
    "escape": lambda escaped: chr(min(int(escaped[2:], 16), sys.maxunicode)),
    "backslash": lambda escaped: escaped[1],
    "entity": html.unescape,
    "utf8": lambda escaped: escaped.encode("latin-1").decode(errors="replace"),
    "fullwidth": lambda escaped: unicodedata.normalize("NFKC", escaped),
    **dict.fromkeys(["utf16", "invisible", "wrap"], lambda escaped: ""),
}
# Magic bytes at the start of each compression format.
_MAGIC = re.compile(
    rb"(?P<gzip>\x1f\x8b\x08)|(?P<zlib>\x78[\x01\x5e\x9c\xda])|(?P<bzip2>BZh[1-9]1AY)"
    rb"|(?P<xz>\xfd7zXZ\x00)|(?P<zstd>\x28\xb5\x2f\xfd)"
)
_XZ_MEMORY_LIMIT = 128 * 1024 * 1024
_DECOMPRESSORS = {
    "gzip": lambda: zlib.decompressobj(16 + zlib.MAX_WBITS),
    "zlib": zlib.decompressobj,
    "bzip2": bz2.BZ2Decompressor,
    "xz": lambda: lzma.LZMADecompressor(memlimit=_XZ_MEMORY_LIMIT),
}


class Layer(NamedTuple):
    """Decoded text, its original encoding, and a mapping from its spans to its parent's."""

    text: str
    encoding: str = ""
    parent: "Layer | None" = None
    to_parent: Callable[[int, int], Span] | None = None

    def locate(self, start: int, end: int) -> tuple[Span, list[str]]:
        """Map a span back to the original document and list its encodings, outermost first."""
        layer, encodings = self, []
        while layer.parent:
            start, end = layer.to_parent(start, end)
            encodings.append(layer.encoding)
            layer = layer.parent
        return (start, end), encodings[::-1]


def inner_layers(layer: Layer, window_size: int) -> Iterator[Layer]:
    """Yield every layer produced by one more decoding step.

    A stream that decompresses to more than ``window_size`` bytes yields layers of that size with
    50% overlap.
    """
    yield from _decode_escapes(layer)
    yield from _decode_base64(layer)
    yield from _decode_multiline_base64(layer)
    if layer.parent:
        yield from _decompress_streams(layer, window_size)


def _decode_escapes(layer: Layer) -> Iterator[Layer]:
    """Unescape the full text as one layer, since a secret may be only partially escaped."""
    parts, encodings, cursor = [], set(), 0
    # Start and end offsets of each replacement, in both the decoded and the original text.
    starts, offsets = [0], [(0, 0, 0)]
    for match in _ESCAPE.finditer(layer.text):
        decoded = _UNESCAPE[match.lastgroup](match[0])
        if decoded != match[0]:
            starts.append(offsets[-1][0] + match.start() - cursor)
            offsets.append((starts[-1] + len(decoded), *match.span()))
            parts += [layer.text[cursor : match.start()], decoded]
            encodings.add(match.lastgroup)
            cursor = match.end()

    def to_source(position: int) -> Span:
        new_end, old_start, old_end = offsets[bisect_right(starts, position) - 1]
        old_position = old_end + position - new_end
        return (
            (old_start, old_end)
            if position < new_end
            else (old_position, old_position + 1)
        )

    if encodings:
        text = "".join(parts) + layer.text[cursor:]
        encoding = "+".join(sorted(encodings))
        yield Layer(
            text, encoding, layer, lambda a, b: (to_source(a)[0], to_source(b - 1)[1])
        )


def _decode_base64(layer: Layer) -> Iterator[Layer]:
    """Decode each base64 run at all four alignments, since it may start with unrelated text."""
    for run in _BASE64.finditer(layer.text):
        is_ordinary_word = run[0][1:].islower() or run[0].isupper()
        for offset in range(0 if is_ordinary_word else 4):
            encoded = run[0][offset:]
            trimmed = encoded[:-1] if len(encoded) % 4 == 1 else encoded
            text = base64.urlsafe_b64decode(trimmed + "==").decode("latin-1")
            yield Layer(
                text, "base64", layer, _make_base64_span_mapper(run.start() + offset)
            )


def _decode_multiline_base64(layer: Layer) -> Iterator[Layer]:
    """Decode base64 wrapped across consecutive lines of any width.

    The joined lines are decoded but not scanned themselves, because joining would concatenate a
    plaintext secret with the first word of the next line.
    """
    for block in _BASE64_LINES.finditer(layer.text):
        lines = list(_BASE64_LINE.finditer(layer.text, *block.span()))
        joined = "".join(line[1] for line in lines)
        yield from _decode_base64(
            Layer(joined, "wrap", layer, _make_multiline_span_mapper(lines))
        )


def _make_multiline_span_mapper(lines: list[re.Match]) -> Callable[[int, int], Span]:
    source_starts = [line.start() for line in lines]
    joined_starts = list(accumulate((len(line[1]) for line in lines[:-1]), initial=0))

    def to_source(position: int) -> int:
        line_index = bisect_right(joined_starts, position) - 1
        return source_starts[line_index] + position - joined_starts[line_index]

    return lambda start, end: (to_source(start), to_source(end - 1) + 1)


def _make_base64_span_mapper(offset: int) -> Callable[[int, int], Span]:
    return lambda start, end: (offset + 4 * start // 3, offset + (4 * end + 2) // 3)


def _decompress_streams(layer: Layer, window_size: int) -> Iterator[Layer]:
    """Decompress each embedded stream.

    Decompressed bytes have no single source offset, so every span maps to the range from the start
    of the stream to the end of the parent layer.
    """
    data = layer.text.encode("latin-1", "replace")
    for magic in _MAGIC.finditer(data):
        codec, span = magic.lastgroup, (magic.start(), len(data))
        chunks = _iter_decompressed_chunks(
            codec, memoryview(data)[magic.start() :], (window_size + 1) // 2
        )
        for window in _iter_overlapping_chunks(chunks):
            yield Layer(window.decode("latin-1"), codec, layer, lambda *_, s=span: s)


def _iter_decompressed_chunks(
    codec: str, data: memoryview, chunk_size: int
) -> Iterator[bytes]:
    """Yield up to ``chunk_size`` bytes at a time until the stream ends or is found corrupt."""
    with suppress(zlib.error, OSError, lzma.LZMAError, zstandard.ZstdError):
        if codec == "zstd":
            reader = zstandard.ZstdDecompressor().stream_reader(data)
            yield from iter(lambda: reader.read(chunk_size), b"")
            return
        decompressor = _DECOMPRESSORS[codec]()
        while not decompressor.eof and (
            chunk := decompressor.decompress(data, chunk_size)
        ):
            yield chunk
            # zlib returns its unconsumed input; the other codecs buffer it internally.
            data = getattr(decompressor, "unconsumed_tail", b"")


def _iter_overlapping_chunks(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Yield each adjacent pair of chunks concatenated, or the chunk itself if there is only one."""
    yield next(chunks, b"") + (previous := next(chunks, b""))
    for chunk in chunks:
        yield previous + chunk
        previous = chunk
