"""Detection and redaction of credentials, including those inside nested encodings."""

import re
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from tillstream.llm.batches import map_texts, mask_unmatched_texts
from tillstream.llm.frames import text_of
from tillstream.llm.layers import ENCODING_HINT_PATTERN, Layer, inner_layers

# Maps each kind to (regex, capture group holding the secret, minimum length of that group).
PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        2,
        6,
    ),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f]{24,}"), 0, 24),
}
# Matches any text with a secret or an encoded layer, so a single RE2 pass filters out the rest.
_PREFILTER_PATTERN = (
    f"(?i:passw|secret|token|api_?key)|AKIA|[0-9a-f]{{24}}|{ENCODING_HINT_PATTERN}"
)
OPAQUE = "opaque"
KINDS = (*PATTERNS, OPAQUE)
# Caps one layer, or all queued layers combined, at this multiple of the text length plus a budget.
_MAX_EXPANSION_RATIO = 64
DECODING_BUDGET = 16 * 1024 * 1024
# Crafted encodings can nest indefinitely, and each open level holds a layer in memory.
_MAX_OPEN_LAYERS = 64
_FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: int, end: int, encodings: array<string>>>"
)


class Finding(NamedTuple):
    """A match with code point offsets (end exclusive) and enclosing encodings, outermost first."""

    kind: str
    start: int
    end: int
    encodings: list[str]


def scan_secrets(docs: DataFrame, allowance: int = DECODING_BUDGET) -> DataFrame:
    """Add or replace ``secrets`` with the result of ``find_secrets`` on each full ``text``.

    Null or empty text has no findings. Rows are scanned independently, without a shuffle; duplicate
    rows are kept and other columns pass through.
    """

    def scan_batch(texts: pa.Array) -> list[list[Finding]]:
        return find_secrets_in_batch(texts, allowance)

    return docs.withColumn(
        "secrets", map_texts(scan_batch, text_of("text"), _FINDINGS_SCHEMA)
    )


def redact_secrets(docs: DataFrame, placeholder: str = "[SECRET]") -> DataFrame:
    """Redact ``find_secrets`` findings in ``text``; overlapping spans share one placeholder.

    Null texts stay null. All rows are kept and other columns pass through.
    """

    def redact_batch(texts: pa.Array) -> list[str | None]:
        return [
            text and _redact_text(text, findings, placeholder)
            for text, findings in zip(
                texts.to_pylist(), find_secrets_in_batch(texts), strict=True
            )
        ]

    return docs.withColumn(
        "text", map_texts(redact_batch, make_valid_utf8("text"), "string")
    )


def find_secrets_in_batch(
    texts: pa.Array, allowance: int = DECODING_BUDGET
) -> list[list[Finding]]:
    """Return the result of ``find_secrets`` for each text in a batch."""
    return [
        find_secrets(text, allowance) if text else []
        for text in mask_unmatched_texts(_PREFILTER_PATTERN, texts)
    ]


def find_secrets(text: str, allowance: int = DECODING_BUDGET) -> list[Finding]:
    """Find secrets in a text and all its decoded layers, sorted by start offset and then kind.

    Layers are decoded until no new ones appear, and are deduplicated by source span and content to
    break cycles. A stream that decompresses beyond the decoding budget is scanned to its end in
    overlapping windows. It may contain an encoded span longer than the overlap, so it can't be
    verified as safe and is also reported with the kind ``opaque``. The same applies to a span
    nested more than 64 levels beyond what the budget can hold.
    """
    findings: dict[tuple, Finding] = {}
    max_length = _MAX_EXPANSION_RATIO * len(text) + allowance
    queue = deque([Layer(text)])
    seen = set()
    remaining_budget = max_length

    def add_finding(kind: str, layer: Layer, *span: int) -> None:
        (start, end), encodings = layer.locate(*span)
        findings.setdefault(
            (start, KINDS.index(kind), end), Finding(kind, start, end, encodings)
        )

    def scan_layer(layer: Layer) -> Iterator[Layer]:
        """Record a layer's matches and yield its unseen inner layers."""
        for kind, start, end in _iter_matches(layer.text):
            add_finding(kind, layer, start, end)
        for inner in filter(
            lambda candidate: candidate.text, inner_layers(layer, max_length + 1)
        ):
            source_span, _ = inner.locate(0, len(inner.text))
            dedup_key = (
                source_span,
                xxhash.xxh3_128_digest(inner.text.encode(errors="surrogatepass")),
            )
            if dedup_key in seen:
                continue
            seen.add(dedup_key)
            if len(inner.text) > max_length:
                add_finding(OPAQUE, inner, 0, len(inner.text))
            yield inner

    while queue:
        # Layers over the queue budget are scanned depth-first, so only their ancestors are held.
        stack = [scan_layer(queue.popleft())]
        while stack:
            if (inner := next(stack[-1], None)) is None:
                stack.pop()
            elif len(stack) == 1 and len(inner.text) <= remaining_budget:
                remaining_budget -= len(inner.text)
                queue.append(inner)
            elif len(stack) <= _MAX_OPEN_LAYERS:
                stack.append(scan_layer(inner))
            else:
                add_finding(OPAQUE, inner, 0, len(inner.text))
    return [findings[key] for key in sorted(findings)]


def _iter_matches(text: str) -> Iterator[tuple[str, int, int]]:
    for kind, (pattern, group, min_length) in PATTERNS.items():
        for match in pattern.finditer(text):
            if len(match[group]) >= min_length:
                yield kind, *match.span()


def _redact_text(text: str, findings: list[Finding], placeholder: str) -> str:
    parts, cursor = [], 0
    for finding in findings:
        if finding.start >= cursor:
            parts += [text[cursor : finding.start], placeholder]
        cursor = max(cursor, finding.end)
    return "".join(parts) + text[cursor:]
