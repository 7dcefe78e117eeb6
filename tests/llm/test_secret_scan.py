"""Tests for secret scanning and redaction. All credentials here are fake."""

import base64
import bz2
import gzip
import hashlib
import lzma
import re
import zlib
from urllib.parse import quote

import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    assert_extra_columns_unchanged,
    create_df_with_extra_columns,
    generate_text,
    read_rows,
)
from tillstream.llm import queries, secret_scan
from tillstream.llm.layers import Layer
from tillstream.llm.secret_scan import (
    find_secrets,
    find_secrets_in_batch,
    redact_secrets,
    scan_secrets,
)

SECRET = "password=Hunter2Hunter2"
ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2


def b64(data: bytes) -> str:
    return base64.b64encode(data).decode()


ENCODERS = {
    "url": lambda text: quote(text, safe=""),
    "escapes": lambda text: "".join(f"\\u{ord(c):04x}" for c in text),
    "entities": lambda text: "".join(f"&#{ord(c)};" for c in text),
    "fullwidth": lambda text: "".join(
        chr(ord(c) + 0xFEE0) if "!" <= c <= "~" else c for c in text
    ),
    "invisible": lambda text: "\u200b".join(text),
    "base64": lambda text: b64(text.encode()),
    "mime": lambda text: base64.encodebytes((" " * 50 + text).encode())
    .decode()
    .strip(),
    "utf16": lambda text: b64(text.encode("utf-16-le")),
    "gzip": lambda text: b64(gzip.compress(text.encode(), mtime=0)),
    "zlib": lambda text: quote(zlib.compress(text.encode())),
    "bzip2": lambda text: base64.urlsafe_b64encode(
        bz2.compress(text.encode())
    ).decode(),
    "xz": lambda text: b64(lzma.compress(text.encode())),
    "zstd": lambda text: b64(zstandard.compress(text.encode())),
}


def find_plaintext_spans(text: str) -> list[tuple]:
    key_pattern = "(password|passwd|secret|token|api_?key)"
    assignment_pattern = (
        key_pattern + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    )
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text, re.A | re.I)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def assert_encoded_secret_found(encodings: list[str]) -> None:
    encoded = SECRET
    for encoding in encodings:
        encoded = ENCODERS[encoding](encoded)
    [findings] = find_secrets_in_batch(pa.array([f"é😀 see {encoded} here"]))
    spans = [finding[1:3] for finding in findings if finding.kind == "assign"]
    assert spans and all(
        7 <= start < end <= 7 + len(encoded) + len(" here") for start, end in spans
    )


@pytest.mark.parametrize("name", ENCODERS)
def test_finds_secret_in_each_encoding(name):
    assert_encoded_secret_found([name])


@settings(deadline=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(sorted(ENCODERS.keys() - {"utf16"})), min_size=2, max_size=4
    )
)
def test_finds_secret_in_nested_encodings(encodings):
    assert_encoded_secret_found(encodings)


@settings(deadline=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            [*"=:'\" é%ſ", "Token", "ecret", "AKIA", "A1" * 4, "0f" * 6, "%41"]
        )
    )
)
def test_plaintext_findings_match_reference_regexes(parts):
    text = "".join(parts)
    assert find_secrets_in_batch(pa.array([text])) == [find_secrets(text)]
    assert [
        finding[:3] for finding in find_secrets(text) if not finding.encodings
    ] == find_plaintext_spans(text)


def test_spans_map_back_to_the_encoded_characters():
    [url_finding] = find_secrets("a%20b token%3Dabc%64ef, c")
    assert url_finding == ("assign", 6, 22, ["url"])
    [base64_finding] = find_secrets(
        "x/" + b64(b"123456" + ACCESS_KEY.encode() + b" trailing words")
    )
    assert base64_finding == ("access", 2 + 8, 2 + 35, ["base64"])


@pytest.mark.parametrize("width", [1, 7, 40, 76])
@pytest.mark.parametrize(
    "line_break", ["\n", "\n    ", " \r\n\t", r"\n", r"\r\n  ", r"\\n"]
)
@pytest.mark.parametrize("name", ["base64", "gzip"])
def test_decodes_wrapped_base64_with_any_width_and_line_break(name, line_break, width):
    encoded = ENCODERS[name](f"{generate_text(1, 30)[:50]} {SECRET}").rstrip("=")
    wrapped = line_break.join(
        encoded[i : i + width] for i in range(0, len(encoded), width)
    )
    start = 68 if name == "base64" else 0
    [findings] = find_secrets_in_batch(pa.array([wrapped]))
    expected = ("assign", start + start // width * len(line_break), len(wrapped))
    assert expected in [finding[:3] for finding in findings]


def test_plaintext_secret_does_not_extend_to_next_line():
    assert find_secrets(f"{SECRET}\n  Another line") == [("assign", 0, len(SECRET), [])]


def test_decompression_bomb_is_reported_as_opaque():
    bomb = b64(bz2.compress(bytes(5_000_000)))
    kinds = [
        finding.kind
        for finding in find_secrets(f"{bomb} {b64(SECRET.encode())}", allowance=10_000)
    ]
    assert kinds == ["opaque", "assign"]


@pytest.mark.parametrize("name", ["gzip", "zlib", "bzip2", "xz", "zstd"])
def test_oversized_stream_is_fully_scanned(name):
    filler = "." * 300_000
    payload = ENCODERS[name](
        f"{SECRET} {filler} {'0f' * 12} {filler} {ENCODERS['gzip'](ACCESS_KEY)}"
    )
    kinds = {finding.kind for finding in find_secrets(payload, allowance=1000)}
    assert kinds == {"assign", "hex", "access", "opaque"}


def test_secret_on_window_boundary_is_intact_in_overlapping_window():
    for offset in range(200):
        compressed = zlib.compress(f"{'.' * offset}{ACCESS_KEY}{'.' * 200}".encode())
        windows = secret_scan.inner_layers(
            Layer(compressed.decode("latin-1"), "url", Layer("")), 64
        )
        texts = [window.text for window in windows if window.encoding == "zlib"]
        assert max(map(len, texts)) == 64 and any(ACCESS_KEY in text for text in texts)


def test_oversized_streams_do_not_consume_budget_of_other_streams():
    oversized_streams = [ENCODERS["bzip2"]("." * 100_000)] * 16
    findings = find_secrets(
        " ".join([*oversized_streams, ENCODERS["gzip"](SECRET)]), allowance=0
    )
    assert [finding.kind for finding in findings] == ["opaque"] * 16 + ["assign"]


def test_unbounded_nesting_is_reported_as_opaque(monkeypatch):
    def decode_to_longer_text(layer, limit):
        yield Layer(layer.text + ".", "loop", layer, lambda start, end: (0, 1))

    monkeypatch.setattr(secret_scan, "inner_layers", decode_to_longer_text)
    assert [finding.kind for finding in find_secrets(".", allowance=0)] == ["opaque"]


def test_scan_terminates_when_layer_decodes_to_itself(monkeypatch):
    def decode_to_same_text(layer, limit):
        yield Layer(layer.text, "loop", layer, lambda start, end: (start, end))

    monkeypatch.setattr(secret_scan, "inner_layers", decode_to_same_text)
    assert find_secrets(SECRET) == [("assign", 0, len(SECRET), [])]


def test_secret_spans_match_reference_regexes_on_sample_data(spark, data_root):
    actual_by_id = {
        row.doc_id: row
        for row in queries.secret_spans(spark, str(data_root / "sf0.01")).collect()
    }
    for doc in read_rows(data_root / "sf0.01", "documents"):
        spans, row = find_plaintext_spans(doc["text"]), actual_by_id[doc["doc_id"]]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row.spans == serialized_spans
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row[1:4] == tuple(
            serialized_spans.count(kind) for kind in ("assign", "access", "hex")
        )


def test_redaction_preserves_other_text_and_columns(spark):
    long_text = generate_text(1, 100_000)
    rows = [(1, None), (None, ""), (2, f"a token={'0f' * 12} b {quote(SECRET)}")] * 2
    redacted_df = redact_secrets(
        create_df_with_extra_columns(spark, [*rows, (3, f"{long_text} {ACCESS_KEY}")])
    )
    actual = scan_secrets(redacted_df).collect()
    assert [row.text for row in actual] == [None, "", "a [SECRET] b [SECRET]"] * 2 + [
        f"{long_text} [SECRET]"
    ]
    assert not any(row.secrets for row in actual)
    assert_extra_columns_unchanged(actual)
    assert (
        scan_secrets(redact_secrets(create_df_with_extra_columns(spark, []))).collect()
        == []
    )
