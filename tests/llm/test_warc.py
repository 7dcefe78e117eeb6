"""Tests for WARC I/O. All pages and archives, including the corrupt ones, are synthetic."""

import gzip
import hashlib
from collections import Counter

import pytest

from tests.llm.samples import (
    assert_matches_sql,
    create_df_with_extra_columns,
    generate_text,
)
from tillstream.llm import queries
from tillstream.llm.warc_format import (
    FormatError,
    chunked,
    format_record,
    parse_response,
)
from tillstream.llm.warc_reader import read_warc
from tillstream.llm.warc_writer import Layout, write_warc

PAGES_SCHEMA = "page_id long, url string, html string"
CHUNKED_HEADERS = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
CHUNKED_RESPONSE = (
    CHUNKED_HEADERS + b"3;note=1\r\nabc\r\nA\r\n0123456789\r\n0\r\nTrailer: x\r\n\r\n"
)


def segments(
    record_id: str, message: bytes = CHUNKED_RESPONSE, total: int | None = None
) -> list[bytes]:
    first = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "Content-Type": "application/http",
    }
    continuation = {"WARC-Type": "continuation", "WARC-Segment-Origin-ID": record_id}
    last = continuation | {"WARC-Segment-Total-Length": total or len(message)}
    parts = zip(
        [first, continuation, last],
        [message[:20], message[20:50], message[50:]],
        strict=True,
    )
    return [
        format_record(headers | {"WARC-Segment-Number": n}, part)
        for n, (headers, part) in enumerate(parts, 1)
    ]


def test_pages_round_trip_byte_for_byte(spark, tmp_path):
    duplicate_html = "é" * 50
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n0\r\n\r\n\x00😀" * 30
    htmls = [
        None,
        "",
        "x" * 99,
        "x" * 99,
        duplicate_html,
        warc_like_html,
        duplicate_html,
        generate_text(1, 30_000),
        warc_like_html,
    ]
    rows = [(n, f"http://example.com/{n}", html) for n, html in enumerate(htmls)]
    rows += [
        (20, None, "no url"),
        (21, "http://a/\r\nWARC-Type: x", "y"),
        (None, "b", duplicate_html),
        rows[5],
        rows[6],
    ]
    archive_dir = tmp_path / "archive"
    write_warc(
        create_df_with_extra_columns(spark, rows, PAGES_SCHEMA),
        str(archive_dir),
        Layout(chunk=37, segment=500, file=20_000),
    )
    actual = read_warc(spark, str(archive_dir)).collect()

    assert Counter(row.page_id for row in actual) == Counter(row[0] for row in rows)
    payloads = {page_id: (html or "").encode() for page_id, _, html in rows}
    for row in actual:
        payload = payloads[row.page_id]
        original_id = {6: 4, 8: 5}.get(row.page_id)
        assert (row.payload_bytes, row.payload_digest) == (
            len(payload),
            hashlib.sha256(payload).hexdigest(),
        )
        expected = ("revisit", None) if original_id else ("response", payload)
        assert (row.record_type, row.payload, row.refers_to, row.error) == (
            *expected,
            original_id,
            None,
        )

    files = [
        gzip.decompress(file.read_bytes()) for file in archive_dir.glob("*.warc.gz")
    ]
    assert sum(b"WARC-Type: continuation" in file for file in files) > 5
    assert all(
        file.startswith(b"WARC/1.1\r\n") and file.endswith(b"\r\n\r\n")
        for file in files
    )


def test_archived_pages_matches_sql_on_sample_data(spark, data_root):
    assert_matches_sql(queries.archived_pages, spark, data_root / "sf0.01")


def test_reassembles_segments_across_files_and_reports_errors(spark, tmp_path):
    complete_segments = segments("whole")
    bad_digest_headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "altered",
        "WARC-Payload-Digest": "sha256:" + "0" * 64,
    }
    records = [
        *complete_segments[:0:-1],
        *segments("gap")[::2],
        *segments("endless")[:2],
        *segments("headless")[1:],
        *segments("short", total=999),
        *segments("large", CHUNKED_RESPONSE * 9),
        *segments("cut", CHUNKED_RESPONSE[:65]),
        format_record(bad_digest_headers, b"text"),
        format_record(
            {
                "WARC-Type": "revisit",
                "WARC-Record-ID": "dangling",
                "WARC-Refers-To": "gone",
            },
            b"",
        ),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(complete_segments[1] + complete_segments[0])
        + gzip.compress(complete_segments[0])[:30]
    )
    actual = {
        row.record_id: row.error or row.payload
        for row in read_warc(spark, str(tmp_path), 500).collect()
    }
    assert actual == {
        "whole": b"abc0123456789",
        "gap": "segments are missing",
        "endless": "segments are missing",
        "headless": "the first segment is missing",
        "short": "the segments don't add up to their total length",
        "large": "the record is too large",
        "cut": "the chunked framing is broken",
        "altered": "the payload has another digest",
        "dangling": "the revisited response is missing",
        None: "the compressed data is damaged",
    }


def test_oversized_record_preserves_size_digest_and_revisits(spark, tmp_path):
    payload = generate_text(1, 2000).encode()
    message = CHUNKED_HEADERS + chunked(payload, 37)
    digest = hashlib.sha256(payload).hexdigest()
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Record-ID": "again",
        "WARC-Refers-To": "large",
    }
    large_segments = segments("large\r\nWARC-Page-ID: 7", message)
    records = [
        *large_segments[:0:-1],
        *segments("plain", b"HTTP/1.1 404 Not Found\r\n\r\n" + payload),
        *[
            segment.replace(b"response", b"resource")
            for segment in segments("bare", payload)
        ],
        *segments("cut", message[:-9]),
        *segments(f"altered\r\nWARC-Payload-Digest: sha256:{'0' * 64}", message),
        format_record(revisit_headers, b""),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    (tmp_path / "b.warc").write_bytes(large_segments[1] + large_segments[0])
    actual_df = read_warc(spark, str(tmp_path), 500).select(
        "record_id", "status", "payload_bytes", "payload_digest", "refers_to", "error"
    )
    assert sorted(map(tuple, actual_df.collect())) == [
        ("again", None, len(payload), digest, 7, None),
        ("altered", 200, None, None, None, "the payload has another digest"),
        ("bare", None, len(payload), digest, None, "the record is too large"),
        ("cut", None, None, None, None, "the chunked framing is broken"),
        ("large", 200, len(payload), digest, None, "the record is too large"),
        ("plain", 404, len(payload), digest, None, "the record is too large"),
    ]


@pytest.mark.parametrize(
    "message",
    [
        b"",
        b"hello",
        CHUNKED_HEADERS,
        CHUNKED_HEADERS + b"-1\r\n",
        CHUNKED_HEADERS + b"2\r\nabc\r\n0\r\n",
    ],
)
def test_rejects_malformed_responses(message):
    with pytest.raises(FormatError):
        parse_response(message)


def test_empty_input_writes_empty_archive(spark, tmp_path):
    write_warc(
        create_df_with_extra_columns(spark, [], PAGES_SCHEMA), str(tmp_path / "archive")
    )
    assert read_warc(spark, str(tmp_path / "archive")).collect() == []
