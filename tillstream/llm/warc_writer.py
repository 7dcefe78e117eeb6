"""Write pages to WARC files, using revisit records for duplicates and segments for large pages."""

import gzip
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    length,
    lit,
    make_valid_utf8,
    md5,
    regexp_replace,
    sha2,
    struct,
    to_json,
    when,
)

from tillstream.llm.frames import materialize_df
from tillstream.llm.warc_format import chunked, format_record
from tillstream.sources.paths import StorePath

PAGE_ID_HEADER = "WARC-Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)
_UUID_PARTS = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"


@dataclass(frozen=True)
class Layout:
    """Size thresholds, in bytes, for revisit records, HTTP chunks, segments and output files."""

    revisit_from: int = 100
    chunk: int = 4 * 1024
    segment: int = 16 * 1024
    file: int = 256 * 1024 * 1024


def write_warc(
    pages: DataFrame,
    output_dir: str,
    layout: Layout = Layout(),
    captured_at: datetime | None = None,
) -> None:
    """Write ``(page_id, url, html)`` rows to ``.warc.gz`` files in a new directory.

    Identical payloads of at least ``layout.revisit_from`` bytes are deduplicated: the page with the
    lowest id is written as a response and the rest as revisit records. Blocks larger than
    ``layout.segment`` bytes are split into continuation records, which may span files. Each record
    is a separate gzip member.

    A null ``html`` becomes an empty payload and a null ``url`` becomes ``about:blank``. Control
    characters are stripped from URLs. A page with a null id is always a response. Duplicate rows
    produce duplicate records. Other columns are ignored, and empty input produces an empty archive.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = (
                record
                for page in batch.to_pylist()
                for record in _build_page_records(page, date, layout)
            )
            yield pa.record_batch(
                {"value": pa.array(map(_gzip_without_last_byte, records), pa.binary())}
            )

    gzip_members = _with_original_captures(pages, layout).mapInArrow(
        encode_batches, "value binary"
    )
    # Spark's text writer preserves raw bytes, and its commit protocol tolerates executor loss.
    writer = gzip_members.select(col("value").cast("string")).write
    writer = writer.option("maxRecordsPerFile", max(1, layout.file // layout.segment))
    writer.text(output_dir, compression="none", lineSep="\0")
    archive = StorePath(pages.sparkSession, output_dir)
    for name in archive.find("part-*.txt"):
        (archive / name).move_to(archive / f"{name.removesuffix('.txt')}.warc.gz")


def _with_original_captures(pages: DataFrame, layout: Layout) -> DataFrame:
    """Return ``capture``, ``payload``, ``digest`` and, for revisits, the ``original`` capture."""
    payload = coalesce(col("html").cast("binary"), lit(b""))
    url = coalesce(make_valid_utf8("url"), lit("about:blank"))
    sanitized_url = regexp_replace(url, r"\p{Cntrl}", "")
    rows = pages.select("page_id", sanitized_url.alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", sha2("payload", 256))
    capture = struct("page_id", "url", _record_id().alias("record_id")).alias("capture")
    captures = rows.select(capture, "payload", "digest")

    dedup_candidates = captures.filter(
        isnotnull("capture.page_id") & (length("payload") >= layout.revisit_from)
    )
    digest_groups = dedup_candidates.groupBy("digest").agg(
        F.min("capture").alias("original"), count("*").alias("n")
    )
    joined = captures.join(
        materialize_df(digest_groups.filter("n > 1").drop("n")), "digest", "left"
    )
    is_revisit = col("capture.page_id") > col("original.page_id")
    return joined.withColumn("original", when(is_revisit, col("original")))


def _record_id() -> Column:
    """Build a deterministic, name-based UUID so that task retries write the same ids."""
    name_hash = md5(to_json(struct("page_id", "url", "digest")))
    return regexp_replace(name_hash, _UUID_PARTS, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _build_page_records(page: dict, date: str, layout: Layout) -> Iterator[bytes]:
    capture = page["capture"]
    original = page["original"]
    common_headers = {"WARC-Date": date, "WARC-Target-URI": capture["url"]}
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture["record_id"],
        **common_headers,
        PAGE_ID_HEADER: capture["page_id"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        revisit_headers = {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": date,
        }
        yield format_record(headers | revisit_headers, _HTTP_HEAD)
        return

    block = _HTTP_HEAD + chunked(page["payload"], layout.chunk)
    first, *rest = (
        block[i : i + layout.segment] for i in range(0, len(block), layout.segment)
    )
    yield format_record(headers | {"WARC-Segment-Number": 1 if rest else None}, first)
    for number, segment in enumerate(rest, start=2):
        segment_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{capture['record_id']}#{number}")
        continuation_headers = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"<{segment_id.urn}>",
            **common_headers,
            "WARC-Segment-Origin-ID": capture["record_id"],
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": (
                len(block) if number == len(rest) + 1 else None
            ),
        }
        yield format_record(continuation_headers, segment)


def _gzip_without_last_byte(record: bytes) -> bytes:
    """Gzip a record and drop the final zero byte, which the writer restores as its line separator.

    That byte is the most significant byte of the record length in the gzip trailer. It is nonzero
    for records of 16 MiB or more, so an empty gzip member is appended to supply the zero.
    """
    member = gzip.compress(record, compresslevel=4, mtime=0)
    return (member if member[-1] == 0 else member + gzip.compress(b"", mtime=0))[:-1]
