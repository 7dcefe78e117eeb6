"""Read WARC files: reassemble segments across files, decode payloads and resolve revisits."""

import hashlib
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    lower,
    regexp_extract,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstream.llm.batches import map_texts, iter_batch_slices
from tillstream.llm.frames import materialize_df
from tillstream.llm.warc_format import (
    FormatError,
    concat_blocks,
    parse_records,
    parse_response,
    stream_response,
)
from tillstream.llm.warc_writer import PAGE_ID_HEADER

RECORD_TOO_LARGE_ERROR = "the record is too large"
_PAYLOAD_SUMMARY_SCHEMA = (
    "struct<status: int, bytes: bigint, digest: string, fault: string>"
)
_PARSED_SCHEMA = "file string, headers map<string, string>, block binary, error string"
_BATCH_BYTES, _BATCH_ROWS = 4 * 1024 * 1024, 4096
# Headers extracted as columns, with their SQL types.
_HEADER_FIELDS = {
    "record_id": ("warc-record-id", "string"),
    "record_type": ("warc-type", "string"),
    "page_id": (PAGE_ID_HEADER.lower(), "bigint"),
    "url": ("warc-target-uri", "string"),
    "original_id": ("warc-refers-to", "string"),
    "origin_id": ("warc-segment-origin-id", "string"),
    "segment": ("warc-segment-number", "bigint"),
    "total_bytes": ("warc-segment-total-length", "bigint"),
}


def read_warc(
    spark: SparkSession, path: str, max_record_bytes: int = 256 * 1024**2
) -> DataFrame:
    """Read the plain or gzipped WARC files at ``path`` into one row per logical record.

    The columns are ``file``, ``headers``, ``record_id``, ``record_type``, ``page_id``, ``url``,
    ``status``, ``payload``, ``payload_bytes``, ``payload_digest`` (SHA-256), ``refers_to`` and
    ``error``. A revisit record has no payload. It takes its size and digest from the original
    response, whose page id is in ``refers_to``.

    Nothing is dropped silently. A record with missing segments, a length or digest mismatch, or
    invalid framing has an ``error`` and no payload. A corrupt file yields the records parsed before
    the failure plus one error row. Duplicate segments are deduplicated, but duplicate records each
    produce a row. Each task loads one file at a time, so files must be under 2 GB.

    A segmented record larger than ``max_record_bytes`` is decoded and verified as a stream. If it
    is valid, its status, size, digest and revisits are exact. Only its ``payload`` is omitted, and
    ``error`` is set to ``RECORD_TOO_LARGE_ERROR``.
    """
    records = _with_payloads(
        _reassemble_segments(
            materialize_df(_read_raw_records(spark, path)), max_record_bytes
        )
    )
    is_revisit = col("record_type") == "revisit"
    original_summary = F.min(
        struct("page_id", "payload_bytes", "payload_digest")
    ).alias("original")
    is_valid = isnotnull("payload_digest")
    responses = records.where((col("record_type") == "response") & is_valid)
    originals = materialize_df(
        responses.groupBy(col("record_id").alias("original_id")).agg(original_summary)
    )

    missing_original_error = when(
        isnull("original"), "the revisited response is missing"
    )
    resolved = records.where(is_revisit).join(originals, "original_id", "left")
    revisits = resolved.withColumns(
        {
            "payload_bytes": col("original.payload_bytes"),
            "payload_digest": col("original.payload_digest"),
            "refers_to": col("original.page_id"),
            "error": coalesce("error", missing_original_error),
        }
    )
    non_revisits = records.where(~is_revisit.eqNullSafe(True))
    return non_revisits.unionByName(revisits, allowMissingColumns=True).select(
        *[
            "file",
            "headers",
            "record_id",
            "record_type",
            "page_id",
            "url",
            "status",
            "payload",
        ],
        *["payload_bytes", "payload_digest", "refers_to", "error"],
    )


def _read_raw_records(spark: SparkSession, path: str) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_PARSED_SCHEMA))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for file, content in zip(batch["path"], batch["content"], strict=True):
                for row in _parse_file(file.as_py(), content.as_py()):
                    rows.append(row)
                    buffered_bytes += len(row.get("block", b""))
                    if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    fields = {
        name: _header(header).try_cast(dtype)
        for name, (header, dtype) in _HEADER_FIELDS.items()
    }
    return files.mapInArrow(parse_batches, _PARSED_SCHEMA).withColumns(
        {**fields, "bytes": F.length("block")}
    )


def _parse_file(file: str, content: bytes) -> Iterator[dict]:
    try:
        for headers, block in parse_records(content):
            yield {"file": file, "headers": headers, "block": block}
    except FormatError as error:
        yield {"file": file, "error": str(error)}


def _reassemble_segments(records: DataFrame, max_bytes: int) -> DataFrame:
    """Append continuation blocks to their first segment. Unsegmented records skip the shuffle."""
    is_continuation = col("record_type").eqNullSafe("continuation")
    unsegmented = records.where(~is_continuation & isnull("segment"))
    first_segments = records.where(~is_continuation & isnotnull("segment"))
    continuations = records.where(is_continuation).withColumn(
        "record_id", col("origin_id")
    )

    # Check sizes first, so only complete records within the size limit are concatenated.
    sizes = continuations.select(
        "record_id", "segment", "bytes", "total_bytes"
    ).distinct()
    segment_stats = materialize_df(
        sizes.groupBy("record_id").agg(
            F.sum("bytes").alias("tail_bytes"),
            F.max("total_bytes").alias("declared"),
            ((F.min("segment") == 2) & (F.max("segment") == count("*") + 1)).alias(
                "unbroken"
            ),
        )
    )
    is_within_limit = greatest("tail_bytes", "declared") <= max_bytes
    within_limit, oversized = (
        segment_stats.where(col("unbroken") & cond)
        for cond in (is_within_limit, ~is_within_limit)
    )
    deduplicated = continuations.select("record_id", "segment", "block").dropDuplicates(
        ["record_id", "segment"]
    )
    ordered_concat = expr("listagg(block) WITHIN GROUP (ORDER BY segment)")
    grouped = deduplicated.join(within_limit, "record_id", "left_semi").groupBy(
        "record_id"
    )
    tails = grouped.agg(ordered_concat.alias("tail"))

    length = col("bytes") + col("tail_bytes")
    error = when(
        ~col("unbroken").eqNullSafe(True) | isnull("declared"), "segments are missing"
    ).when(length != col("declared"), "the segments don't add up to their total length")
    joined = first_segments.join(segment_stats, "record_id", "left").join(
        tails, "record_id", "left"
    )
    if oversized.isEmpty():
        joined = joined.withColumn("streamed", lit(None).cast(_PAYLOAD_SUMMARY_SCHEMA))
    else:
        joined = joined.join(
            materialize_df(
                _summarize_streamed_payloads(first_segments, continuations, oversized)
            ),
            "record_id",
            "left",
        )
    block = when(isnull(error), concat("block", "tail"))
    reassembled = joined.withColumns({"block": block, "error": error})
    orphans = segment_stats.join(first_segments, "record_id", "left_anti").select(
        "record_id",
        lit("continuation").alias("record_type"),
        lit("the first segment is missing").alias("error"),
    )
    segmented = reassembled.select(*records.columns, "streamed")
    combined = unsegmented.unionByName(segmented, allowMissingColumns=True)
    return combined.unionByName(orphans, allowMissingColumns=True)


def _summarize_streamed_payloads(
    first_segments: DataFrame, continuations: DataFrame, record_ids: DataFrame
) -> DataFrame:
    """Summarize each selected record's payload by streaming its segments in order to save memory."""
    schema_ddl = f"record_id string, streamed {_PAYLOAD_SUMMARY_SCHEMA}"
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[part]
            for batch in batches
            for part in iter_batch_slices(batch["block"])
        )
        rows = chain.from_iterable(batch_slice.to_pylist() for batch_slice in slices)
        for record_id, record_rows in groupby(rows, itemgetter("record_id")):
            deduplicated = (
                next(group) for _, group in groupby(record_rows, itemgetter("segment"))
            )
            row = {"record_id": record_id, "streamed": _summarize_payload(deduplicated)}
            yield pa.RecordBatch.from_pylist([row], schema)

    segments = first_segments.withColumn("segment", lit(1)).unionByName(continuations)
    return (
        segments.select(
            "record_id", "segment", "block", _is_http_response().alias("is_http")
        )
        .join(record_ids, "record_id", "left_semi")
        .repartition("record_id")
        .sortWithinPartitions("record_id", "segment")
        .mapInArrow(summarize_batches, schema_ddl)
    )


def _summarize_payload(segments: Iterator[dict]) -> dict:
    first_segment = next(segments)
    parts = (segment["block"] for segment in chain([first_segment], segments))
    status, size, digest = None, 0, hashlib.sha256()
    try:
        if first_segment["is_http"]:
            status, parts = stream_response(concat_blocks(parts))
        for part in parts:
            size += len(part)
            digest.update(part)
    except FormatError as error:
        return {"fault": str(error)}
    return {"status": status, "bytes": size, "digest": digest.hexdigest()}


def _with_payloads(records: DataFrame) -> DataFrame:
    def decode_blocks(blocks: pa.Array) -> list[tuple | None]:
        return [
            None if block is None else _decode_http_response(block)
            for block in blocks.to_pylist()
        ]

    record_type = col("record_type")
    is_http = _is_http_response()
    http = map_texts(
        decode_blocks,
        when(is_http, col("block")),
        "status int, body binary, fault string",
    )
    body = when(is_http, col("http.body")).when(record_type != "revisit", col("block"))
    decoded = records.withColumn("http", http).withColumns(
        {"body": body, "digest": coalesce(sha2(body, 256), "streamed.digest")}
    )

    expected_digest = regexp_extract(
        lower(_header("warc-payload-digest")), "^sha256:([0-9a-f]{64})$", 1
    )
    is_digest_mismatch = (expected_digest != "") & (expected_digest != col("digest"))
    digest_error = when(is_digest_mismatch, "the payload has another digest")
    error = coalesce("error", "http.fault", "streamed.fault", digest_error)
    size = coalesce(F.length("body").cast("bigint"), "streamed.bytes")
    return decoded.withColumns(
        {
            "status": coalesce("http.status", "streamed.status"),
            "payload": when(isnull(error), col("body")),
            "payload_bytes": when(isnull(error), size),
            "payload_digest": when(isnull(error), col("digest")),
            "error": coalesce(
                error, when(isnotnull("streamed"), RECORD_TOO_LARGE_ERROR)
            ),
        }
    )


def _decode_http_response(block: bytes) -> tuple:
    try:
        return *parse_response(block), None
    except FormatError as error:
        return None, None, str(error)


def _is_http_response() -> Column:
    is_http_message = lower(_header("content-type")).startswith("application/http")
    return (col("record_type") == "response") & is_http_message


def _header(name: str) -> Column:
    return col("headers")[name]
