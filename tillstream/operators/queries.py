"""Queries over a data directory for request validation, typed payloads and each parsing stage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, is_valid_utf8, make_valid_utf8

from tillstream.functions.event_time import derive_event_date, parse_event_time
from tillstream.functions.json_values import decode_value
from tillstream.operators import gate, parsing, quality
from tillstream.operators.payloads import project_typed_payload
from tillstream.schema import ENVELOPE
from tillstream.sources.datasets import (
    api_requests,
    backfill_events,
    landed_events,
    topic_messages,
)


def decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode topic messages to text and flag whether each value is valid UTF-8."""
    key = decode_value(col("key"))
    value = decode_value(col("value"))
    return topic_messages(spark, data_dir).select(
        "msg_offset",
        make_valid_utf8(key).alias("message_key"),
        make_valid_utf8(value).alias("message_value"),
        is_valid_utf8(value).alias("is_utf8"),
    )


def parsed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the fields stored in the event table from every message, without validation."""
    return parsing.parse_messages(topic_messages(spark, data_dir), keep=["msg_offset"])


def landable_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that ingesting the topic would append to the event table (dry run)."""
    records = parsing.parse_table_rows(topic_messages(spark, data_dir))
    return parsing.conform_to_table(quality.drop_missing_required(records))


def invalid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that would be logged as invalid, with their message offsets (dry run)."""
    return quality.filter_invalid(parsed_records(spark, data_dir))


def backfill_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each backfill row's raw and parsed timestamp, for checking a batch before loading."""
    return backfill_events(spark, data_dir).select(
        "event_id",
        col("timestamp").alias("time_text"),
        parse_event_time(col("timestamp")).alias("timestamp"),
    )


def conformed_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid backfill rows, conformed to the event table schema (dry run)."""
    return parsing.conform_to_table(
        parsing.valid_backfill_rows(backfill_events(spark, data_dir))
    )


def stored_and_utc_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ingested rows by partition date and actual UTC event date."""
    return (
        landed_events(spark, data_dir)
        .groupBy("event_date", derive_event_date("timestamp").alias("utc_date"))
        .agg(count("*").alias("row_count"))
    )


def request_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every request with its valid envelope fields and an ``accepted`` flag."""
    return gate.validate_envelope(api_requests(spark, data_dir)).select(
        "request_id", *ENVELOPE, gate.is_accepted().alias("accepted")
    )


def request_validation_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field-level validation errors of each rejected request."""
    return gate.validation_errors(gate.validate_envelope(api_requests(spark, data_dir)))


def request_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by validation outcome and reason."""
    return gate.ingest_outcomes(gate.validate_envelope(api_requests(spark, data_dir)))


def request_extra_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all non-envelope fields of accepted requests."""
    return gate.keep_extra_fields(gate.accepted_requests(api_requests(spark, data_dir)))


def payload_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logins with their address, method, user agent and outcome."""
    return project_typed_payload(topic_messages(spark, data_dir), "login")


def payload_product_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product views with their search term, referrer and duration."""
    return project_typed_payload(topic_messages(spark, data_dir), "product_view")


def payload_cart_additions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cart additions with their cart id and wish list flag."""
    return project_typed_payload(topic_messages(spark, data_dir), "add_to_cart")


def payload_checkouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return checkouts with their totals and flattened shipping address."""
    return project_typed_payload(topic_messages(spark, data_dir), "checkout")


def payload_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful and failed payments with cart, method, transaction and failure reason."""
    return project_typed_payload(topic_messages(spark, data_dir), "payment")
