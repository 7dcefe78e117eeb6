"""Null checks that determine whether a parsed event is ingested, logged or quarantined."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, isnull, struct, when

from tillstream.functions.values import any_of
from tillstream.schema import (
    IDENTITY_FIELDS,
    MESSAGE_SCHEMA,
    REQUIRED_FIELDS,
    working_column,
)

RAW_MESSAGE = working_column("raw_message")
QUARANTINE_SCHEMA = MESSAGE_SCHEMA | {
    "event_id": "string",
    "missing_fields": "array<string>",
}


def any_null(columns: Sequence[str]) -> Column:
    """Return whether any of the given columns is null."""
    return any_of([isnull(name) for name in columns])


def drop_missing_required(
    events: DataFrame, required: Sequence[str] = REQUIRED_FIELDS
) -> DataFrame:
    """Drop events with a null required field. Empty strings and unknown event types are kept."""
    return events.filter(~any_null(required))


def filter_invalid(
    events: DataFrame, identity: Sequence[str] = IDENTITY_FIELDS
) -> DataFrame:
    """Return the records with a null in any ``identity`` field.

    This is not the complement of ``drop_missing_required``: an event missing only its user id or
    timestamp is returned by neither. Use ``quarantine_rows`` to get all rejected records.
    """
    return events.filter(any_null(identity))


def with_raw_message(messages: DataFrame) -> DataFrame:
    """Add the raw message as a struct column, preserved through parsing for ``quarantine_rows``."""
    return messages.withColumn(RAW_MESSAGE, struct(*MESSAGE_SCHEMA))


def clear_raw_message_if_valid(events: DataFrame) -> DataFrame:
    """Set the raw message to null for valid events to reduce caching and storage costs."""
    return events.withColumn(
        RAW_MESSAGE, when(any_null(REQUIRED_FIELDS), col(RAW_MESSAGE))
    )


def quarantine_rows(events: DataFrame) -> DataFrame:
    """Return the raw message, event id and missing required fields of each rejected event."""
    missing = array(*[when(col(name).isNull(), name) for name in REQUIRED_FIELDS])
    return events.filter(any_null(REQUIRED_FIELDS)).select(
        f"{RAW_MESSAGE}.*", "event_id", array_compact(missing).alias("missing_fields")
    )
