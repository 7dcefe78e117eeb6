"""Event time parsing and bucketing into UTC periods.

These functions ignore the session time zone, so all writers assign an event to the same date.
"""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    trim,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_DATE_PATTERN = r"^\d{4}(-\d\d?){0,2}\z"
_MINUTE_PATTERN = r"^\d{4}-\d\d?-\d\d?[T ]\d\d?:\d\d?"
_SECOND_PATTERN = _MINUTE_PATTERN + r":\d\d?(\.\d*)?"


def parse_event_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no zone. Return null if it is invalid.

    The string must start with a year. Spark would otherwise resolve a time-only value against the
    current date, so reprocessing the message later would change the event's timestamp.
    """
    text = trim(text)
    return (
        when(text.rlike(_SECOND_PATTERN + r"\z"), concat(text, lit("Z")))
        .when(text.rlike(_SECOND_PATTERN + r" ?[A-Za-z+-]"), text)
        .when(text.rlike(_MINUTE_PATTERN + r"\z"), concat(text, lit(":00Z")))
        .when(
            text.rlike(_DATE_PATTERN), concat(text.try_cast("date"), lit("T00:00:00Z"))
        )
        .try_cast("timestamp")
    )


def derive_event_date(timestamp: Column | str) -> Column:
    """Return an event's partition value: its UTC date as a ``yyyy-MM-dd`` string."""
    return utc_day(timestamp).cast("string")


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return trunc(utc_day(timestamp), "week")


def utc_hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(period_index(timestamp, HOUR), lit(24)).cast("int")


def period_index(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the number of whole ``duration`` periods between the Unix epoch and a timestamp."""
    return floor(unix_seconds(timestamp) / duration.total_seconds())


def period_start(timestamp: Column | str, duration: timedelta) -> Column:
    """Truncate a timestamp to the start of its ``duration`` period."""
    return timestamp_micros(period_index(timestamp, duration) * _to_micros(duration))


def shift_timestamp(timestamp: Column | str, offset: timedelta) -> Column:
    """Shift a timestamp by a fixed duration, regardless of daylight saving transitions."""
    return timestamp_micros(unix_micros(timestamp) + _to_micros(offset))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1e6


def timestamp_sort_key(timestamp: Column | str, tiebreaker: str) -> Column:
    """Build a sort key that orders by timestamp, then by an integer tiebreaker column.

    Unlike a struct, the key is fixed-width, so Spark uses hash rather than sort aggregation.
    """
    return unix_micros(timestamp).cast("decimal(18,0)") * lit(Decimal(10**20)) + col(
        tiebreaker
    )


def _to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)
