"""Parse topic messages into typed event rows. All operators support batch and streaming input."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    is_variant_null,
    struct,
    when,
)

from tillstream.functions.event_time import derive_event_date, parse_event_time
from tillstream.functions.json_values import (
    decode_value,
    is_integer_literal,
    is_string,
    parse_json_members,
    parse_raw_fields,
    strict_cast,
    cast_fields,
)
from tillstream.functions.values import any_of, is_event_type
from tillstream.operators.quality import drop_missing_required
from tillstream.schema import (
    IDENTITY_FIELDS,
    REQUIRED_FIELDS,
    STORED_FIELDS,
    TABLE_SCHEMA,
    field_types,
    quoted,
    working_column,
)

OFFSET = working_column("offset")
_SENT = working_column("sent")


def flatten_event(
    rows: DataFrame, event: Column, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns followed by one column per field of the ``event`` struct.

    Uses a generator because Catalyst pushes filters through ``select("event.*")`` by inlining
    the struct expression into each predicate, which parses the message again.
    """
    return rows.select(*keep, inline(array(event)))


def with_computed_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters reuse them instead of recomputing them."""
    values = struct(*[column.alias(name) for name, column in columns.items()])
    return flatten_event(rows, values, ["*"])


def parse_json_permissive(
    rows: DataFrame,
    json_text: Column,
    fields: Mapping[str, str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the ``keep`` columns plus ``fields`` (name to SQL type) parsed from ``json_text``.

    A missing or mistyped field becomes null without affecting the others. Duplicate keys use the
    last value. If the text doesn't start with a complete JSON object, all fields are null.
    """
    parsed = with_computed_columns(rows, **{_SENT: parse_raw_fields(json_text, fields)})
    return flatten_event(parsed, cast_fields(col(_SENT), fields, json_text), keep)


def parse_messages(
    messages: DataFrame,
    fields: Mapping[str, str] = STORED_FIELDS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse ``fields`` from each message's value, with null for those that can't be parsed."""
    return parse_json_permissive(messages, decode_value(col("value")), fields, keep)


def valid_events(
    messages: DataFrame, *fields: str, types: Sequence[str] = ()
) -> DataFrame:
    """Return the messages that pass validation, with required fields and ``fields`` parsed.

    If ``types`` is given, keep only those event types. Most other messages are never parsed.
    """
    if types:
        messages = messages.filter(_may_contain_any(types))
    read_schema = field_types(*REQUIRED_FIELDS, *fields)
    events = drop_missing_required(
        parse_messages(messages, read_schema, messages.columns)
    )
    return events.filter(is_event_type(*types)) if types else events


def _may_contain_any(substrings: Sequence[str]) -> Column:
    """Return false only if the value can't contain any of ``substrings``, even JSON-escaped."""
    text = decode_value(col("value"))
    return any_of([text.contains(substring) for substring in (*substrings, "\\")])


def explode_raw_fields(messages: DataFrame, *keep: str) -> DataFrame:
    """Explode valid messages into one ``(field_name, sent)`` row per top-level field.

    Unknown fields are included. Validation reuses the parsed members, so each message is parsed
    only once.
    """
    parsed = with_computed_columns(
        messages, **{_SENT: parse_json_members(decode_value(col("value")))}
    )
    members = col(_SENT)
    time = members["timestamp"]
    time_text = when(
        is_string(time) | is_integer_literal(time), time.try_cast("string")
    )
    null_checks = [
        *[
            members[name].isNull() | is_variant_null(members[name])
            for name in IDENTITY_FIELDS
        ],
        strict_cast(members["user_id"], "int").isNull(),
        parse_event_time(col("time_text")).isNull(),
    ]
    valid = with_computed_columns(
        parsed.select(*keep, _SENT), time_text=time_text
    ).filter(~any_of(null_checks))
    return valid.select(*keep, explode(members).alias("field_name", "sent"))


def parse_table_rows(
    messages: DataFrame,
    schema: Mapping[str, str] = TABLE_SCHEMA,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse each message into an unvalidated row with the columns of the table ``schema``."""
    return with_event_date(parse_messages(messages, event_fields(schema), keep))


def landing_events(messages: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Return the valid rows for the table ``schema``, each with its message's ``OFFSET``."""
    with_offsets = messages.withColumn(OFFSET, col("msg_offset"))
    return drop_missing_required(parse_table_rows(with_offsets, schema, keep=[OFFSET]))


def event_fields(schema: Mapping[str, str]) -> dict[str, str]:
    """Return the table columns parsed from the event, excluding the derived ``event_date``."""
    return {name: sql_type for name, sql_type in schema.items() if name != "event_date"}


def valid_backfill_rows(backfill: DataFrame) -> DataFrame:
    """Parse the string timestamps in a batch of backfill events and return the valid rows."""
    renamed = backfill.withColumnRenamed("timestamp", _SENT)
    parsed = with_computed_columns(renamed, timestamp=parse_event_time(col(_SENT)))
    return with_event_date(
        drop_missing_required(parsed.select(*map(quoted, backfill.columns)))
    )


def with_event_date(events: DataFrame) -> DataFrame:
    """Set ``event_date`` to the UTC date of ``timestamp``."""
    return events.withColumn("event_date", derive_event_date("timestamp"))


def conform_to_table(
    events: DataFrame, schema: Mapping[str, str] = TABLE_SCHEMA
) -> DataFrame:
    """Select and cast the columns of ``schema`` in order, filling missing columns with null."""
    existing_columns = set(events.columns)
    return events.selectExpr(
        *[
            f"CAST({quoted(name) if name in existing_columns else 'NULL'} AS {sql_type}) AS {quoted(name)}"
            for name, sql_type in schema.items()
        ]
    )
