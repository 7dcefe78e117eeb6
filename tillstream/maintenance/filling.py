"""Backfill payload fields dropped at ingest, for rows whose source messages are still retained."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, struct, when

from tillstream.functions.values import is_non_empty
from tillstream.operators.parsing import valid_events
from tillstream.operators.payloads import flat_columns
from tillstream.operators.ranking import first_per_group
from tillstream.schema import FIELD_TYPES, STORED_FIELDS, working_column
from tillstream.sources.event_table import EventTable
from tillstream.sources.scratch import materialize

DROPPED_FIELDS = [name for name in FIELD_TYPES if name not in STORED_FIELDS]
_EVENT_JOIN_KEYS = ["event_id", "event_type", "timestamp"]
_SOURCE = working_column("source")


def fill_dropped_fields(messages: DataFrame, table: EventTable) -> None:
    """Add a column for each dropped field and backfill it from the event's first valid message.

    Messages are joined on non-empty event id, event type and timestamp. Unmatched rows keep their
    values, and partitions with no matches are not rewritten. The job is idempotent.
    """
    fields = struct(
        *[column for name in DROPPED_FIELDS for column in flat_columns(name)]
    )
    events = valid_events(messages, *DROPPED_FIELDS).filter(is_non_empty("event_id"))
    payloads = events.select(*_EVENT_JOIN_KEYS, "msg_offset", fields.alias(_SOURCE))
    deduplicated = first_per_group(payloads, _EVENT_JOIN_KEYS, [asc("msg_offset")])
    updates = materialize(deduplicated.drop("msg_offset"))
    column_types = dict(updates.select(f"{_SOURCE}.*").dtypes)

    def fill_columns(rows: DataFrame) -> DataFrame:
        source = col(_SOURCE)
        values = {
            c: when(source.isNull(), col(c)).otherwise(source[c]) for c in column_types
        }
        return rows.join(updates, _EVENT_JOIN_KEYS, "left").withColumns(values)

    table.open().add_columns(column_types)
    table.rewrite(
        table.partitions_of(table.read().join(updates, _EVENT_JOIN_KEYS, "left_semi")),
        fill_columns,
    )
