"""Idempotent jobs that correct the rows of an event table."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, asc, col, count, desc, explode

from tillstream.functions.event_time import derive_event_date
from tillstream.functions.values import is_non_empty
from tillstream.operators.joins import anti_join
from tillstream.operators.parsing import (
    OFFSET,
    conform_to_table,
    landing_events,
    parse_table_rows,
    valid_backfill_rows,
    with_event_date,
)
from tillstream.operators.quality import drop_missing_required
from tillstream.operators.ranking import first_per_group
from tillstream.operators.repeats import (
    first_per_event_id,
    tiebreak_order,
    filter_duplicate_ids,
)
from tillstream.sources.event_table import EventTable
from tillstream.sources.scratch import materialize


def without_repeats(events: DataFrame) -> DataFrame:
    """Deduplicate by event id, keeping the earliest row. All rows with an empty id are kept."""
    return first_per_event_id(events, [asc("timestamp"), *tiebreak_order(events)])


def deduplicate(table: EventTable) -> None:
    """Apply ``without_repeats`` in place, rewriting only partitions that contain duplicate ids."""
    table.rewrite(
        table.partitions_of(filter_duplicate_ids(table.read())), without_repeats
    )


def merge_messages(messages: DataFrame, table: EventTable) -> None:
    """Append the first valid message for each event id that is missing from the table.

    Use this to recover from a lost checkpoint. Messages with an empty id can't be matched and are
    skipped. Only the table's id column is read, and it isn't shuffled if the topic is small.
    """
    events_with_id = landing_events(messages, table.schema()).filter(
        is_non_empty("event_id")
    )
    deduplicated = materialize(
        first_per_group(events_with_id, ["event_id"], [asc(OFFSET)])
    )
    existing = table.read().join(deduplicated, "event_id", "left_semi")
    table.append(anti_join(deduplicated, existing, "event_id"))


def upsert_backfill(backfill: DataFrame, table: EventTable) -> None:
    """Upsert the latest valid ``backfill`` row per event id, replacing all rows with that id.

    A scan of the id column finds the partitions with rows to replace. Only those partitions and
    the ones receiving new rows are rewritten.
    """
    changes = conform_to_table(valid_backfill_rows(backfill), table.schema())
    latest_first = [desc("timestamp"), *tiebreak_order(changes)]
    upserts = materialize(
        first_per_group(
            changes.filter(is_non_empty("event_id")), ["event_id"], latest_first
        )
    )
    matched = table.read().join(upserts, "event_id", "left_semi")
    table.rewrite(
        table.partitions_of(matched.unionByName(upserts)),
        lambda rows: rows.join(upserts, "event_id", "left_anti").unionByName(upserts),
    )


def rebuild_days(messages: DataFrame, table: EventTable, days: Sequence[str]) -> None:
    """Overwrite the partitions for ``days`` with the valid messages from those UTC dates."""
    events = drop_missing_required(parse_table_rows(messages, table.schema()))
    table.rewrite(
        [partition for partition in table.partitions() if partition.event_date in days],
        lambda _: events.filter(col("event_date").isin(*days)),
    )


def repair_dates(table: EventTable, days: Collection[str] | None = None) -> DataFrame:
    """Move rows whose partition date differs from their UTC event date to the correct partition.

    Ingest always partitions rows correctly. Pass the ``days`` that other writers have appended to
    in order to scan only those partitions. Their rows can still move to any date.

    Returns a summary of the moves: ``event_type``, ``from_date``, ``to_date`` and ``row_count``.
    """
    rows = table.read()
    if days is not None:
        rows = rows.filter(col("event_date").isin(sorted(days)))
    dates = rows.select(
        "event_type",
        col("event_date").alias("from_date"),
        derive_event_date("timestamp").alias("to_date"),
    )
    mismatched = dates.filter(col("from_date") != col("to_date"))
    moves = materialize(
        mismatched.groupBy(*dates.columns).agg(count("*").alias("row_count"))
    )
    affected_dates = moves.withColumn(
        "event_date", explode(array("from_date", "to_date"))
    )
    table.rewrite(table.partitions_of(affected_dates), with_event_date)
    return moves
