"""Entry points that run each maintenance job on a scratch table built from a data directory."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillstream.maintenance import corrections, erasure, housekeeping
from tillstream.maintenance.evolution import evolve_schema
from tillstream.maintenance.filling import fill_dropped_fields
from tillstream.maintenance.replay import replay_rejects
from tillstream.maintenance.summary import (
    DailySummary,
    partition_counts,
    join_partition_counts,
)
from tillstream.operators.parsing import OFFSET, parse_table_rows
from tillstream.operators.quality import (
    RAW_MESSAGE,
    drop_missing_required,
    quarantine_rows,
    with_raw_message,
)
from tillstream.plans.ingest import get_archive, get_quarantine
from tillstream.sources.datasets import (
    backfill_events,
    erasure_requests,
    landed_events,
    topic_messages,
)
from tillstream.sources.event_table import EventTable
from tillstream.sources.warehouse import Warehouse


def dedupe_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the landed events by event id and return the resulting table."""
    table = Warehouse.scratch(spark).event_table()
    table.append(corrections.without_repeats(landed_events(spark, data_dir)))
    return table.read()


def merge_topic_into_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert topic events that are missing from the landed events and return the merged table."""
    table = _landed_table(Warehouse.scratch(spark), data_dir)
    corrections.merge_messages(topic_messages(spark, data_dir), table)
    return table.read()


def upsert_backfill_into_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the backfill batch into the landed events and return the resulting table."""
    table = _landed_table(Warehouse.scratch(spark), data_dir)
    corrections.upsert_backfill(backfill_events(spark, data_dir), table)
    return table.read()


def rebuild_days_from_topic(
    spark: SparkSession,
    data_dir: str,
    days: Sequence[str] = ("2025-03-01", "2025-03-02"),
) -> DataFrame:
    """Rebuild ``days`` from the topic and return partition row counts before and after."""
    table = _landed_table(Warehouse.scratch(spark), data_dir)
    corrections.rebuild_days(topic_messages(spark, data_dir), table, days)
    return join_partition_counts(
        partition_counts(landed_events(spark, data_dir), "rows_before"),
        partition_counts(table.read(), "rows_after", users_after="user_id"),
    )


def repair_event_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move rows to their correct UTC date partition and return the counts moved in and out."""
    table = _landed_table(Warehouse.scratch(spark), data_dir)
    moves = corrections.repair_dates(table)

    def count_moved_rows(date_col: str, output_col: str) -> DataFrame:
        partition_cols = "event_type", col(date_col).alias("event_date")
        return moves.groupBy(*partition_cols).agg(F.sum("row_count").alias(output_col))

    return join_partition_counts(
        partition_counts(landed_events(spark, data_dir), "rows_before"),
        count_moved_rows("from_date", "moved_out"),
        count_moved_rows("to_date", "moved_in"),
        partition_counts(table.read(), "rows_after"),
    )


def expire_old_partitions(
    spark: SparkSession, data_dir: str, cutoff: str = "2025-02-01"
) -> DataFrame:
    """Archive days before ``cutoff`` and return retained and archived row counts per partition."""
    warehouse = Warehouse.scratch(spark)
    table = _landed_table(warehouse, data_dir)
    archive = warehouse.event_table("archive")
    housekeeping.expire(table, archive, cutoff)
    return join_partition_counts(
        partition_counts(table.read(), "rows_kept"),
        partition_counts(archive.read(), "rows_archived"),
    )


def erase_dormant_users(
    spark: SparkSession,
    data_dir: str,
    since: datetime = datetime(2025, 1, 20, tzinfo=UTC),
) -> DataFrame:
    """Erase users inactive from ``since`` on and return partition row counts before and after."""
    table = _landed_table(Warehouse.scratch(spark), data_dir)
    erasure.erase_users(erasure.dormant_users(table.read(), since), table)
    return join_partition_counts(
        partition_counts(landed_events(spark, data_dir), "rows_before"),
        partition_counts(table.read(), "rows_after", users_after="user_id"),
    )


def erase_requested_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-user row counts in the table, archive and quarantine before and after erasure."""
    warehouse = Warehouse.scratch(spark)
    messages = topic_messages(spark, data_dir)
    archive = get_archive(warehouse)
    quarantine = get_quarantine(warehouse)
    archive.append(messages)
    quarantine.append(
        quarantine_rows(
            parse_table_rows(with_raw_message(messages), keep=[RAW_MESSAGE])
        )
    )
    return erasure.erasure_report(
        erasure_requests(spark, data_dir),
        _landed_table(warehouse, data_dir),
        {"archive": archive, "quarantine": quarantine},
    )


def fill_added_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed events with the fields dropped at ingest backfilled from the topic."""
    table = _landed_table(Warehouse.scratch(spark), data_dir)
    fill_dropped_fields(topic_messages(spark, data_dir), table)
    return table.read()


def refresh_daily_summary(
    spark: SparkSession,
    data_dir: str,
    published_from: datetime = datetime(2025, 3, 3, tzinfo=UTC),
) -> DataFrame:
    """Build the daily summary of the landed events, append newer topic messages and refresh it."""
    warehouse = Warehouse.scratch(spark)
    table = _landed_table(warehouse, data_dir)
    summary = DailySummary(warehouse, table)
    summary.refresh()
    new_messages = topic_messages(spark, data_dir).filter(
        col("published_at") >= published_from
    )
    table.append(drop_missing_required(parse_table_rows(new_messages)))
    summary.refresh()
    return summary.read()


def discover_new_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report topic fields missing from a new event table and which ones schema evolution adds."""
    return evolve_schema(
        topic_messages(spark, data_dir), Warehouse.scratch(spark).event_table()
    )


def replay_repaired_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected topic messages recovered by normalising their user id or timestamp."""
    warehouse = Warehouse.scratch(spark)
    messages = topic_messages(spark, data_dir)
    recovered = replay_rejects(
        messages, warehouse.event_table(), get_quarantine(warehouse)
    )
    return recovered.withColumnRenamed(OFFSET, "msg_offset")


def _landed_table(warehouse: Warehouse, data_dir: str) -> EventTable:
    table = warehouse.event_table()
    table.append(landed_events(warehouse.spark, data_dir))
    return table
