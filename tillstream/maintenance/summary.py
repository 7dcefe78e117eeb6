"""Per-partition metrics for an event table, and an incrementally refreshed daily summary."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    xxhash64,
)

from tillstream.schema import PARTITION_COLUMNS
from tillstream.sources.event_table import EventTable, Partition
from tillstream.sources.literals import create_literal_df
from tillstream.sources.loads import Batch
from tillstream.sources.warehouse import Warehouse

_PARTITION_KEYS = list(Partition._fields)
_FILE_STATE_SCHEMA = "type_label string, event_date string, files_hash bigint"


def partition_counts(
    events: DataFrame, count_col: str, **distinct_cols: str
) -> DataFrame:
    """Return each partition's row count as ``count_col``, plus the named distinct counts."""
    return events.groupBy(*PARTITION_COLUMNS).agg(
        count("*").alias(count_col),
        *[count_distinct(column).alias(name) for name, column in distinct_cols.items()],
    )


def join_partition_counts(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Full outer join per-partition counts, filling in 0 for missing partitions."""
    joined = first
    for other in others:
        joined = joined.join(other, list(PARTITION_COLUMNS), "full")
    return joined.fillna(0)


class DailySummary:
    """Summary table of event count, user count and latest timestamp per event type and day.

    Each row stores a hash of its source file paths. A refresh compares it with the event table's
    current file listing and reads only the changed partitions, whichever job changed them.
    """

    def __init__(self, warehouse: Warehouse, table: EventTable):
        self._table = table
        self._stored = warehouse.result(
            "daily_summary",
            f"{_FILE_STATE_SCHEMA}, event_type string, event_count bigint, user_count bigint,"
            " last_time timestamp, refresh_number bigint",
            _PARTITION_KEYS,
        )

    def refresh(self) -> None:
        """Update the summary, recomputing stale partitions in full to avoid double counting."""
        last_version = self._stored.version()
        refresh_number = 0 if last_version is None else last_version + 1
        stale = self._stale_partitions()
        metrics = (
            self._table.read_partitions(
                [Partition(label, date) for label, date, _ in stale]
            )
            .groupBy(*PARTITION_COLUMNS)
            .agg(
                count("*").alias("event_count"),
                count_distinct("user_id").alias("user_count"),
                F.max("timestamp").alias("last_time"),
            )
            .withColumn("type_label", self._table.type_label(col("event_type")))
        )
        file_states = create_literal_df(self._table.spark, stale, _FILE_STATE_SCHEMA)
        changes = file_states.join(metrics, _PARTITION_KEYS, "left")
        self._stored.upsert(
            changes.withColumn("refresh_number", lit(refresh_number)),
            Batch("summary", refresh_number),
            withdraw=isnull("event_count"),
        )

    def read(self) -> DataFrame:
        """Return the summary. ``refreshed`` flags the rows computed by the last refresh."""
        refreshed = (col("refresh_number") == self._stored.version()).alias("refreshed")
        return self._stored.read().select(
            *PARTITION_COLUMNS, "event_count", "user_count", "last_time", refreshed
        )

    def _stale_partitions(self) -> list[tuple]:
        """Return partitions whose files changed since the last refresh, with their current hash."""
        current = (
            self._table.data_files()
            .groupBy(*_PARTITION_KEYS)
            .agg(bit_xor(xxhash64("path")).alias("files_hash"))
        )
        stored = self._stored.read().select(
            *_PARTITION_KEYS, col("files_hash").alias("summarised")
        )
        is_stale = ~col("files_hash").eqNullSafe(col("summarised"))
        return (
            current.join(stored, _PARTITION_KEYS, "full")
            .filter(is_stale)
            .drop("summarised")
            .collect()
        )
