"""Compaction and retention jobs, which change where rows are stored but not their values."""

import math
from hashlib import sha256
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, input_file_name

from tillstream.schema import PARTITION_COLUMNS
from tillstream.sources.event_table import EventTable, Partition
from tillstream.sources.scratch import materialize

TARGET_FILE_BYTES = 128 * 1024 * 1024
# Process partitions in batches to limit staging space and the work lost if the job is interrupted.
PARTITIONS_PER_STEP = 500


def file_counts(table: EventTable) -> DataFrame:
    """Return the number of ``files`` and total ``bytes`` per ``type_label`` and ``event_date``."""
    return (
        table.data_files()
        .groupBy(*Partition._fields)
        .agg(count("*").alias("files"), F.sum("bytes").alias("bytes"))
    )


def compact(table: EventTable, target_file_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact partitions with more files than their size requires. Other partitions aren't read."""
    target_counts = {}
    for label, date, file_count, size in (
        file_counts(table).filter(col("files") > 1).collect()
    ):
        if file_count > (target_count := math.ceil(size / target_file_bytes)):
            target_counts[Partition(label, date)] = target_count
    for batch in batched(sorted(target_counts), PARTITIONS_PER_STEP):
        table.rewrite(
            batch,
            lambda rows: rows,
            {partition: target_counts[partition] for partition in batch},
        )


def compaction_report(
    table: EventTable, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact a table and report each partition's row stats and file counts before and after."""
    counts_before = materialize(file_counts(table))
    compact(table, target_file_bytes)

    def alias_file_count(counts: DataFrame, name: str) -> DataFrame:
        return counts.select(*Partition._fields, col("files").alias(name))

    partition_stats = (
        table.read()
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            count("*").alias("row_count"),
            count_distinct("event_id").alias("distinct_event_ids"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
        )
    )
    return (
        partition_stats.withColumn("type_label", table.type_label(col("event_type")))
        .join(alias_file_count(counts_before, "files_before"), list(Partition._fields))
        .join(
            alias_file_count(file_counts(table), "files_after"), list(Partition._fields)
        )
        .select(*partition_stats.columns, "files_before", "files_after")
    )


def expire(table: EventTable, archive: EventTable, cutoff: str) -> None:
    """Move partitions with an ``event_date`` before ``cutoff`` to ``archive``.

    Rows are deleted only after they are archived. Each archived row records its source file, so a
    retry after an interruption replaces the copies it already wrote without affecting identical
    rows archived by an earlier expiry.
    """
    if archive.name == table.name:
        raise ValueError(f"{table.name} can't be its own archive")
    archive.add_columns(table.added_columns() | {source_column(archive): "string"})
    expired = [
        partition
        for partition in table.open().partitions()
        if partition.event_date < cutoff
    ]
    for batch in batched(expired, PARTITIONS_PER_STEP):
        _move_to_archive(batch, table, archive)


def source_column(archive: EventTable) -> str:
    """Return the name of the archive's source file column, hashed so clients can't guess it."""
    return f"_source_{sha256(archive.location.uri.encode()).hexdigest()[:12]}"


def _move_to_archive(
    partitions: tuple[Partition, ...], table: EventTable, archive: EventTable
) -> None:
    source_col = source_column(archive)

    def archive_and_clear(rows: DataFrame) -> DataFrame:
        expired = rows.withColumn(source_col, input_file_name())
        source_files = expired.select(source_col).distinct()
        archive.rewrite(
            partitions,
            lambda archived: archived.join(
                source_files, source_col, "left_anti"
            ).unionByName(expired),
        )
        return rows.limit(0)

    table.rewrite(partitions, archive_and_clear)
