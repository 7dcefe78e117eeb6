"""Load an unsorted batch of events that spans many partitions."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillstream.operators.parsing import valid_backfill_rows
from tillstream.schema import PARTITION_COLUMNS
from tillstream.sources.event_table import EventTable, Partition

ROWS_PER_FILE = 3_000_000


def load_backfill(
    backfill: DataFrame,
    table: EventTable,
    max_files_per_partition: int | None = None,
    load_id: str | None = None,
) -> None:
    """Validate a batch of parsed events and append the valid ones, partitioned by UTC date."""
    rows = valid_backfill_rows(backfill)
    if max_files_per_partition is None:
        table.append(rows, load_id)
    else:
        sink_fanout_write(rows, table, max_files_per_partition, load_id=load_id)


def sink_fanout_write(
    rows: DataFrame,
    table: EventTable,
    max_files_per_partition: int,
    rows_per_file: int = ROWS_PER_FILE,
    load_id: str | None = None,
) -> None:
    """Append rows, limiting the number of files written to each partition.

    A first pass counts the rows per partition. Small partitions get a single file, and large ones
    are split across up to ``max_files_per_partition`` tasks.
    """
    if max_files_per_partition < 1:
        raise ValueError("a partition needs at least one file")
    large_partitions = (
        rows.groupBy(*PARTITION_COLUMNS)
        .count()
        .filter(col("count") > rows_per_file)
        .select(table.type_label(col("event_type")), "event_date", "count")
    )
    files_per_partition = {
        Partition(label, date): min(
            max_files_per_partition, math.ceil(count / rows_per_file)
        )
        for label, date, count in large_partitions.collect()
    }
    table.append(rows, load_id, files_per_partition)
