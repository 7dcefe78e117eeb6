"""Date range predicates that prune table scans to the days affected by a micro-batch."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_from_unix_date, lit, unix_date

from tillstream.functions.values import any_of

MAX_RANGES = 16


def day_range_predicate(df: DataFrame) -> Column:
    """Build a compact predicate covering every ``day`` in ``df``, for Parquet data skipping."""
    epoch_days = [
        epoch_day for (epoch_day,) in df.select(unix_date("day")).distinct().collect()
    ]
    return any_of(
        [
            col("day").between(*[date_from_unix_date(lit(bound)) for bound in bounds])
            for bounds in covering_ranges(epoch_days)
        ]
    )


def covering_ranges(
    values: Collection[int], max_ranges: int = MAX_RANGES
) -> list[tuple[int, int]]:
    """Cover ``values`` with at most ``max_ranges`` inclusive ranges, split at the largest gaps."""
    sorted_values = sorted(values)
    if not sorted_values:
        return []
    indices_by_gap = sorted(
        range(1, len(sorted_values)),
        key=lambda i: sorted_values[i - 1] - sorted_values[i],
    )
    split_indices = sorted(
        i
        for i in indices_by_gap[: max_ranges - 1]
        if sorted_values[i] - sorted_values[i - 1] > 1
    )
    starts = [0, *split_indices]
    ends = [*split_indices, len(sorted_values)]
    return [
        (sorted_values[start], sorted_values[end - 1])
        for start, end in zip(starts, ends, strict=True)
    ]
