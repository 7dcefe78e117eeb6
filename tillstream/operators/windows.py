"""Window functions that handle skewed keys.

A standard window sends all rows of a key to one task, and a single bot can account for a third of
a table. These operators split keys into slices, process the slices in parallel, and propagate state
between a key's slices using at most two rows per slice. The results are exact.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_first,
    coalesce,
    col,
    desc,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tillstream.functions.event_time import period_index
from tillstream.operators.ranking import first_per_group
from tillstream.session import get_shuffle_partitions
from tillstream.sources.scratch import materialize

SLICE_LENGTH = timedelta(minutes=10)
NUM_SALTS = 1024
# Sample one in this many rows to choose a slicing strategy. The choice does not affect results.
_COUNT_ONE_IN = 500
_MIN_SAMPLE_SIZE = 20
_PARTS_PER_TASK = 4
_NULL_TIME_SLICE = -(2**62)


class Measure(NamedTuple):
    """A per-row value and its aggregate function: ``F.sum``, ``F.min`` or ``F.max``.

    Merging partial aggregates must give the same result as aggregating the rows directly.
    """

    combine: Callable[[str], Column]
    value: Column


def time_slice(time_col: str = "timestamp") -> Column:
    """Return the index of the time slice that contains each row."""
    return period_index(time_col, SLICE_LENGTH)


def totals_as_of(
    rows: DataFrame, history: DataFrame, key: str, measures: Mapping[str, Measure]
) -> DataFrame:
    """Add each measure over the key's ``history`` up to and including the row's ``timestamp``.

    With ``F.max`` over a struct whose first field is the timestamp, this is an as-of join. A measure
    is null if there is no matching history. Both sides are pre-aggregated to one row per key and
    timestamp, so neither duplicates nor a stuck client clock can skew a slice.
    """
    join_keys = [key, "timestamp"]
    changes = history.select(
        *join_keys, *[m.value.alias(name) for name, m in measures.items()]
    )
    lookups = rows.select(*join_keys, col("timestamp").alias("_asked"))
    # Treat the lookup marker as a measure so both consumers of the aggregate reuse one shuffle.
    timeline_measures = {
        name: Measure(m.combine, col(name)) for name, m in measures.items()
    }
    timeline_measures["_asked"] = Measure(F.max, col("_asked"))
    timeline = changes.unionByName(lookups, allowMissingColumns=True).filter(
        isnotnull(key)
    )
    aggregated = _aggregate_measures(timeline, join_keys, timeline_measures)
    totals = with_running_totals(
        aggregated, [key], timeline_measures, "timestamp", time_slice()
    )
    lookup_totals = totals.filter(col("_asked") == col("timestamp")).drop("_asked")
    return rows.join(lookup_totals, join_keys, "left")


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Measure],
    order_by: str,
    slice_id: Column,
) -> DataFrame:
    """Add a running aggregate of each measure per key, ordered by ``order_by`` and including ties.

    ``order_by`` must be non-null, and ``slice_id`` must be non-decreasing in that order.
    """
    values = {name: measure.value for name, measure in measures.items()}
    sliced = rows.withColumns({"_slice": slice_id, **values})

    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_totals = _aggregate_measures(
        sliced, [*keys, "_slice"], measures
    ).withColumns(_window_measures(preceding_window, measures))
    # Seed each slice with a row of the preceding slices' totals. Its null sort key puts it first.
    seeded = sliced.unionByName(
        prefix_totals.dropna(how="all", subset=list(measures)), allowMissingColumns=True
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(
        col(order_by).asc_nulls_first()
    )
    return (
        seeded.withColumns(_window_measures(slice_window, measures))
        .filter(isnotnull(order_by))
        .drop("_slice")
    )


def with_next_row(
    rows: DataFrame,
    keys: Sequence[str],
    tiebreakers: Sequence[str],
    columns: Sequence[str],
    drop_copies: bool = False,
) -> DataFrame:
    """Add a ``next`` struct with ``columns`` from the key's next row, or null for its last row.

    Rows are ordered by ``timestamp`` and then ``tiebreakers``, which together must be unique per
    key. ``drop_copies`` deduplicates on them without the extra shuffle of an upstream ``distinct``.
    """
    order_by = ["timestamp", *tiebreakers]
    sliced = _split_hot_keys(rows, keys, order_by, drop_copies)
    # Extend each slice with the first row of the key's next slice. This lookahead row sorts last.
    first_rows = first_per_group(
        sliced.filter(isnotnull("_slice")),
        [*keys, "_slice"],
        [asc(name) for name in order_by],
    )
    previous_slice = lag("_slice").over(Window.partitionBy(*keys).orderBy("_slice"))
    lookahead = first_rows.withColumns(
        {"_slice": previous_slice, "_is_borrowed": lit(True)}
    )
    extended = sliced.unionByName(
        lookahead.filter(isnotnull("_slice")), allowMissingColumns=True
    )

    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    equals_next = _lead_struct(order_by, slice_window).eqNullSafe(struct(*order_by))
    with_next = extended.withColumns(
        {
            "next": _lead_struct(columns, slice_window),
            "_is_copy": equals_next if drop_copies else lit(False),
        }
    )
    return with_next.filter(isnull("_is_borrowed") & ~col("_is_copy")).select(
        *rows.columns, "next"
    )


def _lead_struct(columns: Sequence[str], window: WindowSpec) -> Column:
    """Return a struct of the next row's ``columns``, or null for the last row.

    Uses one ``lead`` per column. With a single ``lead`` over a struct, Spark would build the struct
    before the shuffle and shuffle it too.
    """
    values = [lead(name).over(window).alias(name) for name in columns]
    return when(lead(lit(True)).over(window), struct(*values))


def _split_hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    has_copies: bool = False,
) -> DataFrame:
    """Add a ``_slice`` column, non-decreasing in ``order_by``, that roughly balances the tasks.

    It is null for keys too small to need splitting. Time slices are almost always enough for a hot
    key. If a burst or a stuck clock skews a slice, fall back to range partitioning at the cost of
    an extra shuffle.
    """
    key_hash = xxhash64(*keys)
    num_tasks = get_shuffle_partitions(rows.sparkSession)
    num_partitions = _PARTS_PER_TASK * num_tasks
    if has_copies:
        # Hash-based sampling would select either all duplicates of a row or none.
        sample = rows.sample(1 / _COUNT_ONE_IN, seed=0)
    else:
        sample = rows.filter(xxhash64(*keys, *order_by) % _COUNT_ONE_IN == 0)
    overall_stats, *top_keys = _key_sizes(sample, key_hash, order_by, num_partitions)
    rows_per_task = max(overall_stats.size / num_tasks, _MIN_SAMPLE_SIZE)
    rows_per_partition = rows_per_task / _PARTS_PER_TASK
    is_hot = key_hash.isin(
        [stats.key for stats in top_keys if stats.size > rows_per_partition]
    )

    if overall_stats.copies > rows_per_partition:
        # Slicing can't separate duplicates, so drop them first, starting locally in each task.
        rows = rows.dropDuplicates([*keys, *order_by])
    if overall_stats.fullest_slice <= rows_per_task:
        time_slice_id = coalesce(time_slice(), lit(_NULL_TIME_SLICE))
        return rows.withColumn("_slice", when(is_hot, time_slice_id))
    # Range boundaries are sampled randomly, so materialize the result before it is read twice.
    repartitioned = rows.repartitionByRange(num_partitions, *keys, *order_by)
    return materialize(
        repartitioned.withColumn("_slice", when(is_hot, spark_partition_id()))
    )


def _key_sizes(
    rows: DataFrame, key: Column, order_by: Sequence[str], count: int
) -> list[Row]:
    """Return overall size statistics, followed by those of the ``count`` largest keys.

    ``key`` must be non-null. ``size`` and ``fullest_slice`` count distinct rows, and ``copies``
    counts the remaining duplicates.
    """
    row_counts = rows.groupBy(key.alias("key"), *order_by).count()
    slice_stats = row_counts.groupBy("key", time_slice()).agg(
        F.count("*").alias("size"), F.sum(col("count") - 1).alias("copies")
    )
    key_stats = slice_stats.rollup("key").agg(
        F.sum("size").alias("size"),
        F.max("size").alias("fullest_slice"),
        F.sum("copies").alias("copies"),
    )
    ranked = key_stats.orderBy(desc("size"), asc_nulls_first("key")).head(1 + count)
    return ranked if len(ranked) > 1 else [Row(size=0, fullest_slice=0, copies=0)]


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Measure],
    salt_by: Column | str,
) -> DataFrame:
    """Add each measure aggregated over all rows of the key. Keys must be non-null.

    Rows are salted by ``salt_by``, and each key's totals are replicated only to the salts it uses.
    """
    salted = rows.withColumn("_salt", pmod(xxhash64(salt_by), lit(NUM_SALTS)))
    with_measures = salted.withColumns(
        {name: measure.value for name, measure in measures.items()}
    )
    totals = _aggregate_measures(with_measures, [*keys, "_salt"], measures).withColumns(
        _window_measures(Window.partitionBy(*keys), measures)
    )
    return salted.join(totals, [*keys, "_salt"]).drop("_salt")


def _aggregate_measures(
    rows: DataFrame, keys: Sequence[str], measures: Mapping[str, Measure]
) -> DataFrame:
    return rows.groupBy(*keys).agg(
        *[m.combine(name).alias(name) for name, m in measures.items()]
    )


def _window_measures(window, measures: Mapping[str, Measure]) -> dict[str, Column]:
    return {
        name: measure.combine(name).over(window) for name, measure in measures.items()
    }
