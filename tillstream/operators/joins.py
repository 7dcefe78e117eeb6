"""Joins that handle key skew on both sides."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
    struct,
    when,
)

from tillstream.operators.windows import Measure, time_slice, with_running_totals
from tillstream.sources.scratch import materialize


def anti_join(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` has no match in ``other``.

    The right-side keys are deduplicated to remove their skew, then materialized. Adaptive query
    execution can split a skewed key in ``rows`` only if the right side is shuffled for the join,
    not if it comes directly from an aggregation on the same key.
    """
    return rows.join(
        materialize(other.select(key).dropna().distinct()), key, "left_anti"
    )


def interval_join(
    spans: DataFrame, points: DataFrame, key: str, end: Column
) -> DataFrame:
    """Join spans to the points they contain on ``key``, returning ``span`` and ``point`` structs.

    Both sides need a ``timestamp`` and a unique ``msg_offset``. A span runs from its timestamp to
    ``end``, inclusive. Points are numbered chronologically per key, and each span is exploded into
    the point numbers it covers. The resulting equi-join never pairs non-matching rows and
    distributes a hot key's matches across all tasks.
    """

    def to_markers(
        rows: DataFrame, time: Column, tiebreaker: int, *struct_names: str
    ) -> DataFrame:
        order = struct(time.alias("time"), lit(tiebreaker).alias("turn"), "msg_offset")
        row_structs = [struct(*rows.columns).alias(name) for name in struct_names]
        return rows.select(key, order.alias("order"), *row_structs)

    # On timestamp ties, span starts sort before points and span ends sort after them.
    timeline = (
        to_markers(spans, col("timestamp"), 0, "span")
        .unionByName(
            to_markers(points, col("timestamp"), 1, "point"), allowMissingColumns=True
        )
        .unionByName(to_markers(spans, end, 2), allowMissingColumns=True)
    )
    measures = {"number": Measure(F.sum, isnotnull("point").cast("bigint"))}
    numbered = materialize(
        with_running_totals(
            timeline, [key], measures, "order", time_slice("order.time")
        )
    )

    first, last = F.min("number") + 1, F.max("number")
    point_numbers = when(first <= last, sequence(first, last)).alias("numbers")
    span_bounds = numbered.filter(isnull("point")).groupBy(key, "order.msg_offset")
    span_ranges = span_bounds.agg(F.max("span").alias("span"), point_numbers)
    exploded_spans = span_ranges.select(key, "span", explode("numbers").alias("number"))
    numbered_points = numbered.filter(isnotnull("point")).select(key, "number", "point")
    return exploded_spans.join(numbered_points, [key, "number"]).select("span", "point")
