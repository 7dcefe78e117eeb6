"""Exact quantile scores without a single-partition sort."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    percentile_approx,
    sequence,
    size,
    struct,
    when,
)

from tillstream.operators.windows import Measure, with_running_totals
from tillstream.sources.scratch import materialize

_SLICES = 256


def with_quantile_scores(
    rows: DataFrame, metrics: Mapping[str, Column], levels: int
) -> DataFrame:
    """Add a score from 1 to ``levels`` for each of the non-null BIGINT columns in ``metrics``.

    The score is ``1 + levels * L div N``, where L is the number of rows with a strictly lower value
    and N is the total row count, so ties get the same score. Approximate quantiles are used only to
    split the values into balanced slices. Exact running counts then determine the score thresholds.
    """
    rows = materialize(rows)
    percentiles = [i / _SLICES for i in range(1, _SLICES)]
    row_count, *slice_bounds = rows.agg(
        count("*"),
        *[percentile_approx(value, percentiles) for value in metrics.values()],
    ).first()

    def build_entry(score: str, value: Column) -> Column:
        return struct(lit(score).alias("score"), value.alias("value"))

    value = col("value")
    slice_id = coalesce(
        *[
            when(col("score") == score, _count_below(value, bounds or []))
            for score, bounds in zip(metrics, slice_bounds, strict=True)
        ]
    )
    histogram = (
        rows.select(inline(array(*[build_entry(*pair) for pair in metrics.items()])))
        .groupBy("score", "value")
        .count()
    )
    cumulative_counts = with_running_totals(
        histogram, ["score"], {"up_to": Measure(F.sum, col("count"))}, "value", slice_id
    )
    thresholds = (
        cumulative_counts.withColumn(
            "level", explode(sequence(lit(1), lit(levels - 1)))
        )
        .filter(
            levels * (col("up_to") - col("count"))
            < col("level").cast("bigint") * row_count
        )
        .filter(levels * col("up_to") >= col("level").cast("bigint") * row_count)
        .select("score", "value")
        .collect()
    )
    return rows.withColumns(
        {
            score: 1
            + _count_below(
                column, [row.value for row in thresholds if row.score == score]
            )
            for score, column in metrics.items()
        }
    )


def _count_below(value: Column, bounds: list[int]) -> Column:
    """Count the ``bounds`` that are strictly less than ``value``."""
    bounds_array = expr(f"CAST(array({', '.join(map(str, bounds))}) AS array<bigint>)")
    return size(F.filter(bounds_array, lambda bound: bound < value))
