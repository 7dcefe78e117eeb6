"""Top-N operators that avoid sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillstream.schema import working_column


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark optimizes this pattern into a window group limit, so each task shuffles only its top rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row of each group, with all its columns."""
    rank_col = working_column("place")
    return top_per_group(rows, keys, order_by, 1, rank_col).drop(rank_col)


def top_overall(rows: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the top ``n`` rows, with a 1-based row number in ``place``.

    The limit is applied first, so only these rows reach the single-partition window.
    """
    top_rows = rows.orderBy(*order_by).limit(n)
    return top_rows.withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
