"""Helpers for comparing Spark results with DuckDB results and rows computed in Python."""

import math
from collections.abc import Callable, Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tests.rows import SCHEMAS
from tillstream.specs import spec_sql


def connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each dataset in ``data_dir``."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        if (path := data_dir / f"{name}.parquet").exists():
            connection.read_parquet(str(path)).create_view(name)
    return connection


def collect_rows(result: DataFrame | duckdb.DuckDBPyRelation) -> list[tuple]:
    """Collect a result as tuples, normalizing timestamps to timezone-aware UTC datetimes."""
    table = (
        result.toArrow() if isinstance(result, DataFrame) else result.to_arrow_table()
    )
    columns = [map(_to_utc, column.to_pylist()) for column in table.columns]
    return list(zip(*columns, strict=True))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows match in any order, tolerating rounding error in floating-point sums."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_spec(query: Callable, spark: SparkSession, data_dir: Path) -> None:
    """Assert that a query returns the same columns and rows as its SQL spec run in DuckDB."""
    actual = query(spark, str(data_dir))
    expected = connect_duckdb(data_dir).sql(spec_sql(query))
    assert actual.columns == expected.columns
    assert_same_rows(actual, collect_rows(expected))


def _to_utc(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so rounding error can't reorder rows with different keys."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted
