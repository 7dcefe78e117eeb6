"""Test data helpers for the corpus operators. All text here is synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.compare import assert_same_rows, collect_rows
from tillstream.sources.literals import create_literal_df
from tillstream.specs import spec_sql

# Names that the operators use internally for temporary columns.
CONFLICTING_COLUMNS = "key rare packed result label block leader size stream order copies document".split()


def create_df_with_extra_columns(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with an extra column for each name in ``CONFLICTING_COLUMNS``."""
    return create_literal_df(spark, rows, schema).withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS}
    )


def assert_extra_columns_unchanged(rows: list) -> None:
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def generate_text(seed: int, num_words: int) -> str:
    """Generate deterministic text from synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    syllables = "ka lo mi ren tu sa vel no pi dor".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def read_rows(data_dir: Path, table: str) -> list[dict]:
    return pq.read_table(data_dir / f"{table}.parquet").to_pylist()


def assert_matches_sql(query, spark: SparkSession, data_dir: Path) -> None:
    connection = duckdb.connect()
    for table in ("documents", "pages"):
        connection.read_parquet(str(data_dir / f"{table}.parquet")).create_view(table)
    actual = query(spark, str(data_dir))
    expected = connection.sql(spec_sql(query))
    assert actual.columns == expected.columns
    assert_same_rows(actual, collect_rows(expected))
