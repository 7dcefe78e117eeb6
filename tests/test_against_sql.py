"""Check that every query with a SQL spec matches the result of running that spec in DuckDB."""

import importlib
import inspect

import pytest

from tests.compare import assert_matches_spec
from tillstream.specs import spec_sql

PACKAGES = ("analytics", "audits", "maintenance", "operators", "plans", "streaming")
MODULES = [
    importlib.import_module(f"tillstream.{package}.queries") for package in PACKAGES
]
QUERIES_WITH_SQL_SPEC = [
    query
    for module in MODULES
    for _, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and spec_sql(query)
]


@pytest.mark.parametrize(
    "query", QUERIES_WITH_SQL_SPEC, ids=lambda query: query.__name__
)
def test_query_matches_sql_spec(spark, odd_dir, query):
    assert_matches_spec(query, spark, odd_dir)
