"""Storage layout of a deployment: tables, logs, results and checkpoints under a single root."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillstream.schema import TABLE_SCHEMA, to_ddl, sql_string_literal
from tillstream.session import configure, get_shuffle_partitions
from tillstream.sources.event_table import EventTable
from tillstream.sources.iceberg_table import IcebergEventTable, iceberg_settings
from tillstream.sources.loads import AppendLog
from tillstream.sources.parquet_table import ParquetEventTable
from tillstream.sources.paths import StorePath
from tillstream.sources.result_table import ResultTable
from tillstream.sources.scratch import scratch_folder

DATABASE = "shop"
EVENTS = "events"
TABLES_FOLDER = "warehouse"


class Warehouse:
    """Storage for all jobs, under a root such as ``s3a://bucket/shop``.

    Event tables are Parquet tables in the session catalog, or Iceberg tables if
    ``iceberg_catalog`` is set. An Iceberg catalog that is not yet configured in the session is set
    up under the root. All other data is plain Parquet::

        warehouse/<database>/<table>/   event tables, with staged files in the sibling _<table>
        logs/<name>/                    invalid records, quarantine, late events
        results/<name>/                 incrementally maintained result tables
        checkpoints/<name>/             one per streaming query
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str = DATABASE,
        table: str = EVENTS,
        iceberg_catalog: str | None = None,
    ):
        if not root:
            raise ValueError("a warehouse needs a root folder")
        self.spark = configure(spark)
        self.root = StorePath(spark, root).qualified()
        self.database = _validate_name(database)
        self.table = _validate_name(table)
        self.iceberg_catalog = iceberg_catalog and _validate_name(iceberg_catalog)
        self._tables: dict[str, EventTable] = {}
        if iceberg_catalog and not spark.conf.get(
            f"spark.sql.catalog.{iceberg_catalog}", None
        ):
            folder = self.root / TABLES_FOLDER
            for key, value in iceberg_settings(iceberg_catalog, folder.uri).items():
                spark.conf.set(key, value)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse with its own database in shared scratch storage."""
        root = scratch_folder(spark, "run")
        return cls(spark, root.uri, database=root.name.replace("-", "_"))

    def create_namespace(self) -> str:
        """Create the database if it does not exist, and return its namespace identifier."""
        if self.iceberg_catalog:
            namespace = f"{self.iceberg_catalog}.{self.database}"
            self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
            return namespace
        location = sql_string_literal(self._database_folder().uri)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {location}"
        )
        return self.database

    def event_table(self, name: str | None = None) -> EventTable:
        """Open the default or named event table, creating it and its database if needed."""
        name = _validate_name(name or self.table)
        if name not in self._tables:
            table_class = (
                IcebergEventTable if self.iceberg_catalog else ParquetEventTable
            )
            full_name = f"{self.create_namespace()}.{name}"
            self._tables[name] = table_class(full_name, self._database_folder() / name)
        return self._tables[name].open()

    def attach_events(self, location: StorePath) -> str:
        """Register existing Parquet files as an external event table without copying them."""
        full_name = f"{self.create_namespace()}.{self.table}"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {full_name} ({to_ddl(TABLE_SCHEMA)})"
            f" USING parquet LOCATION {sql_string_literal(location.qualified().uri)}"
        )
        return full_name

    def log(self, name: str, schema: dict[str, str]) -> AppendLog:
        """Return the named append-only log table."""
        return AppendLog(self.root / "logs" / name, schema)

    def result(
        self, name: str, schema_ddl: str, key_cols: Sequence[str]
    ) -> ResultTable:
        """Return the named result table, which a job maintains by upserting on ``key_cols``."""
        return ResultTable(self.root / "results" / name, schema_ddl, key_cols)

    def checkpoint(self, name: str) -> StorePath:
        """Return the checkpoint location of a streaming query."""
        return self.root / "checkpoints" / name

    def retired_folders(self) -> list[StorePath]:
        """List the directories of superseded files from earlier runs. No job reads these files."""
        patterns = f"{TABLES_FOLDER}/*/_*/retired", "*/*/_work/retired"
        return [
            self.root / path for pattern in patterns for path in self.root.find(pattern)
        ]

    def _database_folder(self) -> StorePath:
        return self.root / TABLES_FOLDER / self.database


def run_sql(
    spark: SparkSession,
    statement: str,
    table: str,
    params: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a Spark SQL statement, binding ``params`` to its ``:name`` parameter markers.

    The statement can reference the event table directly or as ``IDENTIFIER(:events)``. ``:tasks``
    is intended for ``REPARTITION`` hints and defaults to the session's shuffle partition count.
    """
    defaults = {"events": table, "tasks": get_shuffle_partitions(spark)}
    return spark.sql(statement, args={**defaults, **(params or {})})


def _validate_name(name: str) -> str:
    if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
        raise ValueError(f"{name!r} must be lower-case letters, digits and underscores")
    return name
