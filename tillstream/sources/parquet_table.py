"""Event table backed by an external Parquet table, which requires no connector.

The table directory contains only the current rows, so any tool can read it directly::

    event_type_label=<type>/event_date=<day>/<file>.parquet

Event types are arbitrary client input, but directory names must be non-empty and short, and are
case-insensitive on some file systems. The type is therefore stored in the data files, and the table
is partitioned by a label: the type itself if it is a safe directory name, otherwise its hash.
"""

import json
from collections.abc import Callable, Collection, Iterable, Mapping
from itertools import batched
from typing import Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, sha2, when

from tillstream.operators.parsing import conform_to_table
from tillstream.schema import TABLE_SCHEMA, to_ddl, quoted, sql_string_literal
from tillstream.sources.event_table import EventTable, FilePlan, Partition
from tillstream.sources.file_streams import BINARY_FILE_SCHEMA
from tillstream.sources.literals import create_literal_df
from tillstream.sources.loads import LoadId, ParquetFolder
from tillstream.sources.paths import StorePath

LABEL = "event_type_label"
_PARTITION_SCHEMA = {LABEL: "string", "event_date": "string"}
_PARTITION_GLOB = "*=*/*=*"
_SAFE_FOLDER_NAME = r"^[a-z][a-z0-9_-]{0,63}\z"
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_FOLDER_PROPERTY = "tillstream.folder"
_PARTITIONS_PER_STATEMENT = 1000


class ParquetEventTable(EventTable):
    """A catalog table partitioned by event type and date.

    Appends can run concurrently with each other and with a rewrite, which preserves their rows.
    If two rewrites target the same files, the later one is rejected. SQL inserts are supported;
    rows inserted without a label are moved to the correct partition when the table is next opened.
    """

    def __init__(self, name: str, location: StorePath):
        super().__init__(name, location)
        # Keep staged and retired files outside the table directory so readers never pick them up.
        self.folder = ParquetFolder(
            location, len(_PARTITION_SCHEMA), location.beside(f"_{location.name}")
        )
        self._column_records = self.folder.work / "columns"

    def open(self) -> Self:
        """Create the table if it does not exist, and sync changes made by other sessions."""
        if not self.spark.catalog.tableExists(self.name):
            self.location.make_folder()
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name} ({to_ddl(TABLE_SCHEMA | _PARTITION_SCHEMA)})"
                f" USING parquet PARTITIONED BY ({', '.join(_PARTITION_SCHEMA)})"
                f" LOCATION {sql_string_literal(self.location.uri)}"
                f" TBLPROPERTIES ('{_FOLDER_PROPERTY}' = {sql_string_literal(self.location.uri)})"
            )
        elif self._catalogued_folder() != self.location.uri:
            raise ValueError(
                f"{self.name} is already the name of a table in another folder"
            )
        for schema_file in self._column_records.find("*.json"):
            self._declare(json.loads((self._column_records / schema_file).read_text()))
        self.folder.finish_adding()
        folders = self._catalogue(self.folder.finish_replacing())
        if unlabeled_folders := [
            folder for folder in folders if not _parse_partition(folder).type_label
        ]:
            self._replace(unlabeled_folders, lambda df: df, None)
        return self

    def type_label(self, event_type: Column) -> Column:
        hashed_label = concat(lit("~"), sha2(coalesce(event_type, lit("")), 256))
        return when(event_type.rlike(_SAFE_FOLDER_NAME), event_type).otherwise(
            hashed_label
        )

    def schema(self) -> dict[str, str]:
        catalog_dtypes = self.spark.table(self.name).dtypes
        return TABLE_SCHEMA | {
            name: dtype for name, dtype in catalog_dtypes if name != LABEL
        }

    def taken_names(self) -> list[str]:
        return [*self.schema(), LABEL]

    def read(self) -> DataFrame:
        return self._as_events(self.spark.table(self.name))

    def append(
        self, df: DataFrame, load_id: LoadId = None, file_plan: FilePlan | None = None
    ) -> bool:
        folders = []

        def write_staged(staging_uri: str) -> None:
            self._writer(df, file_plan)(staging_uri)
            folders.extend(StorePath(self.spark, staging_uri).find(_PARTITION_GLOB))

        if not self.folder.add(write_staged, load_id):
            self._catalogue()
            return False
        self._alter("ADD IF NOT EXISTS", " ", folders)
        self.spark.catalog.refreshTable(self.name)
        return True

    def rewrite(
        self,
        partitions: Collection[Partition],
        transform: Callable[[DataFrame], DataFrame],
        file_plan: FilePlan | None = None,
    ) -> None:
        targets = set(partitions)
        folders = self.open()._catalogued()
        self._replace(
            [folder for folder in folders if _parse_partition(folder) in targets],
            transform,
            file_plan,
        )

    def partitions(self) -> list[Partition]:
        return sorted(map(_parse_partition, self._catalogued()))

    def data_files(self) -> DataFrame:
        return self._load(self._catalogued(), "binaryFile", BINARY_FILE_SCHEMA).select(
            col(LABEL).alias("type_label"),
            coalesce("event_date", lit("")).alias("event_date"),
            "path",
            col("length").alias("bytes"),
        )

    def _widen(self, columns: Mapping[str, str]) -> None:
        # Persist the schema change so a session-scoped catalog can restore the added columns.
        version = len(self._column_records.find("*.json"))
        (self._column_records / f"{version:06d}.json").write_text(json.dumps(columns))
        self._declare(columns)

    def _declare(self, columns: Mapping[str, str]) -> None:
        current_schema = self.schema()
        if missing_columns := {
            name: dtype for name, dtype in columns.items() if name not in current_schema
        }:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({to_ddl(missing_columns)})"
            )

    def _read_where(
        self, partition_filter: Callable[[Column, Column], Column]
    ) -> DataFrame:
        label, date = col(LABEL), col("event_date")
        predicate = partition_filter(label, date) | (
            date.isNull() & partition_filter(label, lit(""))
        )
        return self._as_events(self.spark.table(self.name).filter(predicate))

    def _as_events(self, df: DataFrame) -> DataFrame:
        """Select columns in schema order, restoring empty dates, which partition paths store as null."""
        overrides = {"event_date": "coalesce(event_date, '') AS event_date"}
        return df.selectExpr(
            *[overrides.get(name, quoted(name)) for name in self.schema()]
        )

    def _load(
        self, paths: Collection[str], file_format: str, schema: dict[str, str]
    ) -> DataFrame:
        if not paths:
            return create_literal_df(self.spark, [], to_ddl(schema | _PARTITION_SCHEMA))
        uris = [(self.location / path).uri for path in paths]
        base_path = self.location.uri
        return self.spark.read.load(
            uris, file_format, to_ddl(schema | _PARTITION_SCHEMA), basePath=base_path
        )

    def _writer(
        self, df: DataFrame, file_plan: FilePlan | None
    ) -> Callable[[str], None]:
        clustered_df = self._cluster(conform_to_table(df, self.schema()), file_plan)
        labeled_df = clustered_df.withColumn(LABEL, self.type_label(col("event_type")))
        return labeled_df.write.partitionBy(*_PARTITION_SCHEMA).parquet

    def _replace(
        self,
        folders: list[str],
        transform: Callable[[DataFrame], DataFrame],
        file_plan: FilePlan | None,
    ) -> None:
        """Rewrite the files currently in ``folders``, leaving concurrent appends untouched."""
        old_files = [file for folder in folders for file in self._files_in(folder)]
        df = self._as_events(self._load(old_files, "parquet", self.schema()))
        self.folder.replace(old_files, self._writer(transform(df), file_plan))
        self._catalogue(old_files)

    def _catalogue(self, removed_files: Iterable[str] = ()) -> set[str]:
        """Sync the catalog with the non-empty partition directories and return their paths."""
        affected_folders = {file.rpartition("/")[0] for file in removed_files}
        self._alter(
            "DROP IF EXISTS",
            ", ",
            [folder for folder in affected_folders if not self._files_in(folder)],
        )
        registered = self._catalogued()
        unregistered = [
            folder
            for folder in self.location.find(_PARTITION_GLOB)
            if folder not in registered
        ]
        to_register = list(filter(self._files_in, unregistered))
        self._alter("ADD IF NOT EXISTS", " ", to_register)
        self.spark.catalog.refreshTable(self.name)
        return registered | set(to_register)

    def _alter(self, action: str, separator: str, folders: list[str]) -> None:
        for batch in batched(folders, _PARTITIONS_PER_STATEMENT):
            self.spark.sql(
                f"ALTER TABLE {self.name} {action} {separator.join(map(_partition_spec, batch))}"
            )

    def _files_in(self, folder: str) -> list[str]:
        return self.location.find(f"{folder}/[^._]*.parquet")

    def _catalogued(self) -> set[str]:
        return {
            name for (name,) in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        }

    def _catalogued_folder(self) -> str:
        property_df = self.spark.sql(
            f"SHOW TBLPROPERTIES {self.name} ('{_FOLDER_PROPERTY}')"
        )
        return property_df.collect()[0]["value"]


def _parse_partition_values(folder: str) -> list[str]:
    return [unquote(segment.partition("=")[2]) for segment in folder.split("/")]


def _parse_partition(folder: str) -> Partition:
    return Partition(
        *[
            "" if value == _HIVE_DEFAULT_PARTITION else value
            for value in _parse_partition_values(folder)
        ]
    )


def _partition_spec(folder: str) -> str:
    pairs = zip(_PARTITION_SCHEMA, _parse_partition_values(folder), strict=True)
    return f"PARTITION ({', '.join(f'{name} = {sql_string_literal(value)}' for name, value in pairs)})"
