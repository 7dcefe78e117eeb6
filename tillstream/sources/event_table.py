"""The event table interface, independent of storage format."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Mapping, Sequence
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, pmod, spark_partition_id, xxhash64

from tillstream.functions.values import any_of
from tillstream.schema import PARTITION_COLUMNS, TABLE_SCHEMA, working_column
from tillstream.session import get_shuffle_partitions
from tillstream.sources.literals import create_literal_df
from tillstream.sources.loads import LoadId
from tillstream.sources.paths import StorePath


class Partition(NamedTuple):
    """A partition key of type and date. ``type_label`` is the event type's partition value."""

    type_label: str
    event_date: str


FilePlan = Mapping[Partition, int]
"""Number of output files per partition. Unlisted partitions default to one."""


class EventTable(ABC):
    """A catalog table of events, partitioned by ``event_type`` and ``event_date``."""

    def __init__(self, name: str, location: StorePath):
        self.spark = location.spark
        self.name = name
        self.location = location

    @abstractmethod
    def open(self) -> Self:
        """Create the table if it does not exist. An existing table keeps its data and schema."""

    @abstractmethod
    def append(
        self, df: DataFrame, load_id: LoadId = None, file_plan: FilePlan | None = None
    ) -> bool:
        """Append rows, or return False if ``load_id`` was already committed.

        Concurrent writers are supported. Without ``file_plan``, Spark writes one file per small
        partition and splits large partitions by size.
        """

    @abstractmethod
    def rewrite(
        self,
        partitions: Collection[Partition],
        transform: Callable[[DataFrame], DataFrame],
        file_plan: FilePlan | None = None,
    ) -> None:
        """Overwrite ``partitions`` by applying ``transform`` to them. No other files are read.

        A partition never exposes old and new rows together. After an interruption, reopening the
        table leaves it with either all the old rows or all the new ones.
        """

    @abstractmethod
    def data_files(self) -> DataFrame:
        """List ``type_label``, ``event_date``, ``path`` and ``bytes`` for each data file.

        The files are not opened.
        """

    @abstractmethod
    def _widen(self, columns: Mapping[str, str]) -> None:
        """Add new nullable columns to the table schema."""

    def type_label(self, event_type: Column) -> Column:
        """Return the partition value for an event type."""
        return event_type

    def schema(self) -> dict[str, str]:
        """Return the table's columns and their SQL types, in order."""
        return dict(self.read().dtypes)

    def taken_names(self) -> list[str]:
        """Return the reserved names that new columns cannot use."""
        return list(self.schema())

    def read(self) -> DataFrame:
        """Read the full table by its catalog name."""
        return self.spark.table(self.name)

    def scan(
        self,
        event_types: Sequence[str] | None = None,
        first_day: str | None = None,
        last_day: str | None = None,
    ) -> DataFrame:
        """Read rows filtered by event type and an inclusive ``event_date`` range.

        Other partitions are pruned, so their files are neither listed nor opened.
        """

        def build_predicate(type_label: Column, event_date: Column) -> Column:
            predicate = lit(True)
            if event_types is not None:
                predicate &= type_label.isin(
                    [self.type_label(lit(name)) for name in event_types]
                )
            if first_day is not None:
                predicate &= event_date >= first_day
            if last_day is not None:
                predicate &= event_date <= last_day
            return predicate

        return self._read_where(build_predicate)

    def read_partitions(self, partitions: Collection[Partition]) -> DataFrame:
        """Read the given partitions."""
        return self._read_where(
            lambda label, date: partition_predicate(partitions, label, date)
        )

    def partitions(self) -> list[Partition]:
        """List the non-empty partitions."""
        return _collect_partitions(self.data_files())

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """List the target partitions of ``df``, based on ``event_type`` and ``event_date``."""
        label = self.type_label(col("event_type")).alias("type_label")
        return _collect_partitions(
            df.select(*PARTITION_COLUMNS).distinct().select(label, "event_date")
        )

    def add_columns(self, columns: Mapping[str, str]) -> dict[str, str]:
        """Add any missing columns as nullable and return them. No data is rewritten."""
        reserved = {name.lower() for name in self.taken_names()}
        new_columns = {
            name: sql_type
            for name, sql_type in columns.items()
            if name.lower() not in reserved
        }
        if new_columns:
            self._widen(new_columns)
        return new_columns

    def added_columns(self) -> dict[str, str]:
        """Return the columns added since the table was created."""
        return {
            name: sql_type
            for name, sql_type in self.schema().items()
            if name not in TABLE_SCHEMA
        }

    def _read_where(
        self, build_predicate: Callable[[Column, Column], Column]
    ) -> DataFrame:
        """Read the partitions whose type label and date match a predicate."""
        return self.read().filter(build_predicate(col("event_type"), col("event_date")))

    def _cluster(self, df: DataFrame, file_plan: FilePlan | None) -> DataFrame:
        """Repartition rows so that each output file is written by a single task."""
        if file_plan is None:
            return df.hint("rebalance", *PARTITION_COLUMNS)
        num_tasks = get_shuffle_partitions(self.spark)
        splits = [
            (*partition, count) for partition, count in file_plan.items() if count > 1
        ]
        if not splits:
            return df.repartition(num_tasks, *PARTITION_COLUMNS)

        label_col, num_files_col, salt_col = map(
            working_column, ("label", "files", "slot")
        )
        file_counts_df = create_literal_df(
            self.spark,
            splits,
            f"{label_col} string, event_date string, {num_files_col} int",
        )
        joined_df = df.withColumn(label_col, self.type_label(col("event_type"))).join(
            file_counts_df, [label_col, "event_date"], "left"
        )
        # Include the input partition ID in the hash so duplicate events are distributed too.
        row_hash = xxhash64("event_id", "timestamp", spark_partition_id())
        salted_df = joined_df.withColumn(
            salt_col, pmod(row_hash, coalesce(num_files_col, lit(1)))
        )
        num_tasks += sum(count for *_, count in splits)
        return salted_df.repartition(num_tasks, *PARTITION_COLUMNS, salt_col).to(
            df.schema
        )


def partition_predicate(
    partitions: Collection[Partition], type_label: Column, event_date: Column
) -> Column:
    """Build a predicate matching ``partitions`` that catalogs can use for partition pruning."""
    dates_by_label: dict[str, list[str]] = {}
    for label, date in partitions:
        dates_by_label.setdefault(label, []).append(date)
    return any_of(
        [
            (type_label == label) & event_date.isin(dates)
            for label, dates in dates_by_label.items()
        ]
    )


def _collect_partitions(df: DataFrame) -> list[Partition]:
    partitions_df = df.select(*Partition._fields).distinct()
    return sorted(Partition(*row) for row in partitions_df.collect())
