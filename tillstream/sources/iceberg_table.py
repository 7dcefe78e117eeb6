"""Apache Iceberg event table. Requires the Iceberg Spark runtime on the classpath."""

from collections.abc import Callable, Collection, Mapping
from typing import Self

from pyspark.sql import DataFrame, DataFrameWriterV2
from pyspark.sql.functions import col

from tillstream.operators.parsing import conform_to_table
from tillstream.schema import PARTITION_COLUMNS, TABLE_SCHEMA, to_ddl
from tillstream.sources.event_table import (
    EventTable,
    FilePlan,
    Partition,
    partition_predicate,
)
from tillstream.sources.loads import LoadId

_LOAD_ID_PROPERTY = "tillstream-load-id"


def iceberg_settings(catalog: str, warehouse: str) -> dict[str, str]:
    """Return session settings for an Iceberg Hadoop catalog rooted at ``warehouse``."""
    return {
        f"spark.sql.catalog.{catalog}": "org.apache.iceberg.spark.SparkCatalog",
        f"spark.sql.catalog.{catalog}.type": "hadoop",
        f"spark.sql.catalog.{catalog}.warehouse": warehouse,
    }


class IcebergEventTable(EventTable):
    """An Iceberg-backed event table. Each append or rewrite commits one atomic snapshot."""

    def open(self) -> Self:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({to_ddl(TABLE_SCHEMA)})"
            f" USING iceberg PARTITIONED BY ({', '.join(PARTITION_COLUMNS)})"
        )
        return self

    def append(
        self, df: DataFrame, load_id: LoadId = None, file_plan: FilePlan | None = None
    ) -> bool:
        """Append rows and record ``load_id`` in the snapshot, unless a snapshot already has it."""
        writer = self._writer(df, file_plan)
        if load_id is not None:
            load_key = str(load_id)
            if (
                self._metadata("snapshots")
                .filter(col("summary")[_LOAD_ID_PROPERTY] == load_key)
                .head()
            ):
                return False
            writer = writer.option(f"snapshot-property.{_LOAD_ID_PROPERTY}", load_key)
        writer.append()
        return True

    def rewrite(
        self,
        partitions: Collection[Partition],
        transform: Callable[[DataFrame], DataFrame],
        file_plan: FilePlan | None = None,
    ) -> None:
        """Overwrite the partitions. The commit fails if rows were added to them after the read."""
        main_ref = self._metadata("refs").filter(col("name") == "main").head()
        writer = self._writer(transform(self.read_partitions(partitions)), file_plan)
        writer = writer.option("isolation-level", "serializable")
        if main_ref:
            writer = writer.option(
                "validate-from-snapshot-id", str(main_ref["snapshot_id"])
            )
        writer.overwrite(
            partition_predicate(partitions, col("event_type"), col("event_date"))
        )

    def data_files(self) -> DataFrame:
        return self._metadata("data_files").select(
            col("partition.event_type").alias("type_label"),
            col("partition.event_date").alias("event_date"),
            col("file_path").alias("path"),
            col("file_size_in_bytes").alias("bytes"),
        )

    def _widen(self, columns: Mapping[str, str]) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} ADD COLUMNS ({to_ddl(columns)})")

    def _metadata(self, metadata_table: str) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(f"{self.name}.{metadata_table}")

    def _writer(self, df: DataFrame, file_plan: FilePlan | None) -> DataFrameWriterV2:
        # Rows reach the writer already clustered, and the fanout writer does not require a sort.
        clustered_df = self._cluster(conform_to_table(df, self.schema()), file_plan)
        return clustered_df.writeTo(self.name).options(
            **{"distribution-mode": "none", "fanout-enabled": "true"}
        )
