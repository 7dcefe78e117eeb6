"""A keyed Parquet table maintained incrementally by upserting numbered batches."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructType

from tillstream.operators.ranking import first_per_group
from tillstream.sources.loads import Batch
from tillstream.sources.paths import StorePath

_COMPLETE = "_complete"
_FULL, _CHANGES = "full", "changes"


class _Part(NamedTuple):
    version: int
    writer: str
    folder: str


class ResultTable:
    """A merge-on-read table: upserts write deltas, and reads return the latest row for each key.

    A micro-batch's cost scales with its changes, not the table size. After ``fold_after`` upserts,
    the deltas are compacted into a full snapshot to bound read cost. A directory becomes visible
    only once committed, so an interrupted write leaves the previous version intact.
    Supports a single writer and any number of readers.
    """

    def __init__(
        self,
        location: StorePath,
        schema_ddl: str,
        key: Sequence[str],
        fold_after: int = 32,
    ):
        self.location = location
        self.key = list(key)
        self.fold_after = fold_after
        self._schema = StructType.fromDDL(
            f"{schema_ddl}, _version bigint, _withdrawn boolean"
        )

    def version(self) -> int | None:
        """Return the last committed batch number, or None if there is none."""
        parts = self._parts()
        return parts[-1].version if parts else None

    def read(self, spark: SparkSession | None = None) -> DataFrame:
        """Read the current rows, using the ``spark`` session if given.

        Filters and semi joins on key columns are pushed down to the file scan.
        """
        parts = self._parts()
        stored_df = self._stored(parts, spark)
        return (self._latest(stored_df) if len(parts) > 1 else stored_df).drop(
            "_version", "_withdrawn"
        )

    def upsert(
        self, df: DataFrame, batch: Batch, withdraw: Column | None = None
    ) -> bool:
        """Upsert ``df``, which must have one row per key, deleting keys where ``withdraw`` is true.

        Replaying an already committed batch is a no-op and returns False.
        """
        parts = self._parts()
        if parts and parts[-1].writer != batch.writer:
            raise ValueError(
                f"{self.location.uri} was written from another checkpoint;"
                " restore that checkpoint or use a new location"
            )
        if parts and parts[-1].version >= batch.number:
            return False

        is_deleted = lit(False) if withdraw is None else withdraw
        changes_df = df.withColumns(
            {"_version": lit(batch.number), "_withdrawn": is_deleted}
        )
        changes_df = changes_df.to(self._schema)
        if not parts:
            self._write(changes_df.filter(~col("_withdrawn")), batch, _FULL)
        elif len(parts) <= self.fold_after:
            self._write(changes_df, batch, _CHANGES)
        else:
            self._write(
                self._latest(changes_df.unionByName(self._stored(parts))), batch, _FULL
            )
            self._retire_before(parts[0].version)
        return True

    def add_up(self, increments_df: DataFrame, batch: Batch) -> bool:
        """Increment the stored counts by ``increments_df``, which may have multiple rows per key."""
        sum_exprs = [
            F.sum(name).alias(name)
            for name in increments_df.columns
            if name not in self.key
        ]
        totals_df = (
            increments_df.withColumn("_gained", lit(True))
            .unionByName(self.read(), allowMissingColumns=True)
            .groupBy(*self.key)
            .agg(*sum_exprs, F.max("_gained").alias("_gained"))
        )
        return self.upsert(totals_df.filter("_gained"), batch)

    def _write(self, df: DataFrame, batch: Batch, part_type: str) -> None:
        folder = self.location.new_folder(
            f"{batch.number:012d}-{part_type}-{batch.writer}-"
        )
        df.hint("rebalance").sortWithinPartitions(*self.key).write.parquet(folder.uri)
        (folder / _COMPLETE).write_text()

    def _retire_before(self, version: int) -> None:
        """Retire parts older than the previous snapshot, which is retained for in-flight readers."""
        for folder in self.location.find("[0-9]*-*-*-*"):
            if int(folder.partition("-")[0]) < version:
                (self.location / folder).retire(
                    self.location / "_work/retired" / folder
                )

    def _parts(self) -> list[_Part]:
        """List the latest committed snapshot and all deltas committed after it."""
        parts = []
        for marker in self.location.find(f"*/{_COMPLETE}"):
            folder = marker.partition("/")[0]
            version, part_type, writer, _ = folder.split("-")
            if part_type == _FULL:
                parts.clear()
            parts.append(_Part(int(version), writer, folder))
        return parts

    def _stored(
        self, parts: list[_Part], spark: SparkSession | None = None
    ) -> DataFrame:
        folders = [(self.location / part.folder).uri for part in parts]
        return (
            (spark or self.location.spark).read.schema(self._schema).parquet(*folders)
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        latest_df = first_per_group(df, self.key, [desc("_version")])
        return latest_df.filter(~col("_withdrawn"))
