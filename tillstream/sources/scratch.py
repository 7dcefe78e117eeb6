"""Working space that outlives any executor: the shared folder named in ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillstream.session import is_local
from tillstream.sources.paths import OwnedFolder, StorePath

_pending_cleanup: ContextVar[list[OwnedFolder]] = ContextVar("scratch folders to free")


def scratch_folder(spark: SparkSession, purpose: str) -> OwnedFolder:
    """Return a unique directory path in shared scratch storage."""
    folder = StorePath(spark, _shared_root(spark)).new_folder(f"{purpose}-")
    _pending_cleanup.get([]).append(folder)
    return folder


@contextmanager
def freeing_scratch() -> Iterator[None]:
    """On exit, delete the scratch directories created within this context.

    DataFrames read them lazily, so results must be written or shown before the context exits.
    """
    created_folders: list[OwnedFolder] = []
    token = _pending_cleanup.set(created_folders)
    try:
        yield
    finally:
        _pending_cleanup.reset(token)
        for folder in created_folders:
            folder.discard()


def materialize(rows: DataFrame, folder: StorePath | None = None) -> DataFrame:
    """Write a DataFrame to scratch storage (or to ``folder``) and read it back.

    This truncates the lineage, lets downstream steps reuse the result, and gives the optimizer
    accurate size statistics, so a join broadcasts the data only if it is small.
    """
    spark = rows.sparkSession
    folder = folder or scratch_folder(spark, "rows")
    rows.write.parquet(folder.uri)
    return spark.read.schema(rows.schema).parquet(folder.uri)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within this context and unpersist it on exit.

    Lineage is preserved, so partitions cached on a lost executor are recomputed.
    """
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


class IterationStore:
    """Checkpoints an iterative job to scratch storage, retaining only the latest iteration."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._latest: OwnedFolder | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize the next iteration, invalidating the previously returned DataFrame."""
        previous_folder, self._latest = self._latest, scratch_folder(
            self._spark, "pass"
        )
        materialized_df = materialize(rows, self._latest)
        if previous_folder:
            previous_folder.discard()
        return materialized_df


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillstream-"))
    return sc.getCheckpointDir()
