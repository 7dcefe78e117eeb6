"""Exactly-once writes to a plain Parquet directory, with support for concurrent appends.

Spark's streaming file sink hides files that other writers add to its directory, and concurrent
batch appends share a temporary directory. Each writer therefore uses its own staging directory,
then moves the completed files into place under unique names. The target directory contains only
live files, so readers need no extra metadata.
"""

import json
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import batched
from typing import NamedTuple, Protocol
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillstream.operators.parsing import conform_to_table
from tillstream.schema import to_ddl
from tillstream.sources.file_streams import file_stream
from tillstream.sources.paths import OwnedFolder, StorePath

LOG_FILE = "_file"
_COMMITTED = "_committed"
_FILE_MOVE_THREADS = 16
_file_move_executor = ThreadPoolExecutor(_FILE_MOVE_THREADS)


class Batch(NamedTuple):
    """A batch identifier made up of a writer ID and a per-writer sequence number."""

    writer: str
    number: int

    def __str__(self) -> str:
        return f"{self.writer}-{self.number}"


LoadId = Batch | str | None
"""Idempotency key that is stable across retries, or None if the load is never retried."""


class Appendable(Protocol):
    """A sink that micro-batches can be appended to."""

    def append(self, df: DataFrame, load_id: LoadId = None) -> bool:
        """Append rows. For a duplicate ``load_id``, return False without evaluating ``df``."""


class ConcurrentRewriteError(RuntimeError):
    """A concurrent rewrite claimed the same files. Nothing was changed; retry the rewrite."""


class ParquetFolder:
    """A Parquet directory with ``depth`` partition levels under ``location``.

    Each ``write`` callback must write this layout under the path it receives. The ``work``
    directory holds staged files until they are complete, along with the commit markers of loads.
    """

    def __init__(self, location: StorePath, depth: int, work: StorePath | None = None):
        self.location = location
        self.work = work or location / "_work"
        self.retired = self.work / "retired"
        self._pattern = "*=*/" * depth + "[^._]*.parquet"
        self._staging, self._swap_plan = self.work / "staging", self.work / "swap.json"

    def files(self) -> list[str]:
        """List the relative paths of all data files."""
        return self.location.find(self._pattern)

    def add(
        self,
        write: Callable[[str], None],
        load_id: LoadId = None,
        in_order: bool = False,
    ) -> bool:
        """Add files, or return False if ``load_id`` was already committed.

        A commit marker records the staging directory before any file is moved. A retry finds the
        marker, skips the write and moves the remaining files. Streams retain only the marker of
        their latest batch. With ``in_order``, files are timestamped and moved in filename order.
        """
        if load_id and (staging_id := self._receipt(load_id).read_text()):
            self._move_in(staging_id, self._staged_files(staging_id), in_order)
            return False
        staging_dir = self._stage(write)
        if load_id:
            self._receipt(load_id).write_text(staging_dir.name)
        else:
            (staging_dir / _COMMITTED).write_text()
        self._move_in(staging_dir.name, self._staged_files(staging_dir.name), in_order)
        staging_dir.discard()
        if isinstance(load_id, Batch):
            self._receipt(load_id._replace(number=load_id.number - 1)).discard_if_own()
        return True

    def finish_adding(self) -> None:
        """Recover loads without a load ID that were interrupted while moving files."""
        for marker in self._staging.find(f"*/{_COMMITTED}"):
            staging_id = marker.partition("/")[0]
            self._move_in(staging_id, self._staged_files(staging_id))

    def replace(self, old_files: Sequence[str], write: Callable[[str], None]) -> None:
        """Replace ``old_files`` with new files, a few partitions at a time.

        Old files are moved out before new ones are moved in, so a partition never exposes both. If
        interrupted in between, the partition is missing rows until ``finish_replacing`` runs.
        """

        def write_with_conflict_check(path: str) -> None:
            try:
                write(path)
            finally:
                files_exist = _for_each(
                    lambda file: (self.location / file).exists(), old_files
                )
                if self._swap_plan.exists() or not all(files_exist):
                    raise ConcurrentRewriteError(
                        f"{self.location.uri} was rewritten meanwhile"
                    )

        staging_dir = self._stage(write_with_conflict_check)
        self._swap_plan.write_text(json.dumps([staging_dir.name, list(old_files)]))
        self.finish_replacing()
        staging_dir.discard()

    def finish_replacing(self) -> list[str]:
        """Complete any pending replacement and return the replaced files."""
        if not (plan := self._swap_plan.read_text()):
            return []
        staging_id, old_files = json.loads(plan)
        self._swap(staging_id, old_files)
        self._swap_plan.retire(self.retired / f"{staging_id}.json")
        return old_files

    def _receipt(self, load_id: LoadId) -> StorePath:
        return self.work / "loads" / quote(str(load_id), safe="")

    def _stage(self, write: Callable[[str], None]) -> OwnedFolder:
        staging_dir = self._staging.new_folder()
        try:
            write(staging_dir.uri)
        except Exception:
            staging_dir.discard()
            raise
        return staging_dir

    def _staged_files(self, staging_id: str) -> list[str]:
        return (self._staging / staging_id).find(self._pattern)

    def _swap(self, staging_id: str, old_files: Sequence[str]) -> None:
        old = _group_by_folder(old_files)
        new = _group_by_folder(self._staged_files(staging_id))
        for folders in batched(old | new, _FILE_MOVE_THREADS):
            files_to_retire = [
                file for folder in folders for file in old.get(folder, [])
            ]
            _for_each(
                lambda file: (self.location / file).retire(self.retired / file),
                files_to_retire,
            )
            self._move_in(
                staging_id, [file for folder in folders for file in new.get(folder, [])]
            )

    def _move_in(
        self, staging_id: str, files: Sequence[str], in_order: bool = False
    ) -> None:
        def move_file(file: str) -> None:
            source = self._staging / staging_id / file
            if in_order:
                source.touch()
            source.move_to((self.location / file).beside(f"{staging_id}-{source.name}"))

        _for_each(
            lambda folder: (self.location / folder).make_folder(),
            _group_by_folder(files),
        )
        _for_each(move_file, files, in_order)


def _group_by_folder(files: Iterable[str]) -> dict[str, list[str]]:
    files_by_folder: dict[str, list[str]] = {}
    for file in files:
        files_by_folder.setdefault(file.rpartition("/")[0], []).append(file)
    return files_by_folder


def _for_each(action: Callable, items: Iterable, in_order: bool = False) -> list:
    return list(
        map(action, items) if in_order else _file_move_executor.map(action, items)
    )


class AppendLog:
    """An unpartitioned Parquet directory that jobs append to, such as a quarantine or archive."""

    def __init__(self, location: StorePath, schema: dict[str, str]):
        self.location = location
        self.schema = schema
        self.folder = ParquetFolder(location, 0)
        location.make_folder()

    def append(self, df: DataFrame, load_id: LoadId = None) -> bool:
        """Append rows, rebalancing them to control file size. Idempotent per ``load_id``."""
        return self.folder.add(self._sized(df).write.parquet, load_id)

    def rewrite(
        self,
        filter_affected: Callable[[DataFrame], DataFrame],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Apply ``transform`` only to the files containing rows matched by ``filter_affected``.

        ``filter_affected`` receives the rows with a ``LOG_FILE`` column, which is the only column
        it must return. Streaming readers of the log treat rewritten files as new input.
        """
        self.folder.finish_replacing()
        with_file_df = self.read().withColumn(LOG_FILE, col("_metadata.file_name"))
        if files := [
            name
            for (name,) in filter_affected(with_file_df)
            .select(LOG_FILE)
            .distinct()
            .collect()
        ]:
            self.folder.replace(
                files, self._sized(transform(self.read(files))).write.parquet
            )

    def read(self, files: Sequence[str] = ("",)) -> DataFrame:
        """Read the entire log, or only the given files."""
        reader = self.location.spark.read.schema(to_ddl(self.schema))
        return reader.parquet(*[(self.location / file).uri for file in files])

    def stream(self, **options: str) -> DataFrame:
        """Read the entire log as a stream for a downstream job."""
        return file_stream(self.location, self.schema, options)

    def _sized(self, df: DataFrame) -> DataFrame:
        return conform_to_table(df, self.schema).hint("rebalance")


class ConsoleLog:
    """A sink that writes to ``log`` and prints each batch's count and first rows, untruncated."""

    def __init__(self, log: Appendable):
        self._log = log

    def append(self, df: DataFrame, load_id: LoadId = None) -> bool:
        """Append and print the rows, skipping replayed batches."""
        if is_new := self._log.append(df, load_id):
            print(f"{df.count()} invalid records, all of them logged")
            df.show(truncate=False)
        return is_new
