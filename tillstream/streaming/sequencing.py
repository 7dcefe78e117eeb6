"""Sort a topic by offset, one bounded offset range at a time.

A file stream reads files in modification-time order, but a topic's files may contain any offsets:
its partitions interleave, and a restore reorders their timestamps. Each range is therefore parsed
into its own directory, and only its offsets and event ids are sorted, into files whose modification
times follow offset order. Each file is one task's input in a micro-batch, so a longer topic
produces more batches rather than larger tasks.
"""

import json
import math
from collections.abc import Callable, Iterable
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillstream.schema import MESSAGE_SCHEMA, to_ddl
from tillstream.session import get_shuffle_partitions
from tillstream.sources.file_streams import (
    UNBOUNDED_BATCH_OPTIONS,
    BINARY_FILE_SCHEMA,
    MAX_BYTES,
    MAX_FILES,
    batch_limit_options,
    file_stream,
)
from tillstream.sources.loads import Batch, LoadId
from tillstream.sources.paths import StorePath
from tillstream.sources.topics import FileTopic, Topic, repartition_for_parsing
from tillstream.sources.warehouse import Warehouse
from tillstream.streaming.jobs import StreamJob

_ID_SCHEMA = {
    "delivery": "bigint",
    "offset": "bigint",
    "event_id": "string",
    "range": "string",
}
# Each task sorts the ids that it reads, using about 300 bytes per id.
_MOST_IDS_PER_FILE = 500_000
# Below these sizes, in ids or topic bytes, a separate file and task aren't worth the overhead.
_FEWEST_IDS_PER_FILE = 10_000
_MIN_BYTES_PER_FILE = 1024 * 1024


class SequencedTopic:
    """A topic's entries, parsed by ``job``, and a stream of their ids in offset order.

    ``prepare`` converts messages to entries with an ``offset`` and an ``event_id``.
    """

    def __init__(
        self,
        topic: Topic,
        prepare: Callable[[DataFrame], DataFrame],
        warehouse: Warehouse,
        name: str,
    ):
        self._topic = topic
        self._prepare = prepare
        self._spark = warehouse.spark
        self._schema = prepare(topic.stream()).schema
        self._ids = warehouse.log(name, _ID_SCHEMA)
        self._checkpoint = warehouse.checkpoint(name)
        self._files_per_batch = _id_files_per_batch(self._spark, topic)

    @property
    def job(self) -> StreamJob:
        """The job that ingests new messages. Each range is committed separately."""
        if not isinstance(self._topic, FileTopic):
            return StreamJob(self._topic.stream(), self._add_batch, self._checkpoint)
        # List all new files at once, but read their messages one range at a time.
        listing = file_stream(
            self._topic.location,
            BINARY_FILE_SCHEMA,
            UNBOUNDED_BATCH_OPTIONS,
            "binaryFile",
        )
        return StreamJob(
            listing.select("path", "length"), self._add_files, self._checkpoint
        )

    def ids(self) -> DataFrame:
        """Return a stream of ``delivery``, ``offset``, ``event_id``, ``range`` and ``file``.

        A delivery is the set of messages found in one poll of the topic; offsets increase within
        it. A micro-batch contains about one range, or part of a range that has too many ids.
        """
        stream = self._ids.stream(**{MAX_FILES: str(self._files_per_batch)})
        return stream.withColumn("file", col("_metadata.file_name"))

    def entries(self, range_name: str, spark: SparkSession | None = None) -> DataFrame:
        """Read the entries of a range, using the ``spark`` session if provided."""
        reader = (spark or self._spark).read.schema(self._schema)
        return reader.parquet((self._ids.location / range_name).uri)

    def release(self, relative_paths: Iterable[str]) -> None:
        """Release ranges and id files that are no longer needed for replay."""
        for path in (
            self._ids.location / relative_path for relative_path in relative_paths
        ):
            path.retire(self._ids.folder.retired / path.name)

    def _add_batch(self, messages: DataFrame, batch: Batch) -> bool:
        return self._add_range(messages, batch.number, batch)

    def _add_files(self, listing: DataFrame, batch: Batch) -> bool:
        file_sizes = dict(listing.collect())
        totals = {MAX_FILES: len(file_sizes), MAX_BYTES: sum(file_sizes.values())}
        [(limit_option, limit)] = batch_limit_options(
            self._spark, self._topic.options
        ).items()
        messages = self._spark.read.schema(to_ddl(MESSAGE_SCHEMA)).parquet(*file_sizes)
        boundaries_file = self._checkpoint / "cuts" / str(batch.number)
        range_filters = _offset_ranges(
            messages, math.ceil(totals[limit_option] / int(limit)), boundaries_file
        )
        for index, range_filter in enumerate(range_filters):
            range_bytes = totals[MAX_BYTES] // len(range_filters)
            range_messages = repartition_for_parsing(
                messages.filter(range_filter), range_bytes, "msg_offset"
            )
            self._add_range(
                range_messages, batch.number, f"{batch}-{index}" if index else batch
            )
        return True

    def _add_range(self, messages: DataFrame, delivery: int, load_id: LoadId) -> bool:
        def write_range(ids_dir: str) -> None:
            range_dir = (self._ids.location / "_ranges").new_folder()
            self._prepare(messages).write.parquet(range_dir.uri)
            range_name = f"_ranges/{range_dir.name}"
            metadata_columns = {
                "delivery": lit(delivery).cast("bigint"),
                "range": lit(range_name),
            }
            ids = (
                self.entries(range_name)
                .withColumns(metadata_columns)
                .select(*_ID_SCHEMA)
            )
            num_files = _id_file_count(ids.count(), self._files_per_batch)
            ids.repartitionByRange(num_files, "offset").write.parquet(ids_dir)

        return self._ids.folder.add(write_range, load_id, in_order=True)


def _id_files_per_batch(spark: SparkSession, topic: Topic) -> int:
    """Return id files per batch: one per concurrent task, capped by the topic's batch limit."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    if not isinstance(topic, FileTopic):
        return parallelism
    [(limit_option, limit)] = batch_limit_options(spark, topic.options).items()
    units_per_file = {MAX_FILES: 1, MAX_BYTES: _MIN_BYTES_PER_FILE}[limit_option]
    return min(parallelism, math.ceil(int(limit) / units_per_file))


def _id_file_count(ids: int, files_per_batch: int) -> int:
    """Return a file count that fills whole micro-batches, unless the files would be too small."""
    num_batches = math.ceil(ids / (files_per_batch * _MOST_IDS_PER_FILE))
    return max(1, min(num_batches * files_per_batch, ids // _FEWEST_IDS_PER_FILE))


def _offset_ranges(
    messages: DataFrame, count: int, boundaries_file: StorePath
) -> list[Column]:
    """Return filters for ascending offset ranges with roughly equal message counts.

    The boundaries are persisted so that a replay uses the same ranges.
    """
    if count <= 1 and not boundaries_file.exists():
        return [lit(True)]
    if not boundaries_file.exists():
        probabilities = [i / count for i in range(1, count)]
        quantiles = messages.approxQuantile("msg_offset", probabilities, 0.1 / count)
        boundaries_file.write_text(
            json.dumps(sorted({min(int(q), 2**63 - 2) for q in quantiles}))
        )
    boundaries = [-(2**63) - 1, *json.loads(boundaries_file.read_text()), 2**63 - 1]
    return [
        col("msg_offset").between(lower + 1, upper)
        for lower, upper in pairwise(boundaries)
    ]
