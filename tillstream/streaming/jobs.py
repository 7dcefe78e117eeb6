"""Define and run streaming queries with exactly-once output across restarts."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillstream.session import overriding, filter_unset_settings
from tillstream.sources.loads import Batch
from tillstream.sources.paths import StorePath

_log = logging.getLogger(__name__)

# Arbitrarily late events are accepted, so no watermark ever evicts state. RocksDB keeps state on
# disk, and with changelog checkpointing a micro-batch uploads only the keys that it updated.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting the keys for the progress report would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Spark disables AQE for stateful queries, but work downstream of the stateful operator can use it.
_AQE_SETTINGS = {"spark.sql.adaptive.enabled": "true"}
# AQE coalesces partitions by compressed size, which is a poor estimate of memory for narrow rows.
_PARALLELISM_FIRST_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "true"
}
_POLL_SECONDS = 0.2


@dataclass(frozen=True)
class StreamJob:
    """A streaming query that is ready to start.

    ``write`` is called for each micro-batch. After a restart it receives the last one again, as
    the same ``Batch``, and returns False if it does not need to read it. ``upstream`` is the
    optional job that produces this job's input. ``finish`` is called once the input is exhausted
    and every batch is committed.
    ``on_all_cores`` prevents a large batch's shuffles from being coalesced into a few partitions.
    It applies to queries that ``write`` runs in the batch's own session, a clone of the caller's.
    """

    rows: DataFrame
    write: Callable[[DataFrame, Batch], bool]
    checkpoint: StorePath
    upstream: StreamJob | None = None
    finish: Callable[[], None] = lambda: None
    on_all_cores: bool = False

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start or resume with trigger interval ``every``, or with ``availableNow`` if unset."""
        spark = self.rows.sparkSession
        writer_id = self._writer_id()
        settings = _AQE_SETTINGS | (
            _PARALLELISM_FIRST_SETTINGS if self.on_all_cores else {}
        )

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with overriding(batch_df.sparkSession, settings):
                was_read = self.write(batch_df, Batch(writer_id, batch_id))
            if not was_read:
                # Spark commits a batch's state only when its rows are read, and fails otherwise.
                batch_df.write.format("noop").mode("append").save()
            _log.info("%s wrote batch %d", self.checkpoint.name, batch_id)

        trigger = {"processingTime": every} if every else {"availableNow": True}
        with overriding(spark, filter_unset_settings(spark, _ROCKSDB_STATE_SETTINGS)):
            return (
                self.rows.writeStream.queryName(f"{self.checkpoint.name}-{writer_id}")
                .outputMode("update")
                .option("checkpointLocation", self.checkpoint.uri)
                .trigger(**trigger)
                .foreachBatch(write_batch)
                .start()
            )

    def _writer_id(self) -> str:
        """Get or create the writer id. Like batch ids, it is scoped to the checkpoint."""
        id_file = self.checkpoint / "writer-id"
        if not id_file.exists():
            id_file.write_text(uuid4().hex)
        return id_file.read_text()


class LiveView(NamedTuple):
    """A result kept up to date by ``job``. ``read`` returns its current snapshot."""

    job: StreamJob
    read: Callable[[], DataFrame]

    def caught_up(self) -> DataFrame:
        """Process all available input and return the result."""
        run_available_now(self.job)
        return self.read()


def run_available_now(*jobs: StreamJob) -> None:
    """Process all available input, running upstream jobs first, then stop."""
    if upstream := _collect_upstream_jobs(jobs):
        run_available_now(*upstream)
    with running(jobs):
        pass
    for job in jobs:
        job.finish()


def run_continuously(*jobs: StreamJob, every: str) -> None:
    """Run jobs and their upstream jobs until one of them fails or is stopped."""
    all_jobs = list(jobs)
    upstream = _collect_upstream_jobs(jobs)
    while upstream:
        all_jobs = [*upstream, *all_jobs]
        upstream = _collect_upstream_jobs(upstream)
    with running(all_jobs, every):
        pass


@contextmanager
def running(
    jobs: Sequence[StreamJob], every: str | None = None
) -> Iterator[list[StreamingQuery]]:
    """Run jobs concurrently with the ``with`` block and await their termination on exit.

    If the block or any job fails, all jobs are stopped and the error is raised, so that no output
    advances without the others. Stopping one continuous job also stops the rest.
    """
    queries: list[StreamingQuery] = []
    try:
        queries.extend(job.start(every) for job in jobs)
        yield queries
        should_stop = any if every else all
        while not should_stop(
            [query.awaitTermination(_POLL_SECONDS) for query in queries]
        ):
            pass
    finally:
        for query in queries:
            query.stop()


def _collect_upstream_jobs(jobs: Sequence[StreamJob]) -> list[StreamJob]:
    by_checkpoint = {
        job.upstream.checkpoint.uri: job.upstream for job in jobs if job.upstream
    }
    return list(by_checkpoint.values())
