"""Streaming event deduplication with no limit on how late a duplicate can arrive.

``dropDuplicates`` would keep an arbitrary duplicate within a batch and send all rows of a hot id
to one task. Instead, an aggregation tracks the first position of each id. It is partially
aggregated before the shuffle, and neither the stream nor its state carries a payload. The events
are then reread and anti-joined with the duplicates. After a replay, duplicates can make up nearly
all of a batch, so they are also distributed across all cores.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, isnotnull, isnull, struct, when

from tillstream.functions.values import is_non_empty
from tillstream.operators.parsing import OFFSET
from tillstream.schema import quoted
from tillstream.session import get_shuffle_partitions
from tillstream.sources.loads import Appendable, Batch
from tillstream.sources.scratch import freeing_scratch, materialize
from tillstream.sources.topics import Topic
from tillstream.sources.warehouse import Warehouse
from tillstream.streaming.jobs import StreamJob
from tillstream.streaming.sequencing import SequencedTopic


def append_deduplicated_events(
    topic: Topic,
    parse: Callable[[DataFrame], DataFrame],
    target: Appendable,
    warehouse: Warehouse,
    name: str,
    event_filter: Column | None = None,
) -> StreamJob:
    """Append the first valid event per id, and all valid events with an empty id, to ``target``.

    ``parse`` converts messages to valid events with their ``OFFSET``, and runs once per message.
    Events excluded by ``event_filter`` still mark their ids as seen. Among the messages available
    when the job polls the topic, the lowest offset is kept, regardless of batch boundaries. A lower
    offset that arrives later is treated as a duplicate.
    """

    def prepare_entries(messages: DataFrame) -> DataFrame:
        events = parse(messages)
        event = struct(
            *[quoted(column) for column in events.columns if column != OFFSET]
        )
        payload = event if event_filter is None else when(event_filter, event)
        return events.select(
            col(OFFSET).alias("offset"), "event_id", payload.alias("event")
        )

    sequenced = SequencedTopic(topic, prepare_entries, warehouse, f"{name}_in_order")
    occurrences = sequenced.ids().withColumn("position", struct("delivery", "offset"))
    # Every id in a batch emits an update. A first position from an earlier batch matches no message.
    by_event_id = occurrences.filter(is_non_empty("event_id")).groupBy("event_id")
    first_positions = by_event_id.agg(F.min("position").alias("position"))
    active_paths: set[str] = set()

    def release_all_except(paths: set[str]) -> None:
        """Release the ranges and id files that only committed batches have read."""
        sequenced.release(active_paths - paths)
        active_paths.clear()
        active_paths.update(paths)

    @freeing_scratch()
    def write_batch(positions: DataFrame, batch: Batch) -> bool:
        classified = materialize(_offset_spans_and_duplicates(positions))
        spans = classified.groupBy("range").agg(
            F.min("first"), F.max("last"), collect_set("file")
        )
        range_dfs, paths = [], set()
        for range_name, min_offset, max_offset, files in spans.collect():
            duplicates = classified.filter(col("range") == range_name).select("resend")
            range_entries = sequenced.entries(range_name, positions.sparkSession)
            batch_entries = range_entries.filter(
                col("offset").between(min_offset, max_offset)
            )
            range_dfs.append(
                batch_entries.join(duplicates.toDF("offset"), "offset", "left_anti")
            )
            paths |= {range_name, *files}
        if range_dfs:
            events = reduce(lambda acc, df: acc.union(df), range_dfs)
            target.append(events.filter(isnotnull("event")).select("event.*"), batch)
        release_all_except(paths)
        return True

    positions = occurrences.unionByName(first_positions, allowMissingColumns=True)
    checkpoint = warehouse.checkpoint(name)
    return StreamJob(
        positions,
        write_batch,
        checkpoint,
        sequenced.job,
        finish=lambda: release_all_except(set()),
        on_all_cores=True,
    )


def _offset_spans_and_duplicates(positions: DataFrame) -> DataFrame:
    """Per ``file`` and ``range``, return a row per duplicate and one spanning all other offsets."""
    should_keep = (isnull("file") | (col("event_id") == "")).alias("passes")
    # These rows compress so well that AQE would coalesce millions of them into one partition.
    num_partitions = get_shuffle_partitions(positions.sparkSession)
    repartitioned = positions.select(
        "position", "file", "range", should_keep
    ).repartition(num_partitions, "position")
    agg_exprs = [F.max(name).alias(name) for name in ("file", "range", "passes")]
    per_position = repartitioned.groupBy("position").agg(*agg_exprs)
    offset = col("position.offset")
    return (
        per_position.filter(isnotnull("file"))
        .groupBy("file", "range", when(~col("passes"), offset).alias("resend"))
        .agg(F.min(offset).alias("first"), F.max(offset).alias("last"))
    )
