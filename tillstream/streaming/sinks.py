"""Streaming sinks that append to tables and logs or upsert into result tables."""

from collections.abc import Callable, Sequence
from contextlib import nullcontext
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from tillstream.operators.quality import (
    drop_missing_required,
    filter_invalid,
    quarantine_rows,
)
from tillstream.sources.loads import Appendable, Batch
from tillstream.sources.paths import StorePath
from tillstream.sources.scratch import cached
from tillstream.sources.warehouse import Warehouse
from tillstream.streaming.jobs import LiveView, StreamJob


class Route(NamedTuple):
    """One output of a stream: a row selector for each micro-batch and the target to append to."""

    select: Callable[[DataFrame], DataFrame]
    target: Appendable


def sink_table_append(table: Appendable) -> Route:
    """Append valid events. With no watermark, events of any age land in their day's partition."""
    return Route(drop_missing_required, table)


def sink_invalid_log(log: Appendable) -> Route:
    """Log parsed records that are missing an event id or event type."""
    return Route(filter_invalid, log)


def sink_quarantine(quarantine: Appendable) -> Route:
    """Quarantine every rejected message in raw form, along with its rejection reasons."""
    return Route(quarantine_rows, quarantine)


def stream_route(
    stream_df: DataFrame, routes: Sequence[Route], checkpoint: StorePath
) -> StreamJob:
    """Fan out one stream to multiple sinks, with exactly-once writes to each.

    All sinks share one query, so the input is read and parsed once, and no sink can fail or lag
    by more than one batch without the others stopping too.
    """

    def write_batch(batch_df: DataFrame, batch: Batch) -> bool:
        with (
            cached(batch_df) if len(routes) > 1 else nullcontext(batch_df)
        ) as shared_df:
            appended = [
                route.target.append(route.select(shared_df), batch) for route in routes
            ]
        return any(appended)

    return StreamJob(stream_df, write_batch, checkpoint)


def upsert_live_view(
    changes: DataFrame,
    warehouse: Warehouse,
    table_name: str,
    key_columns: Sequence[str],
    delete_condition: Column | None = None,
    upstream: StreamJob | None = None,
) -> LiveView:
    """Upsert a streaming aggregation's updated rows into the result table ``table_name``."""
    table = warehouse.result(
        table_name, changes.schema.toNullable().toDDL(), key_columns
    )

    def write_batch(batch_df: DataFrame, batch: Batch) -> bool:
        return table.upsert(batch_df, batch, delete_condition)

    return LiveView(
        StreamJob(changes, write_batch, warehouse.checkpoint(table_name), upstream),
        table.read,
    )
