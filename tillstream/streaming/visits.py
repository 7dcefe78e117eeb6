"""Sessionize each user's streaming events into visits based on inactivity.

Spark's session windows emit a visit only after the watermark closes it, and drop events that
arrive later. Here the stored visits act as the state: each micro-batch is aggregated into short
activity spans, which are merged with the same users' visits around the same dates.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    timestamp_micros,
)

from tillstream.functions.event_time import DAY, period_index, shift_timestamp
from tillstream.functions.values import any_of, is_event_type
from tillstream.operators.parsing import valid_events
from tillstream.schema import PAYMENT_SUCCESS
from tillstream.sources.loads import Batch
from tillstream.sources.scratch import cached
from tillstream.sources.warehouse import Warehouse
from tillstream.streaming.days import covering_ranges
from tillstream.streaming.jobs import LiveView, StreamJob

_VISIT_KEY = ["start_time", "end_time", "user_id"]
_VISIT_SCHEMA = "user_id int, start_time timestamp, end_time timestamp, event_count bigint, purchased boolean"


def user_visits(
    messages: DataFrame, warehouse: Warehouse, gap: timedelta = timedelta(minutes=30)
) -> LiveView:
    """Maintain one row per visit, including open ones. Inactivity over ``gap`` starts a new visit.

    Arbitrarily late events are counted and may merge two stored visits into one.
    """
    table = warehouse.result("user_visits", _VISIT_SCHEMA, _VISIT_KEY)

    def write_batch(events: DataFrame, batch: Batch) -> bool:
        spans = _activity_spans(events, gap)
        if table.version() is None:
            return table.upsert(_merge_spans(spans, gap), batch)
        with cached(spans):
            candidates = (
                table.read()
                .filter(_overlap_predicate(spans, gap))
                .join(spans, "user_id", "left_semi")
            )
            merged = _merge_spans(spans.unionByName(candidates), gap)
            previous_counts = candidates.select(
                *_VISIT_KEY, col("event_count").alias("count_before")
            )
            changes = merged.join(previous_counts, _VISIT_KEY, "full").filter(
                ~col("event_count").eqNullSafe(col("count_before"))
            )
            return table.upsert(changes, batch, withdraw=isnull("event_count"))

    events = valid_events(messages).select("user_id", "timestamp", "event_type")
    return LiveView(
        StreamJob(events, write_batch, warehouse.checkpoint("user_visits")), table.read
    )


def _activity_spans(events: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate events into one row per user and tumbling window of length ``gap``.

    A user's events in the same window always belong to the same visit. The output size is bounded
    by the number of windows, regardless of how active the user is.
    """
    return (
        events.groupBy("user_id", period_index("timestamp", gap).alias("period"))
        .agg(
            F.min("timestamp").alias("start_time"),
            F.max("timestamp").alias("end_time"),
            count("*").alias("event_count"),
            bool_or(is_event_type(PAYMENT_SUCCESS)).alias("purchased"),
        )
        .drop("period")
    )


def _merge_spans(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each user's spans that overlap or are at most ``gap`` apart."""
    user_window = Window.partitionBy("user_id").orderBy("start_time")
    prev_max_end = F.max("end_time").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "after_pause", col("start_time") > shift_timestamp(prev_max_end, gap)
        )
        .withColumn("visit", count_if("after_pause").over(user_window))
        .groupBy("user_id", "visit")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.sum("event_count").alias("event_count"),
            bool_or("purchased").alias("purchased"),
        )
        .drop("visit")
    )


def _overlap_predicate(spans: DataFrame, gap: timedelta) -> Column:
    """Build a Parquet pushdown predicate matching every visit that could merge with ``spans``."""
    boundary_days = array(
        period_index("start_time", DAY), period_index("end_time", DAY)
    )
    days = [day for (day,) in spans.select(explode(boundary_days)).distinct().collect()]

    def to_timestamp(since_epoch: timedelta) -> Column:
        return timestamp_micros(lit(since_epoch // timedelta(microseconds=1)))

    predicates = [
        (col("end_time") >= to_timestamp(first_day * DAY - gap))
        & (col("start_time") <= to_timestamp((last_day + 1) * DAY + gap))
        for first_day, last_day in covering_ranges(days)
    ]
    return any_of(predicates)
