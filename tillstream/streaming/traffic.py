"""Live views of the topic's volume: ingest health, hourly totals and trending products."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    isnotnull,
    isnull,
    lit,
    octet_length,
    struct,
    when,
)

from tillstream.functions.event_time import HOUR, period_start, shift_timestamp, utc_day
from tillstream.functions.values import finite_or_zero, is_non_empty
from tillstream.operators.parsing import parse_messages, valid_events
from tillstream.operators.quality import any_null
from tillstream.operators.ranking import top_per_group
from tillstream.schema import (
    IDENTITY_FIELDS,
    PRODUCT_VIEW,
    REQUIRED_FIELDS,
    field_types,
)
from tillstream.sources.loads import Batch
from tillstream.sources.scratch import cached
from tillstream.sources.warehouse import Warehouse
from tillstream.streaming.days import day_range_predicate
from tillstream.streaming.jobs import LiveView, StreamJob
from tillstream.streaming.sinks import upsert_live_view


def ingest_health(messages: DataFrame, warehouse: Warehouse) -> LiveView:
    """Track bytes and total, landed, logged and silently dropped messages per publish hour."""
    parsed = parse_messages(messages, field_types(*REQUIRED_FIELDS), messages.columns)
    is_rejected = any_null(REQUIRED_FIELDS)
    is_logged = any_null(IDENTITY_FIELDS)
    metrics = parsed.groupBy(
        period_start("published_at", HOUR).alias("hour_start")
    ).agg(
        count("*").alias("message_count"),
        count_if(~is_rejected).alias("landed_count"),
        count_if(is_logged).alias("logged_count"),
        count_if(is_rejected & ~is_logged).alias("dropped_count"),
        F.sum(coalesce(octet_length("value"), lit(0))).alias("value_bytes"),
        F.max("msg_offset").alias("last_offset"),
    )
    return upsert_live_view(metrics, warehouse, "ingest_health", ["hour_start"])


def hourly_totals(messages: DataFrame, warehouse: Warehouse) -> LiveView:
    """Count events and sum amounts by event-time hour and type. Late events update the totals."""
    totals = (
        valid_events(messages, "amount")
        .groupBy(period_start("timestamp", HOUR).alias("hour_start"), "event_type")
        .agg(
            count("*").alias("event_count"),
            F.sum(finite_or_zero("amount")).alias("amount_total"),
        )
    )
    return upsert_live_view(
        totals, warehouse, "hourly_totals", ["hour_start", "event_type"]
    )


def closed_window_counts(
    messages: DataFrame, warehouse: Warehouse, grace: timedelta = timedelta(minutes=15)
) -> LiveView:
    """Maintain hourly on-time counts that exclude messages published after a grace period.

    Late messages are written in full to the ``late_events`` log. Lateness is based on each
    message's publish time rather than a watermark, which a single client with its clock set to
    2038 would advance past every window.
    """
    key_columns = ["hour_start", "event_type"]
    events = valid_events(messages).withColumn(
        "hour_start", period_start("timestamp", HOUR)
    )
    late_log = warehouse.log("late_events", dict(events.dtypes))
    on_time_table = warehouse.result(
        "closed_window_counts",
        "hour_start timestamp, event_type string, on_time_count bigint",
        key_columns,
    )

    def write_batch(batch_df: DataFrame, batch: Batch) -> bool:
        with cached(batch_df):
            late_log.append(batch_df.filter(isnotnull("late")).select("late.*"), batch)
            on_time = batch_df.filter(isnull("late")).select(
                *key_columns, lit(1).alias("on_time_count")
            )
            return on_time_table.add_up(on_time, batch)

    def read_counts() -> DataFrame:
        late_counts = (
            late_log.read().groupBy(*key_columns).agg(count("*").alias("late_count"))
        )
        return (
            on_time_table.read()
            .join(late_counts, key_columns, "full")
            .fillna(0, ["on_time_count", "late_count"])
        )

    is_late = col("published_at") >= shift_timestamp("hour_start", HOUR + grace)
    classified = events.select(
        *key_columns, when(is_late, struct(*events.columns)).alias("late")
    )
    return LiveView(
        StreamJob(
            classified, write_batch, warehouse.checkpoint("closed_window_counts")
        ),
        read_counts,
    )


def trending_products(
    messages: DataFrame, warehouse: Warehouse, places: int = 10
) -> LiveView:
    """Rank each day's top products by day-over-day growth in views.

    Each micro-batch re-ranks only the date ranges in which it changed counts.
    """
    counts_ddl = "product_id string, view_count bigint, previous_count bigint"
    rising_table = warehouse.result(
        "rising_products", f"day date, {counts_ddl}", ["day", "product_id"]
    )
    ranking_table = warehouse.result(
        "trending_products", f"day date, place int, {counts_ddl}", ["day", "place"]
    )
    growth = col("view_count") - col("previous_count")

    def write_batch(changes: DataFrame, batch: Batch) -> bool:
        with cached(changes):
            rising_table.upsert(changes, batch, withdraw=growth <= 0)
            is_affected = day_range_predicate(changes)
        candidates = rising_table.read().filter(is_affected)
        top_products = top_per_group(
            candidates, ["day"], [growth.desc(), asc("product_id")], places
        )
        existing_keys = (
            ranking_table.read().filter(is_affected).select(*ranking_table.key)
        )
        ranking_table.upsert(
            top_products.join(existing_keys, ranking_table.key, "full"),
            batch,
            withdraw=isnull("product_id"),
        )
        return True

    job = StreamJob(
        _daily_views(messages), write_batch, warehouse.checkpoint("trending_products")
    )
    return LiveView(job, ranking_table.read)


def _daily_views(messages: DataFrame) -> DataFrame:
    """Count views by day and product. Each view also adds to the next day's ``previous_count``."""
    views = valid_events(messages, "product_id", types=[PRODUCT_VIEW])
    days_ahead = col("days_ahead")
    return (
        views.filter(is_non_empty("product_id"))
        .withColumn("days_ahead", explode(lit([0, 1])))
        .groupBy(date_add(utc_day("timestamp"), days_ahead).alias("day"), "product_id")
        .agg(
            count_if(days_ahead == 0).alias("view_count"),
            count_if(days_ahead == 1).alias("previous_count"),
        )
    )
