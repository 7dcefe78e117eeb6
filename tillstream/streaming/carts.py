"""Live views of carts and payments.

All views require deduplicated events. A single upstream job deduplicates them into the
``cart_events`` log, so the deduplication state is stored once regardless of how many views run.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    max_by,
    sequence,
    struct,
    when,
    window,
)

from tillstream.functions.event_time import (
    HOUR,
    seconds_between,
    shift_timestamp,
    utc_day,
)
from tillstream.functions.values import (
    added_units,
    added_value,
    is_event_type,
    is_non_empty,
)
from tillstream.operators.joins import interval_join
from tillstream.operators.parsing import OFFSET, valid_events
from tillstream.schema import (
    ADD_TO_CART,
    CART_TYPES,
    CHECKOUT,
    PAYMENT_FAILURE,
    PAYMENT_SUCCESS,
    PAYMENT_TYPES,
)
from tillstream.sources.loads import Batch
from tillstream.sources.scratch import freeing_scratch, materialize
from tillstream.sources.topics import Topic
from tillstream.sources.warehouse import Warehouse
from tillstream.streaming.days import day_range_predicate
from tillstream.streaming.first_seen import append_deduplicated_events
from tillstream.streaming.jobs import LiveView, StreamJob
from tillstream.streaming.sinks import upsert_live_view


def _cart_events(topic: Topic, warehouse: Warehouse) -> tuple[DataFrame, StreamJob]:
    """Return the deduplicated stream of cart, checkout and payment events and its upstream job."""

    def parse_events(messages_df: DataFrame) -> DataFrame:
        events_df = valid_events(
            messages_df, "cart_id", "product_id", "quantity", "price"
        )
        return events_df.drop("key", "value", "published_at").withColumn(
            OFFSET, col("msg_offset")
        )

    log = warehouse.log(
        "cart_events", dict(parse_events(topic.stream()).drop(OFFSET).dtypes)
    )
    job = append_deduplicated_events(
        topic, parse_events, log, warehouse, "cart_events", is_event_type(*CART_TYPES)
    )
    return log.stream(), job


def payment_failure_alerts(
    topic: Topic, warehouse: Warehouse, min_failures: int = 3, min_rate: float = 0.5
) -> LiveView:
    """Alert on one-hour windows, sliding every 15 minutes, that meet both failure thresholds.

    An alert is retracted if late-arriving successes bring the failure rate below ``min_rate``.
    """
    events_df, upstream = _cart_events(topic, warehouse)
    failures = col("failure_count")
    attempts = col("attempt_count")
    windows_df = (
        events_df.filter(is_event_type(*PAYMENT_TYPES))
        .groupBy(window("timestamp", "1 hour", "15 minutes"))
        .agg(
            count("*").alias("attempt_count"),
            count_if(is_event_type(PAYMENT_FAILURE)).alias("failure_count"),
        )
        .select(
            col("window.start").alias("window_start"),
            attempts,
            failures,
            (failures / attempts).alias("failure_rate"),
        )
    )
    is_below_threshold = (failures < min_failures) | (col("failure_rate") < min_rate)
    return upsert_live_view(
        windows_df,
        warehouse,
        "payment_failure_alerts",
        ["window_start"],
        is_below_threshold,
        upstream,
    )


def cart_state(topic: Topic, warehouse: Warehouse) -> LiveView:
    """Track each cart's status and contents, regardless of event arrival order.

    Each (cart, product) pair has its own state entry, so entry size does not grow with the cart.
    """
    events_df, upstream = _cart_events(topic, warehouse)
    events_df = events_df.filter(is_non_empty("cart_id"))
    distinct_products_df = (
        events_df.filter(is_event_type(ADD_TO_CART) & is_non_empty("product_id"))
        .select("cart_id", col("product_id").alias("new_product"))
        .dropDuplicates()
    )
    sort_key = when(isnull("new_product"), struct("timestamp", "msg_offset"))
    status = when(bool_or(is_event_type(PAYMENT_SUCCESS)), PAYMENT_SUCCESS).otherwise(
        max_by("event_type", sort_key)
    )
    carts_df = (
        events_df.unionByName(distinct_products_df, allowMissingColumns=True)
        .groupBy("cart_id")
        .agg(
            status.alias("status"),
            F.max("timestamp").alias("updated_at"),
            count("new_product").alias("product_count"),
            F.sum(added_units()).alias("units"),
            F.sum(added_value()).alias("cart_value"),
        )
    )
    return upsert_live_view(
        carts_df, warehouse, "cart_state", ["cart_id"], upstream=upstream
    )


def checkout_payment_match(
    topic: Topic, warehouse: Warehouse, within: timedelta = HOUR
) -> LiveView:
    """Join each checkout to its cart's payment attempts in the following ``within`` interval.

    A checkout is emitted immediately with a null payment, and that row is retracted on its first
    match. A stream-stream outer join would instead delay the row until the watermark passes.
    Each micro-batch reads historical events only for the carts and days it affects.
    """
    events_df, upstream = _cart_events(topic, warehouse)
    checkout_payment_df = events_df.filter(
        is_event_type(CHECKOUT, *PAYMENT_TYPES)
    ).select(
        utc_day("timestamp").alias("day"),
        "cart_id",
        "msg_offset",
        "event_type",
        "timestamp",
    )
    history_table = warehouse.result(
        "checkouts_and_payments",
        checkout_payment_df.schema.toNullable().toDDL(),
        checkout_payment_df.columns[:3],
    )
    match_table = warehouse.result(
        "checkout_payment_match",
        "checkout_offset bigint, payment_offset bigint, cart_id string, checkout_time timestamp,"
        " payment_type string, wait_seconds double",
        ["checkout_offset", "payment_offset"],
    )
    day_bounds = [
        utc_day(shift_timestamp("timestamp", delta)) for delta in (-within, within)
    ]

    @freeing_scratch()
    def write_batch(batch_df: DataFrame, batch: Batch) -> bool:
        new_df = materialize(batch_df)
        keyed_df = new_df.filter(is_non_empty("cart_id"))
        matches_df = _join_checkouts_to_payments(keyed_df, keyed_df, within)
        if history_table.version() is not None:
            days_df = keyed_df.select(explode(sequence(*day_bounds)).alias("day"))
            cart_ids_df = keyed_df.select("cart_id").distinct()
            pruned_df = history_table.read(batch_df.sparkSession).filter(
                day_range_predicate(days_df)
            )
            history_df = materialize(pruned_df.join(cart_ids_df, "cart_id", "semi"))
            matches_df = matches_df.union(
                _join_checkouts_to_payments(keyed_df, history_df, within)
            ).union(_join_checkouts_to_payments(history_df, keyed_df, within))
        # Commit the matches first; otherwise a replay would find this batch in the history table.
        match_table.upsert(
            _match_changes(new_df, matches_df), batch, withdraw=col("stops_waiting")
        )
        history_table.upsert(keyed_df, batch)
        return True

    checkpoint = warehouse.checkpoint("checkout_payment_match")
    return LiveView(
        StreamJob(
            checkout_payment_df, write_batch, checkpoint, upstream, on_all_cores=True
        ),
        match_table.read,
    )


def _join_checkouts_to_payments(
    checkout_source_df: DataFrame, payment_source_df: DataFrame, within: timedelta
) -> DataFrame:
    checkouts_df = checkout_source_df.filter(is_event_type(CHECKOUT))
    payments_df = payment_source_df.filter(is_event_type(*PAYMENT_TYPES))
    return interval_join(
        checkouts_df, payments_df, "cart_id", shift_timestamp("timestamp", within)
    ).select(
        col("span.msg_offset").alias("checkout_offset"),
        "span.cart_id",
        col("span.timestamp").alias("checkout_time"),
        col("point.msg_offset").alias("payment_offset"),
        col("point.event_type").alias("payment_type"),
        seconds_between("span.timestamp", "point.timestamp").alias("wait_seconds"),
    )


def _match_changes(new_df: DataFrame, matches_df: DataFrame) -> DataFrame:
    """Return the new matches plus a null-payment placeholder for each new or matched checkout.

    Placeholders of matched checkouts are flagged for deletion with ``stops_waiting``.
    """
    checkout_cols = ["checkout_offset", "cart_id", "checkout_time"]
    matched_checkouts_df = matches_df.select(
        *checkout_cols, lit(True).alias("is_matched")
    )
    new_checkouts_df = new_df.filter(is_event_type(CHECKOUT)).select(
        "msg_offset", "cart_id", "timestamp", lit(False)
    )
    has_match = bool_or("is_matched").alias("stops_waiting")
    placeholders_df = (
        matched_checkouts_df.union(new_checkouts_df)
        .groupBy(*checkout_cols)
        .agg(has_match)
    )
    return matches_df.unionByName(placeholders_df, allowMissingColumns=True).fillna(
        {"stops_waiting": False}
    )
