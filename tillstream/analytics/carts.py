"""Reports on cart value, cart abandonment and checkout total mismatches."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, max_by, struct, unix_micros, when

from tillstream.functions.event_time import (
    DAY,
    shift_timestamp,
    timestamp_sort_key,
    utc_day,
)
from tillstream.functions.values import (
    added_units,
    added_value,
    is_finite,
    is_event_type,
    is_non_empty,
)
from tillstream.operators.repeats import first_sends, drop_exact_duplicates
from tillstream.operators.windows import Measure, totals_as_of
from tillstream.schema import (
    ADD_TO_CART,
    CART_TYPES,
    CHECKOUT,
    PAYMENT_FAILURE,
    PAYMENT_SUCCESS,
    PRODUCT_VIEW,
)
from tillstream.sources.scratch import materialize

AMOUNT_TOLERANCE = 0.005


def value_by_category(events: DataFrame) -> DataFrame:
    """Aggregate add-to-cart events by day and category, dropping exact duplicates.

    The category comes from the product's latest view as of the event, or is null if there is none.
    """
    columns = "event_type", "product_id", "timestamp", "quantity", "price"
    cart_adds_df = drop_exact_duplicates(
        events.filter(is_event_type(ADD_TO_CART)), *columns
    ).select(
        "product_id",
        "timestamp",
        added_units().alias("units"),
        added_value().alias("value"),
    )
    views_df = events.filter(
        is_event_type(PRODUCT_VIEW)
        & is_non_empty("product_id")
        & is_non_empty("category")
    )
    latest_category = Measure(F.min, struct(-unix_micros("timestamp"), "category"))
    return (
        totals_as_of(cart_adds_df, views_df, "product_id", {"shown": latest_category})
        .groupBy(
            utc_day("timestamp").alias("day"), col("shown.category").alias("category")
        )
        .agg(
            count("*").alias("cart_add_count"),
            F.sum("units").alias("units"),
            F.sum("value").alias("cart_value"),
        )
    )


def abandoned_carts(messages: DataFrame, idle_for: timedelta = DAY) -> DataFrame:
    """Return non-empty, unpaid carts idle for at least ``idle_for`` at the latest publish time."""

    def has_event(event_type: str):
        return bool_or(is_event_type(event_type))

    stage = (
        when(has_event(PAYMENT_FAILURE), "payment")
        .when(has_event(CHECKOUT), "checkout")
        .otherwise("cart")
    )
    carts_df = (
        first_sends(messages, "cart_id", "quantity", "price", types=CART_TYPES)
        .filter(is_non_empty("cart_id"))
        .groupBy("cart_id")
        .agg(
            max_by("user_id", timestamp_sort_key("timestamp", "msg_offset")).alias(
                "user_id"
            ),
            F.max("timestamp").alias("last_activity"),
            stage.alias("stage"),
            F.sum(added_units()).alias("units"),
            F.sum(added_value()).alias("cart_value"),
            (has_event(ADD_TO_CART) & ~has_event(PAYMENT_SUCCESS)).alias("is_open"),
        )
    )
    max_published_at = messages.agg(F.max("published_at")).scalar()
    is_idle = shift_timestamp("last_activity", idle_for) <= max_published_at
    return carts_df.filter(col("is_open") & is_idle).drop("is_open")


def checkout_mismatches(messages: DataFrame) -> DataFrame:
    """Return checkouts whose reported totals differ from their cart's totals at checkout time."""
    fields = "cart_id", "quantity", "price", "total_items", "total_value"
    events_df = first_sends(messages, *fields, types=[ADD_TO_CART, CHECKOUT])
    events_df = materialize(events_df.filter(is_non_empty("cart_id")))
    line_totals = {
        "line_items": Measure(F.sum, added_units()),
        "line_value": Measure(F.sum, added_value()),
    }
    items_differ = col("total_items") != col("line_items")
    value_differs = is_finite("total_value") & (
        F.abs(col("total_value") - col("line_value")) > AMOUNT_TOLERANCE
    )
    return (
        totals_as_of(
            events_df.filter(is_event_type(CHECKOUT)), events_df, "cart_id", line_totals
        )
        .filter(items_differ | value_differs)
        .select(
            "msg_offset",
            "cart_id",
            "total_items",
            "line_items",
            "total_value",
            "line_value",
        )
    )
