"""Payment analytics: revenue by day, customer, referrer and region, and payment failures."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    struct,
    unix_micros,
    when,
)

from tillstream.functions.event_time import shift_timestamp, utc_day
from tillstream.functions.values import finite_or_zero, is_event_type, is_non_empty
from tillstream.operators.quantiles import with_quantile_scores
from tillstream.operators.repeats import first_per_event_id, first_sends
from tillstream.operators.windows import Measure, totals_as_of
from tillstream.schema import (
    CHECKOUT,
    PAYMENT_FAILURE,
    PAYMENT_SUCCESS,
    PAYMENT_TYPES,
    PRODUCT_VIEW,
)
from tillstream.sources.scratch import materialize

MAX_VALID_AMOUNT = 1e9


def daily_revenue(events: DataFrame) -> DataFrame:
    """Compute daily payment and failure totals and cumulative revenue, deduplicated by event ID."""
    payments = events.filter(is_event_type(*PAYMENT_TYPES)).select(
        "event_id", "timestamp", "event_type", "amount"
    )
    sort_order = [asc("timestamp"), asc("event_type"), asc_nulls_last("amount")]
    is_success = is_event_type(PAYMENT_SUCCESS)
    daily_totals = (
        first_per_event_id(payments, sort_order)
        .groupBy(utc_day("timestamp").alias("day"))
        .agg(
            count_if(is_success).alias("payment_count"),
            _sum_amount_if(is_success).alias("revenue"),
            count_if(~is_success).alias("failure_count"),
            _sum_amount_if(~is_success).alias("failed_amount"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per day.
    return daily_totals.withColumn(
        "cumulative_revenue", F.sum("revenue").over(Window.orderBy("day"))
    )


def customer_values(events: DataFrame) -> DataFrame:
    """Score each buyer's recency, frequency and spend (RFM) from 1 to 5 relative to all buyers.

    If an order was paid more than once, its highest amount is used.
    """
    amount = when(F.abs("amount") <= MAX_VALID_AMOUNT, col("amount")).otherwise(0.0)
    cents = (F.max(amount).cast("decimal(12,2)") * 100).cast("bigint")
    buyers = (
        events.filter(is_event_type(PAYMENT_SUCCESS) & is_non_empty("order_id"))
        .groupBy("user_id", "order_id")
        .agg(F.max("timestamp").alias("paid_at"), cents.alias("cents"))
        .groupBy("user_id")
        .agg(
            F.max("paid_at").alias("last_purchase"),
            count("*").alias("order_count"),
            F.sum("cents").alias("spend_cents"),
        )
    )
    rfm_metrics = {
        "recency_score": unix_micros("last_purchase"),
        "frequency_score": col("order_count"),
        "spend_score": col("spend_cents"),
    }
    return with_quantile_scores(buyers, rfm_metrics, levels=5)


def order_outcomes(events: DataFrame) -> DataFrame:
    """Return each order's payment attempts and status: paid, recovered, failed or charged twice."""
    is_success = is_event_type(PAYMENT_SUCCESS)
    event_time = col("timestamp")
    orders = (
        events.filter(is_event_type(*PAYMENT_TYPES) & is_non_empty("order_id"))
        .groupBy("order_id", "event_type", "event_id")
        .agg(F.min(event_time).alias("timestamp"))
        .groupBy("order_id")
        .agg(
            count_if(is_success).alias("success_count"),
            count_if(~is_success).alias("failure_count"),
            F.min(event_time).alias("first_attempt"),
            F.min(when(is_success, event_time)).alias("paid_at"),
            F.min(when(~is_success, event_time)).alias("first_failure"),
        )
    )
    status = (
        when(col("success_count") == 0, "failed")
        .when(col("success_count") > 1, "charged_twice")
        .when(col("first_failure") <= col("paid_at"), "recovered")
        .otherwise("paid")
    )
    return orders.withColumn("status", status).drop("first_failure")


def failure_breakdown(messages: DataFrame) -> DataFrame:
    """Aggregate failed payments by method and reason, with their share of the method's attempts."""
    attempts = first_sends(
        messages, "amount", "payment_method", "failure_reason", types=PAYMENT_TYPES
    )
    is_failure = is_event_type(PAYMENT_FAILURE)
    # Successful payments form an extra group per method, used only to count total attempts.
    attempt_stats = attempts.groupBy(
        "payment_method",
        when(is_failure, col("failure_reason")).alias("failure_reason"),
        is_failure.alias("failed"),
    ).agg(
        count("*").alias("failure_count"),
        count_distinct("user_id").alias("user_count"),
        F.sum(finite_or_zero("amount")).alias("failed_amount"),
    )
    method_attempts = F.sum("failure_count").over(Window.partitionBy("payment_method"))
    return (
        attempt_stats.withColumn("method_attempts", method_attempts)
        .filter("failed")
        .drop("failed")
        .withColumn("failure_rate", col("failure_count") / col("method_attempts"))
    )


def revenue_by_last_referrer(
    messages: DataFrame, look_back: timedelta = timedelta(weeks=1)
) -> DataFrame:
    """Attribute revenue to the buyer's last product view referrer within ``look_back``, or null."""
    events = first_sends(
        messages, "referrer", "amount", types=[PRODUCT_VIEW, PAYMENT_SUCCESS]
    )
    is_touchpoint = is_event_type(PRODUCT_VIEW) & is_non_empty("referrer")
    payments = _join_payments_as_of(events, "user_id", is_touchpoint, "referrer")
    is_recent = shift_timestamp("latest.timestamp", look_back) >= col("timestamp")
    return _aggregate_revenue(
        payments.groupBy(when(is_recent, col("latest.referrer")).alias("referrer"))
    )


def revenue_by_shipping_region(messages: DataFrame) -> DataFrame:
    """Aggregate revenue by shipping state and city from the cart's last checkout before payment."""
    fields = "cart_id", "shipping_address", "amount"
    events = first_sends(messages, *fields, types=[CHECKOUT, PAYMENT_SUCCESS])
    is_checkout = is_event_type(CHECKOUT) & is_non_empty("cart_id")
    payments = _join_payments_as_of(
        events,
        "cart_id",
        is_checkout,
        "shipping_address.state",
        "shipping_address.city",
    )
    return _aggregate_revenue(payments.groupBy("latest.state", "latest.city"))


def _join_payments_as_of(
    events: DataFrame, join_key: str, is_candidate: Column, *columns: str
) -> DataFrame:
    """As-of join each successful payment to the latest candidate event, stored in ``latest``."""
    events = materialize(events)
    measures = {"latest": Measure(F.max, struct("timestamp", "msg_offset", *columns))}
    payments = events.filter(is_event_type(PAYMENT_SUCCESS))
    return totals_as_of(payments, events.filter(is_candidate), join_key, measures)


def _aggregate_revenue(grouped_payments: GroupedData) -> DataFrame:
    return grouped_payments.agg(
        count("*").alias("payment_count"),
        count_distinct("user_id").alias("buyer_count"),
        F.sum(finite_or_zero("amount")).alias("revenue"),
    )


def _sum_amount_if(condition: Column) -> Column:
    return F.sum(when(condition, finite_or_zero("amount")).otherwise(0.0))
