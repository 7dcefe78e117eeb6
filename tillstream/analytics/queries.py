"""Entry points that run each analytics report on the datasets in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.analytics import (
    attribution,
    carts,
    products,
    revenue,
    sessions,
    users,
    volumes,
)
from tillstream.analytics.orders import order_lines
from tillstream.sources.datasets import landed_events, topic_messages
from tillstream.sources.scratch import materialize, scratch_folder


def count_by_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landed events by type."""
    return volumes.count_by_event_type(landed_events(spark, data_dir))


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per event type by day, week and month from stored daily sketches."""
    sketches = volumes.daily_user_sketches(landed_events(spark, data_dir))
    stored_sketches = materialize(sketches, scratch_folder(spark, "user_sketches"))
    return volumes.distinct_users_by_period(stored_sketches)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and upper percentiles of payment amounts by outcome and device."""
    return volumes.amount_quantiles(landed_events(spark, data_dir))


def approx_hot_message_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot message keys that would cause partition skew in the topic."""
    return volumes.hot_keys(topic_messages(spark, data_dir))


def active_users_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, weekly and monthly active users, and new users, for each day."""
    return users.active_users(landed_events(spark, data_dir))


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention by week for each weekly cohort of new users."""
    return users.cohort_retention(landed_events(spark, data_dir))


def linked_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by logins from shared IP addresses."""
    return users.linked_accounts(landed_events(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each session's first user, time range, activity and purchase outcome."""
    return sessions.session_summary(landed_events(spark, data_dir))


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily sessions at each funnel stage: view, cart, checkout and payment."""
    return sessions.conversion_funnel(landed_events(spark, data_dir))


def event_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between event types, including session exits."""
    return sessions.event_transitions(landed_events(spark, data_dir))


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's category and its view, viewer and cart addition counts."""
    return products.product_performance(landed_events(spark, data_dir))


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by distinct viewers for each category and week."""
    return products.top_products(landed_events(spark, data_dir))


def top_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 search terms by distinct product viewers."""
    return products.top_search_terms(topic_messages(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price validity intervals."""
    return products.price_history(landed_events(spark, data_dir))


def products_carted_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs added to the cart in the same session."""
    return products.carted_together(landed_events(spark, data_dir))


def product_navigation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the product page transition graph."""
    return products.navigation_rank(landed_events(spark, data_dir))


def cart_value_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cart value by day and point-in-time product category."""
    return carts.value_by_category(landed_events(spark, data_dir))


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-empty, unpaid carts that have been inactive for a day."""
    return carts.abandoned_carts(topic_messages(spark, data_dir))


def checkout_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find checkouts whose reported totals differ from their cart totals."""
    return carts.checkout_mismatches(topic_messages(spark, data_dir))


def build_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the sales table with the products, units and revenue of every paid order."""
    lines = order_lines(topic_messages(spark, data_dir))
    return materialize(lines, scratch_folder(spark, "order_lines"))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue, cumulative revenue and failed payments, deduplicating retries."""
    return revenue.daily_revenue(landed_events(spark, data_dir))


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores for each buyer."""
    return revenue.customer_values(landed_events(spark, data_dir))


def order_payment_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each order as paid on the first attempt, recovered, failed or charged twice."""
    return revenue.order_outcomes(landed_events(spark, data_dir))


def payment_failure_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate failed payments by method and reason."""
    return revenue.failure_breakdown(topic_messages(spark, data_dir))


def revenue_by_last_referrer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute revenue to the referrer of the buyer's last product view in the preceding week."""
    return revenue.revenue_by_last_referrer(topic_messages(spark, data_dir))


def revenue_by_shipping_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by shipping state and city."""
    return revenue.revenue_by_shipping_region(topic_messages(spark, data_dir))


def referrer_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drop in conversion probability when each referrer is removed from user paths."""
    return attribution.referrer_removal_effect(topic_messages(spark, data_dir))
