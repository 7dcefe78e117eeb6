"""Queries that run each live view over a data directory's entire topic in a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.sources.datasets import file_topic, landed_events, topic_stream
from tillstream.sources.warehouse import Warehouse
from tillstream.streaming import carts, traffic, users, visits


def stream_ingest_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly message and byte totals, with landed, logged and silently dropped counts."""
    return traffic.ingest_health(
        *_create_stream_and_warehouse(spark, data_dir)
    ).caught_up()


def stream_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event counts and payment totals by event type and event-time hour."""
    return traffic.hourly_totals(
        *_create_stream_and_warehouse(spark, data_dir)
    ).caught_up()


def stream_closed_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events published before and after each hourly window closed, by event type."""
    return traffic.closed_window_counts(
        *_create_stream_and_warehouse(spark, data_dir)
    ).caught_up()


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten products by growth in views."""
    return traffic.trending_products(
        *_create_stream_and_warehouse(spark, data_dir)
    ).caught_up()


def stream_payment_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-hour sliding windows where at least three payments, and at least 50%, failed."""
    topic = file_topic(spark, data_dir)
    return carts.payment_failure_alerts(topic, Warehouse.scratch(spark)).caught_up()


def stream_cart_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current status and contents of every cart."""
    topic = file_topic(spark, data_dir)
    return carts.cart_state(topic, Warehouse.scratch(spark)).caught_up()


def stream_checkout_payment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return checkouts left-joined to payment attempts within the following hour."""
    topic = file_topic(spark, data_dir)
    return carts.checkout_payment_match(topic, Warehouse.scratch(spark)).caught_up()


def stream_user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's visits, split on inactivity gaps of more than 30 minutes."""
    return visits.user_visits(
        *_create_stream_and_warehouse(spark, data_dir)
    ).caught_up()


def stream_user_profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest device, location and IP address."""
    return users.user_profiles(
        *_create_stream_and_warehouse(spark, data_dir)
    ).caught_up()


def stream_new_and_known_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily traffic from past buyers, past visitors and users not in the landed events."""
    history = landed_events(spark, data_dir)
    return users.new_and_known_users(
        *_create_stream_and_warehouse(spark, data_dir), history
    ).caught_up()


def _create_stream_and_warehouse(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Warehouse]:
    return topic_stream(spark, data_dir), Warehouse.scratch(spark)
