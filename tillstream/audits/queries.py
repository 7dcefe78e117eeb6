"""Entry points that run each audit on the datasets in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.audits import anomalies, content, delivery
from tillstream.sources.datasets import api_requests, landed_events, topic_messages


def reconcile_topic_with_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and surplus rows in the event table relative to the topic."""
    return delivery.reconcile(
        topic_messages(spark, data_dir), landed_events(spark, data_dir)
    )


def acknowledged_but_lost_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests that passed the gate but were never published to the topic."""
    return delivery.lost_requests(
        api_requests(spark, data_dir), topic_messages(spark, data_dir)
    )


def gate_publish_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly gate-to-topic latency for accepted events."""
    return delivery.publish_delays(
        api_requests(spark, data_dir), topic_messages(spark, data_dir)
    )


def gate_disagreement_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often gate and ingest validation disagree on a request."""
    return delivery.gate_disagreements(api_requests(spark, data_dir))


def repeated_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate event IDs in the table, from either retries or conflicting versions."""
    return delivery.repeated_ids(landed_events(spark, data_dir))


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile event arrival delays to help decide when a day's data is complete."""
    return delivery.arrival_delays(topic_messages(spark, data_dir))


def wrong_clock_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions whose clock is over a minute ahead or over a year behind."""
    return delivery.wrong_clocks(topic_messages(spark, data_dir))


def field_drift_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift by event type: when each field appeared, changed type or disappeared."""
    return content.field_drift(topic_messages(spark, data_dir))


def mistyped_field_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw values that permissive parsing converts to null, by day and field."""
    return content.mistyped_fields(topic_messages(spark, data_dir))


def column_profile_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and cardinality of each column by event type."""
    return content.column_profile(landed_events(spark, data_dir))


def value_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingested values that pass the null checks but violate the event format."""
    return content.rule_violations(landed_events(spark, data_dir))


def hourly_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours with anomalous event volume compared with the previous two weeks."""
    return anomalies.hourly_volume_anomalies(landed_events(spark, data_dir))


def login_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses with at least five failed logins in ten minutes."""
    return anomalies.login_failure_bursts(topic_messages(spark, data_dir))
