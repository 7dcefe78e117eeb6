"""Entry points that train and apply each model on the datasets in a data directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tillstream.models import segments
from tillstream.models.payment_failures import predict_failures
from tillstream.models.purchases import predict_purchases
from tillstream.models.recommendations import recommend
from tillstream.models.robots import score_sessions
from tillstream.models.traffic_forecast import forecast_week
from tillstream.sources.datasets import landed_events, topic_messages
from tillstream.sources.scratch import materialize, scratch_folder


def predict_session_purchase(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2025, 2, 17, tzinfo=UTC),
) -> DataFrame:
    """Predict purchase probability for sessions with a first add-to-cart at or after ``cutoff``."""
    model_dir = scratch_folder(spark, "purchase_model")
    return predict_purchases(landed_events(spark, data_dir), cutoff, model_dir.uri)


def predict_payment_failure(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2025, 3, 14, tzinfo=UTC),
) -> DataFrame:
    """Predict failure probability for each payment attempt at or after ``cutoff``."""
    model_dir = scratch_folder(spark, "failure_model")
    return predict_failures(topic_messages(spark, data_dir), cutoff, model_dir.uri)


def recommend_products(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2025, 2, 17, tzinfo=UTC),
) -> DataFrame:
    """Materialize the top ten unseen products per user, based on events before ``cutoff``."""
    recommendations = recommend(landed_events(spark, data_dir), cutoff)
    return materialize(recommendations, scratch_folder(spark, "recommendations"))


def segment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's activity counts and assignment to one of five behavioural segments."""
    model_dir = scratch_folder(spark, "segment_model")
    return segments.segment_users(landed_events(spark, data_dir), model_dir.uri)


def forecast_hourly_traffic(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2025, 2, 24, tzinfo=UTC),
) -> DataFrame:
    """Return one week of forecast and actual hourly volume by event type."""
    return forecast_week(landed_events(spark, data_dir), start)


def detect_automated_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each session for bot activity based on its event timing and event type distribution."""
    return score_sessions(landed_events(spark, data_dir))
