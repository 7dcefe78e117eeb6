"""Readers for a data directory's Parquet datasets: requests, messages, parsed and landed events."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.schema import (
    BACKFILL_SCHEMA,
    ERASURE_SCHEMA,
    REQUEST_SCHEMA,
    TABLE_SCHEMA,
    to_ddl,
)
from tillstream.session import configure
from tillstream.sources.file_streams import file_stream
from tillstream.sources.paths import StorePath
from tillstream.sources.topics import FileTopic, repartition_for_parsing


def api_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw API requests posted by clients."""
    path = dataset_path(spark, data_dir, "api_requests")
    return repartition_for_parsing(
        _read_parquet(path, REQUEST_SCHEMA), path.size(), "request_id"
    )


def request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw API requests in micro-batches sized for the cluster."""
    path = dataset_path(spark, data_dir, "api_requests")
    return repartition_for_parsing(
        file_stream(path, REQUEST_SCHEMA), path.size(), "request_id"
    )


def file_topic(spark: SparkSession, data_dir: str) -> FileTopic:
    """Return the file-backed topic, for jobs that configure their own reads."""
    return FileTopic(dataset_path(spark, data_dir, "topic_messages"))


def topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all retained messages from the topic."""
    topic = file_topic(spark, data_dir)
    return repartition_for_parsing(topic.read(), topic.location.size(), "msg_offset")


def topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic from the beginning in micro-batches sized for the cluster."""
    topic = file_topic(spark, data_dir)
    return repartition_for_parsing(topic.stream(), topic.location.size(), "msg_offset")


def backfill_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unsorted backfill batch of parsed, unvalidated events."""
    return _read_parquet(
        dataset_path(spark, data_dir, "backfill_events"), BACKFILL_SCHEMA
    )


def landed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows of the event table."""
    return _read_parquet(dataset_path(spark, data_dir, "landed_events"), TABLE_SCHEMA)


def erasure_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read users' requests to have their events erased."""
    return _read_parquet(
        dataset_path(spark, data_dir, "erasure_requests"), ERASURE_SCHEMA
    )


def dataset_path(spark: SparkSession, data_dir: str, name: str) -> StorePath:
    """Return a dataset's file or directory path. Also applies the session defaults."""
    return StorePath(configure(spark), data_dir) / f"{name}.parquet"


def _read_parquet(path: StorePath, schema: dict[str, str]) -> DataFrame:
    return path.spark.read.schema(to_ddl(schema)).parquet(path.uri)
