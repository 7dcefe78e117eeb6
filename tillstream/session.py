"""Spark session creation and configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_DEFAULTS = {
    # Keep the last value of a duplicate key in a nested object instead of invalidating the message.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Unlike the default INT96, this encoding has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and connectors come from ``spark-submit``."""
    startup_settings = {
        "spark.ui.enabled": "false",
        # Recording the Python call site of every expression slows down building wide plans.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        **(settings or {}),
    }
    return configure(
        SparkSession.builder.appName("tillstream")
        .config(map=startup_settings)
        .getOrCreate()
    )


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library defaults to a session without overriding explicit settings."""
    defaults = dict(_DEFAULTS)
    cores = spark.sparkContext.defaultParallelism
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(cores)
        defaults["spark.sql.sources.parallelPartitionDiscovery.parallelism"] = str(
            cores
        )
        # A small batch can span hundreds of partitions, so use every core to open their files.
        defaults["spark.sql.adaptive.coalescePartitions.minPartitionSize"] = "64k"
    else:
        defaults["spark.sql.shuffle.partitions"] = str(max(200, 2 * cores))
        # Spreading a small result over thousands of cores would write thousands of tiny files.
        defaults["spark.sql.adaptive.coalescePartitions.parallelismFirst"] = "false"
    for key, value in filter_unset_settings(spark, defaults).items():
        spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def filter_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of ``settings`` that are not explicitly set on the session."""
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings``, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
