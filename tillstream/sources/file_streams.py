"""The shared streaming file source for all jobs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillstream.schema import to_ddl
from tillstream.sources.paths import StorePath

MAX_FILES = "maxFilesPerTrigger"
MAX_BYTES = "maxBytesPerTrigger"
UNBOUNDED_BATCH_OPTIONS = {MAX_FILES: str(2**31 - 1)}
# Schema of Spark's binaryFile source, which opens a file only if its content is selected.
BINARY_FILE_SCHEMA = {
    "path": "string",
    "modificationTime": "timestamp",
    "length": "bigint",
    "content": "binary",
}
_BATCH_BYTES_PER_CORE = 512 * 1024 * 1024
_DEFAULTS = {
    "recursiveFileLookup": "true",
    # By default Spark skips files a week older than the newest, which can miss restores and copies.
    "maxFileAge": f"{1000 * 365}d",
}


def file_stream(
    location: StorePath,
    schema: Mapping[str, str],
    options: Mapping[str, str] | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream existing and new files under ``location``, oldest first, in bounded micro-batches."""
    spark = location.spark
    options = dict(options or {})
    reader = spark.readStream.options(
        **_DEFAULTS | options | batch_limit_options(spark, options)
    )
    return reader.load(location.uri, file_format, to_ddl(schema))


def batch_limit_options(
    spark: SparkSession, options: Mapping[str, str]
) -> dict[str, str]:
    """Return the configured micro-batch limit, defaulting to a byte limit based on core count."""
    limits = {name: options[name] for name in (MAX_FILES, MAX_BYTES) if name in options}
    return limits or {
        MAX_BYTES: str(spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE)
    }
