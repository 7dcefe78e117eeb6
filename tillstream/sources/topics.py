"""Event topics backed by either Kafka or a Parquet directory.

Both read and write ``MESSAGE_SCHEMA`` rows, so jobs are independent of the backend.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, shiftleft, xxhash64

from tillstream.schema import MESSAGE_SCHEMA, to_ddl
from tillstream.sources.file_streams import file_stream
from tillstream.sources.loads import LoadId, ParquetFolder
from tillstream.sources.paths import StorePath

# Keep row groups small: they can't be split across tasks, and parsing costs far more than reading.
_ROW_GROUP_BYTES = 4 * 1024 * 1024
# A task takes about 100 ms to parse this much compressed JSON.
_JSON_BYTES_PER_TASK = 256 * 1024
# Spark's minimum file split size.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024
_KAFKA_SCHEME = "kafka://"
_KAFKA_PARTITION_BITS = 16


@dataclass(frozen=True)
class FileTopic:
    """A topic backed by a Parquet file or directory. Streams process the oldest files first.

    ``options`` are passed through to the file source. ``maxFilesPerTrigger`` or
    ``maxBytesPerTrigger`` overrides the default micro-batch size limit.
    """

    location: StorePath
    options: Mapping[str, str] = field(default_factory=dict)
    partitions: int = 8

    def read(self) -> DataFrame:
        """Read all messages published so far."""
        reader = self.location.spark.read.schema(to_ddl(MESSAGE_SCHEMA))
        return reader.parquet(self.location.uri, recursiveFileLookup=True)

    def stream(self) -> DataFrame:
        """Stream messages from the beginning of the topic."""
        return file_stream(self.location, MESSAGE_SCHEMA, self.options)

    def append(self, df: DataFrame, load_id: LoadId = None) -> bool:
        """Publish messages, hash-partitioned by key. Idempotent for a given ``load_id``.

        Each partition is a directory rather than a file, so multiple tasks can process a hot key.
        """
        partitioned_df = df.select(
            *MESSAGE_SCHEMA,
            pmod(xxhash64("key"), lit(self.partitions)).alias("partition"),
        )
        writer = partitioned_df.hint("rebalance", "partition").write.partitionBy(
            "partition"
        )
        writer = writer.option("parquet.block.size", _ROW_GROUP_BYTES)
        return ParquetFolder(self.location, 1).add(writer.parquet, load_id)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    ``options`` are passed through to the connector. ``maxOffsetsPerTrigger`` limits the micro-batch
    size, and ``minPartitions`` splits a hot topic partition across multiple tasks.
    """

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def reader_options(self) -> dict[str, str]:
        """Return the source options. By default, a new query starts at the earliest offset."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            **self.options,
        }

    def writer_options(self) -> dict[str, str]:
        """Return the sink options, forwarding only the Kafka client settings from ``options``."""
        client_options = {
            key: value
            for key, value in self.options.items()
            if key.startswith("kafka.")
        }
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **client_options,
        }

    def read(self) -> DataFrame:
        """Read all retained messages."""
        return from_kafka_records(
            self.spark.read.load(format="kafka", **self.reader_options())
        )

    def stream(self) -> DataFrame:
        """Read the topic as a streaming DataFrame."""
        return from_kafka_records(
            self.spark.readStream.load(format="kafka", **self.reader_options())
        )

    def append(self, df: DataFrame, load_id: LoadId = None) -> bool:
        """Publish messages, partitioned by key, and wait for the broker's acknowledgment.

        Spark's Kafka sink is at-least-once, so ``load_id`` cannot prevent duplicates here.
        """
        df.select("key", "value").write.save(format="kafka", **self.writer_options())
        return True


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to ``MESSAGE_SCHEMA``.

    Kafka offsets are unique only within a partition. Encoding the partition in the low bits makes
    ``msg_offset`` unique across the topic while preserving per-key ordering.
    """
    msg_offset = shiftleft("offset", _KAFKA_PARTITION_BITS) + col("partition")
    return records_df.select(
        msg_offset.alias("msg_offset"),
        "key",
        "value",
        col("timestamp").alias("published_at"),
    )


Topic = FileTopic | KafkaTopic


def repartition_for_parsing(
    df: DataFrame, size_bytes: int, partition_col: str
) -> DataFrame:
    """Repartition JSON rows whose source files (``size_bytes`` in total) are too small to split.

    Larger inputs are returned without a shuffle.
    """
    num_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism,
        size_bytes // _JSON_BYTES_PER_TASK,
    )
    num_splits = 1 + size_bytes // _MIN_SPLIT_BYTES
    return (
        df.repartition(num_tasks, partition_col) if num_tasks >= 2 * num_splits else df
    )


def open_topic(spark: SparkSession, uri: str, /, **options: str) -> Topic:
    """Return a Kafka topic for ``kafka://<servers>/<name>``, or a file topic for any other URI."""
    if not uri.startswith(_KAFKA_SCHEME):
        return FileTopic(StorePath(spark, uri), options)
    servers, _, name = uri.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"{uri!r} must have the form {_KAFKA_SCHEME}<servers>/<name>")
    return KafkaTopic(spark, servers, name, options)
