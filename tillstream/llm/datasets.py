"""Read the Parquet tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.session import filter_unset_settings
from tillstream.sources.datasets import dataset_path

# Spark's default batch sizes assume short rows. With full documents, they would use too much
# memory on a small executor.
_BATCH_SIZE_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 * 1024 * 1024),
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all of ``documents``, ``labels``, ``embeddings``, ``pages`` or ``conversations``."""
    for key, value in filter_unset_settings(spark, _BATCH_SIZE_CONF).items():
        spark.conf.set(key, value)
    return spark.read.parquet(dataset_path(spark, data_dir, name).uri)
