"""DataFrame helpers shared by several operators."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from tillstream.llm.batches import iter_batch_slices
from tillstream.session import overriding
from tillstream.sources.paths import StorePath
from tillstream.sources.scratch import freeing_scratch, materialize, scratch_folder

_WRITE_CONF = {
    # Materializing truncates the lineage, so upstream shuffle files will never be read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}
_RANDOM_BITS = 52
# Bitmaps are sized at one 64-bit word per key, capped at 16 MiB.
_MAX_BITMAP_WORDS = 2**21


def materialize_df(df: DataFrame, folder: StorePath | None = None) -> DataFrame:
    """Write ``df`` to shared scratch storage, clean up its shuffle files and read it back."""
    with overriding(df.sparkSession, _WRITE_CONF):
        return materialize(df, folder)


def materialize_and_clean_up(
    compute: Callable[[], DataFrame], spark: SparkSession
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate tables it wrote."""
    folder = scratch_folder(spark, "result")
    with freeing_scratch():
        return materialize_df(compute(), folder)


def text_of(column: Column | str) -> Column:
    """Normalize a text column, replacing null with the empty string and bad UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def deterministic_uniform(*columns: Column | str) -> Column:
    """Return a pseudorandom number strictly between 0 and 1 that is stable across retries."""
    return (
        shiftrightunsigned(xxhash64(*columns), 64 - _RANDOM_BITS) + 0.5
    ) / 2.0**_RANDOM_BITS


def sample_by_hash(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Return the ``limit`` rows with the lowest hash of ``key``, or all rows if there are fewer."""
    # Prefilter so the number of rows that tasks send to the final merge stays near the limit.
    fraction = (2 * limit + 100) / max(df.count(), 1)
    return (
        df.filter(deterministic_uniform(key) < fraction)
        .orderBy(deterministic_uniform(key))
        .limit(limit)
    )


def build_bitmap_filter(keys: DataFrame, key: str) -> Column:
    """Build a predicate that tests whether ``key`` is in ``keys``, using a bitmap of hashes.

    It has a few false positives and no false negatives. Applied before an exact join, it avoids
    shuffling most unmatched rows.
    """
    size = min(keys.count() + 1, _MAX_BITMAP_WORDS)
    hashed = xxhash64(key)
    word_index = pmod(shiftright(hashed, 6), lit(size)).alias("word")
    mask = call_function(
        "shiftleft", lit(1).cast("bigint"), hashed.bitwiseAND(63).cast("int")
    )
    nonzero_words = keys.groupBy(word_index).agg(bit_or(mask).alias("bits")).toArrow()
    bitmap = np.zeros(size, np.int64)
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()

    @arrow_udf("boolean")
    def is_bit_set(word_indices: pa.Array, masks: pa.Array) -> pa.Array:
        return pa.array(bitmap[word_indices.to_numpy()] & masks.to_numpy() != 0)

    return is_bit_set(word_index, mask)


def compute_hash_histogram(
    docs: DataFrame, hash_func: Callable[[pa.Array], np.ndarray], num_buckets: int
) -> np.ndarray:
    """Count the hashes of the ``text`` column per bucket, pre-aggregating within each task."""

    def count_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets, np.int64)
        for batch in batches:
            for rows in iter_batch_slices(batch["text"]):
                np.add.at(
                    counts, hash_func(batch["text"][rows]).ravel() % num_buckets, 1
                )
        yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts = docs.select(text_of("text").alias("text")).mapInArrow(
        count_hashes, "cell long, n long"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(totals["cell"].to_numpy(), totals["n"].to_numpy(), num_buckets)


def sample_labels(labels: DataFrame, label_col: str, limit: int) -> DataFrame:
    """Sample up to ``limit`` rows of ``doc_id`` and boolean ``label``, with a broadcast hint.

    Rows with a null id or label are dropped. If a document's labels conflict, 1 takes precedence.
    """
    non_null = labels.select(
        "doc_id", (col(label_col).cast("int") == 1).alias("label")
    ).dropna()
    deduplicated = non_null.groupBy("doc_id").agg(F.max("label").alias("label"))
    return broadcast(materialize_df(sample_by_hash(deduplicated, "doc_id", limit)))
