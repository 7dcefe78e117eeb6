"""Exact prefix filtering to prune document pairs that share only frequent shingles.

Based on Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection". Under a global
ordering, the prefixes of two similar sets must overlap. With rare shingles first, the prefix of a
templated document is its non-boilerplate text, which few other documents share.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline

from tillstream.llm.batches import map_texts
from tillstream.llm.frames import compute_hash_histogram, materialize_df
from tillstream.llm.shingles import hash_shingles

# Number of bins for shingle counts. Collisions can cost time but never cause a missed match.
_HISTOGRAM_BINS = 2**20
_PREFIX_SCHEMA = "array<struct<bucket: bigint, size: bigint, reach: bigint>>"


def build_rare_shingle_postings(
    texts_df: DataFrame, shingle_size: int, threshold: Fraction
) -> DataFrame:
    """Return ``bucket``, ``doc_id`` and set ``size`` for ``(doc_id, text)`` rows that have words.

    Any two texts with a Jaccard similarity of at least ``threshold`` share a bucket.
    """
    counts = compute_hash_histogram(
        texts_df,
        lambda batch: np.hstack(hash_shingles(batch, shingle_size)),
        _HISTOGRAM_BINS,
    )
    log_counts = (4 * np.log2(1 + counts)).astype(np.uint8)

    def extract_prefixes(batch: pa.Array) -> pa.Array:
        prefixes = [
            _select_rare_prefix(hashes, log_counts, threshold)
            for hashes in hash_shingles(batch, shingle_size)
        ]
        entries = pa.StructArray.from_arrays(
            list(np.hstack(prefixes)), ["bucket", "size", "reach"]
        )
        return pa.ListArray.from_arrays(
            np.cumsum([0, *(prefix.shape[1] for prefix in prefixes)]), entries
        )

    postings_df = materialize_df(
        texts_df.select(
            "doc_id", inline(map_texts(extract_prefixes, col("text"), _PREFIX_SCHEMA))
        )
    )
    # The smaller set of a matching pair could also match a set of its own size.
    smaller_sides = postings_df.filter(col("reach") >= col("size")).groupBy("bucket")
    bounds_df = smaller_sides.agg(
        F.min("size").alias("smallest"), F.max("reach").alias("largest")
    )
    within_bounds = (col("reach") >= col("smallest")) & (col("size") <= col("largest"))
    candidates_df = postings_df.join(materialize_df(bounds_df), "bucket").filter(
        within_bounds
    )
    return materialize_df(candidates_df.select("bucket", "doc_id", "size"))


def _select_rare_prefix(
    hashes: np.ndarray, log_counts: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return a three-row array: a set's rarest hashes, its size, and each hash's ``reach``.

    ``reach`` is the size of the largest set that can match this one without sharing a rarer hash.
    """
    size = len(hashes)
    overlaps = np.arange(size, math.ceil(threshold * size) - 1, -1)
    prefix = hashes[
        np.argsort(log_counts[hashes % _HISTOGRAM_BINS], kind="stable")[: len(overlaps)]
    ]
    max_match_sizes = (
        overlaps * (threshold.numerator + threshold.denominator) // threshold.numerator
        - size
    )
    return np.array(
        [prefix.view(np.int64), np.full(len(prefix), size), max_match_sizes]
    )
