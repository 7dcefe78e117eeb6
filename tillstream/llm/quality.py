"""Document quality classification by importance resampling.

Based on Xie et al., "Data Selection for Language Models via Importance Resampling". One
bag-of-n-grams model is fitted to the target text and another to all raw text. Each document is
weighted by its likelihood ratio, then sampled without replacement using the Gumbel top-k trick.
"""

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, log, shiftright

from tillstream.llm.batches import hash_strings, map_texts, mix64, split_words
from tillstream.llm.frames import (
    compute_hash_histogram,
    sample_labels,
    text_of,
    deterministic_uniform,
    materialize_df,
)

NUM_BUCKETS = 2**16
# Weights are normalized to a passage of this many words to avoid length bias.
PASSAGE_WORDS = 128
# Additive smoothing for both counts of a bucket. Shrinks the ratio of rare n-grams towards 1.
_PSEUDO_COUNT = 20.0
# Sampling keys are fixed-point integers with this bit width and resolution.
_KEY_BITS, _KEY_STEP = 48, 2.0**-32
_RADIX_BITS = 12


@dataclass(frozen=True)
class ResamplingConfig:
    """Settings for sampling ``keep`` documents, fitting on at most ``max_labelled`` labels.

    ``keep`` defaults to the number of documents above the weight threshold that best separates the
    labelled documents, or to all of them if the labels don't include both classes.
    """

    keep: int | None = None
    max_labelled: int = 100_000
    seed: int = 0


def classify_quality(
    docs: DataFrame, labels: DataFrame, config: ResamplingConfig = ResamplingConfig()
) -> DataFrame:
    """Add or replace ``log_weight`` and ``kept`` in rows of ``(doc_id, text)``.

    The target model is fitted to the sampled documents with ``quality`` 1 in ``labels``, and the
    raw model to all documents. Texts are neither truncated nor shuffled.

    A text that is null or has no words gets a null weight and is never kept. Rows with the same id
    and text get the same noise, and all ties at the cutoff are kept. Rows with a null id are
    weighted like any other. Other columns pass through; empty input yields empty output.
    """
    weight, is_selected = _fit(docs, labels, config)
    return docs.withColumns({"log_weight": weight, "kept": is_selected})


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, config: ResamplingConfig = ResamplingConfig()
) -> DataFrame:
    """Filter ``docs`` to the rows that ``classify_quality`` keeps, leaving them unchanged."""
    return docs.filter(_fit(docs, labels, config)[1])


def _fit(
    docs: DataFrame, labels: DataFrame, config: ResamplingConfig
) -> tuple[Column, Column]:
    """Fit the models and return log weight and selection expressions over id and text."""
    texts_df = docs.select("doc_id", "text")
    sampled_labels_df = sample_labels(labels, "quality", config.max_labelled)
    target_df = texts_df.join(sampled_labels_df, "doc_id").filter("label")
    weight = log_weight(
        text_of("text"),
        compute_log_ratios(count_ngrams(target_df), count_ngrams(texts_df)),
    )
    gumbel_noise = -log(-log(deterministic_uniform(lit(config.seed), "doc_id", "text")))
    sample_key = floor((weight + gumbel_noise) / _KEY_STEP) + 2 ** (_KEY_BITS - 1)

    scored_df = materialize_df(
        texts_df.select(
            "doc_id", weight.alias("log_weight"), sample_key.alias("sample_key")
        )
    )
    keys_df = scored_df.dropna(subset="sample_key")
    sample_size = config.keep
    if sample_size is None:
        sample_size = keys_df.filter(
            col("log_weight") > _find_best_threshold(keys_df, sampled_labels_df)
        ).count()
    return weight, coalesce(
        sample_key >= _kth_highest_key(keys_df, sample_size), lit(False)
    )


def count_ngrams(docs: DataFrame) -> np.ndarray:
    """Count n-grams per hash bucket across all texts."""
    return compute_hash_histogram(
        docs, lambda texts: _hash_ngrams(texts)[1], NUM_BUCKETS
    )


def compute_log_ratios(target_counts: np.ndarray, raw_counts: np.ndarray) -> np.ndarray:
    """Return the smoothed log ratio of target to raw probability for each bucket."""
    expected_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    return np.log((target_counts + _PSEUDO_COUNT) / (expected_counts + _PSEUDO_COUNT))


def log_weight(text: Column, log_ratios: np.ndarray) -> Column:
    """Return a text's log importance weight per passage, or null if it has no words."""

    def compute_weights(texts: pa.Array) -> pa.Array:
        row_indices, buckets = _hash_ngrams(texts)
        word_counts = np.bincount(row_indices, minlength=len(texts))
        totals = np.bincount(row_indices, log_ratios[buckets].sum(axis=0), len(texts))
        return pa.array(
            totals * PASSAGE_WORDS / np.maximum(word_counts, 1), mask=word_counts == 0
        )

    return map_texts(compute_weights, text, "double")


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's row index and its unigram, bigram and word-shape bigram buckets."""
    row_indices, codes, vocabulary = split_words(texts)
    stripped = pc.utf8_trim(vocabulary, string.punctuation)
    has_previous = np.diff(row_indices, prepend=-1) == 0

    def lag(values: np.ndarray) -> np.ndarray:
        return np.roll(values, 1) * has_previous

    terms = hash_strings(pc.utf8_lower(stripped))[codes]
    shapes = 2 * _encode_word_shapes(vocabulary, stripped)[codes] + (
        terms == lag(terms)
    )
    ngrams = [terms, mix64(lag(terms) + 1) + terms, mix64(lag(shapes) + 1) + shapes]
    return row_indices, (np.array(ngrams) & (NUM_BUCKETS - 1)).view(np.int64)


def _encode_word_shapes(words: pa.Array, stripped: pa.Array) -> np.ndarray:
    """Encode each word's length bucket, surrounding punctuation and case as an integer."""
    lengths = pc.utf8_length(stripped).to_numpy()
    punctuation_counts = np.minimum(pc.utf8_length(words).to_numpy() - lengths, 3)
    shapes = (
        4 * np.searchsorted([0, 1, 5, 25], lengths, side="right") + punctuation_counts
    )
    for predicate in (pc.utf8_is_alpha, pc.utf8_is_lower, pc.utf8_is_title):
        shapes = 2 * shapes + predicate(stripped).to_numpy(zero_copy_only=False)
    return shapes.astype(np.uint64)


def _find_best_threshold(keys_df: DataFrame, labels: DataFrame) -> float:
    """Return the log weight threshold that misclassifies the fewest labelled documents."""
    weight = F.max("log_weight").alias("weight")
    sample = (
        keys_df.join(labels, "doc_id").groupBy("doc_id", "label").agg(weight).toArrow()
    )
    weights, weight_indices = np.unique(
        sample["weight"].to_numpy(), return_inverse=True
    )
    is_positive = sample["label"].to_numpy()
    if len(weights) < 2 or is_positive.all() or not is_positive.any():
        return -math.inf
    error_deltas = np.cumsum(np.bincount(weight_indices, np.where(is_positive, 1, -1)))[
        :-1
    ]
    best = int(np.argmin(error_deltas))
    return (
        float(weights[best : best + 2].mean()) if error_deltas[best] < 0 else -math.inf
    )


def _kth_highest_key(keys_df: DataFrame, k: int) -> int:
    """Radix-select the k-th highest key from small histograms, without sorting or collecting keys."""
    if k <= 0:
        return 2**_KEY_BITS
    prefix = 0
    for shift in reversed(range(0, _KEY_BITS, _RADIX_BITS)):
        candidates_df = keys_df.filter(
            shiftright("sample_key", shift + _RADIX_BITS) == prefix
        )
        histogram = (
            candidates_df.groupBy(shiftright("sample_key", shift)).count().collect()
        )
        for prefix, count in sorted(histogram, reverse=True):
            if count >= k:
                break
            k -= count
        else:
            return 0
    return prefix
