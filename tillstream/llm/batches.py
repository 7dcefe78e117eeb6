"""Helpers for the Arrow batches of text that a task works on."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_SLICE_BYTES = 1024 * 1024
_SLICE_ROWS = 2048
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


class Words(NamedTuple):
    """The words of some texts, in order. Work on a word's spelling is done once per spelling."""

    owners: np.ndarray
    """For each word, the number of its text."""
    codes: np.ndarray
    """For each word, its place in ``spellings``."""
    spellings: pa.Array


def map_texts(compute: Callable, texts: Column, result_type: str) -> Column:
    """Apply ``compute`` to Arrow arrays of texts. It returns a list or array, a value per text."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def computed(batch: pa.Array) -> pa.Array:
        parts = [
            pa.array(compute(batch[part]), arrow_type)
            for part in iter_batch_slices(batch)
        ]
        return pa.concat_arrays(parts)

    computed.__name__ = getattr(compute, "__name__", computed.__name__)
    return arrow_udf(computed, spark_type)(texts)


def iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Cut a batch between texts, so that working arrays stay small whatever the batch size."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        stop = min(
            int(np.searchsorted(ends, ends[start] + _SLICE_BYTES)), start + _SLICE_ROWS
        )
        yield slice(start, stop)
        start = stop


def mask_unmatched_texts(pattern: str, texts: pa.Array) -> list[str]:
    """The texts in which an RE2 pattern occurs, and an empty one in the place of each other."""
    occurs = pc.match_substring_regex(texts, pattern).to_pylist()
    return [
        text.as_py() if found else "" for text, found in zip(texts, occurs, strict=True)
    ]


def split_words(texts: pa.Array) -> Words:
    """Split texts at runs of ASCII white space."""
    lists = pc.ascii_split_whitespace(texts)
    encoded = lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    filled = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
    return Words(
        lists.value_parent_indices().to_numpy()[filled],
        codes[filled],
        encoded.dictionary,
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    raw = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values one to one, so that every bit of a result depends on all bits given."""
    mixed = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    return mixed ^ (mixed >> 31)
