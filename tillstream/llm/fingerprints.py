"""Lempel-Ziv phrase fingerprints.

See Raff and Nicholas, "An Alternative to NCD for Large Sequences, Lempel-Ziv Jaccard Distance".
A text is parsed into the phrases that a dictionary compressor would learn from it. Texts that
compress well together share phrases, and a bottom-k MinHash sketch estimates the overlap.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf

from tillstream.llm.frames import text_of

SIGNATURE_SIZE = 256
_HASH_DTYPE = np.dtype(">u4")


def with_fingerprints(docs: DataFrame, size: int = SIGNATURE_SIZE) -> DataFrame:
    """Add or replace the ``fingerprint`` column, computed per row without a shuffle.

    Other columns, nulls and duplicate rows are preserved. Empty input returns an empty result.
    """
    return docs.withColumn("fingerprint", phrase_fingerprint("text", size))


def phrase_fingerprint(text: Column | str, size: int = SIGNATURE_SIZE) -> Column:
    """Return the ``size`` smallest 32-bit phrase hashes of the full text, ascending, as hex.

    Identical texts have identical fingerprints. Null or empty text returns the empty string.
    """
    return phrase_fingerprints([text], size)[0]


def phrase_fingerprints(
    texts: Sequence[Column | str], size: int = SIGNATURE_SIZE
) -> Column:
    """Return an array of fingerprints, one per text. Duplicates within a batch are parsed once."""

    @arrow_udf("array<string>")
    def fingerprint(rows: pa.Array) -> pa.Array:
        encoded = rows.flatten().dictionary_encode()
        signatures = [
            _compute_signature(lempel_ziv_phrases(text.as_py()), size)
            for text in encoded.dictionary
        ]
        flat_signatures = pa.array(signatures, pa.string()).take(encoded.indices)
        return pa.ListArray.from_arrays(
            np.arange(len(rows) + 1) * num_columns, flat_signatures
        )

    num_columns = len(texts)
    return fingerprint(array(*map(text_of, texts)))


def fingerprint_similarity(
    left: Column | str, right: Column | str, size: int = SIGNATURE_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two phrase sets from fingerprints of the same ``size``.

    The result is exact if the union has at most ``size`` phrases. Null is treated as the
    fingerprint of an empty text, which has similarity 1 to itself and 0 to all others.
    """

    @arrow_udf("double")
    def estimate_similarity(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        pairs = zip(left_batch.to_pylist(), right_batch.to_pylist(), strict=True)
        return pa.array([_estimate_jaccard(a, b, size) for a, b in pairs], pa.float64())

    return estimate_similarity(text_of(left), text_of(right))


def lempel_ziv_phrases(text: str) -> set[str]:
    """Build the LZ78 dictionary of a text: each phrase is the shortest unseen next substring."""
    phrases, phrase = set(), ""
    for character in text:
        phrase += character
        if phrase not in phrases:
            phrases.add(phrase)
            phrase = ""
    return phrases


def _compute_signature(phrases: set[str], size: int) -> str:
    encoded = map(str.encode, phrases)
    hashes = np.sort(
        np.fromiter(map(xxhash.xxh32_intdigest, encoded), np.int64, len(phrases))
    )
    return (
        hashes[np.diff(hashes, prepend=-1) > 0][:size]
        .astype(_HASH_DTYPE)
        .tobytes()
        .hex()
    )


def _estimate_jaccard(left: str, right: str, size: int) -> float:
    """Return the fraction of the union's smallest hashes (a uniform sample) found on both sides."""
    _, counts = np.unique(
        np.frombuffer(bytes.fromhex(left + right), _HASH_DTYPE), return_counts=True
    )
    return float((counts[:size] == 2).mean()) if len(counts) else 1.0
