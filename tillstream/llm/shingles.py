"""Word shingle sets: hashed for sketching, and exact for verifying candidate pairs.

Texts are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than the shingle
size yields a single shingle containing all its words. A text without words yields none.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstream.llm.batches import hash_strings, mix64, split_words

_MATMUL_BATCH_SIZE = 4096


def hash_shingles(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles."""
    words = split_words(pc.ascii_lower(texts))
    word_counts = np.bincount(words.owners, minlength=len(texts))
    ends = np.cumsum(word_counts)
    words_remaining = ends[words.owners] - np.arange(len(words.owners))
    shingles = word_hashes = hash_strings(words.spellings)[words.codes]
    for offset in range(1, shingle_size):
        extended = mix64(shingles) + np.roll(word_hashes, -offset)
        shingles = np.where(words_remaining > offset, extended, shingles)
    starts = ends - word_counts
    stops = np.maximum(ends - shingle_size + 1, starts + (word_counts > 0))
    return [
        _sorted_unique(shingles[start:stop])
        for start, stop in zip(starts, stops, strict=True)
    ]


def shingle_set(text: str, shingle_size: int) -> set[tuple[bytes, ...]]:
    """Return a text's distinct shingles as tuples of words, without hashing."""
    words = text.encode().lower().split()
    return set(
        zip(
            *(words[start:] for start in range(min(shingle_size, len(words)))),
            strict=False
        )
    )


def intersection_sizes(sets: Sequence[set]) -> np.ndarray:
    """Return pairwise intersection sizes for a bounded number of sets, set sizes on the diagonal."""
    member_to_id: dict = {}
    member_ids = np.array(
        [
            member_to_id.setdefault(m, len(member_to_id))
            for members in sets
            for m in members
        ],
        int,
    )
    sizes = [len(members) for members in sets]
    is_shared = np.bincount(member_ids) > 1
    rows = np.repeat(np.arange(len(sets)), sizes)[is_shared[member_ids]]
    columns = (np.cumsum(is_shared) - 1)[member_ids[is_shared[member_ids]]]

    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    column_count = int(is_shared.sum())
    for start in range(0, column_count, _MATMUL_BATCH_SIZE):
        stop = min(start + _MATMUL_BATCH_SIZE, column_count)
        in_batch = (columns >= start) & (columns < stop)
        incidence = np.zeros((len(sets), stop - start), np.float32)
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(overlaps, sizes)
    return overlaps


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
