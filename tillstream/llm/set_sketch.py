"""SetSketch, based on Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog".

Each element generates an exponentially distributed value for every register. A register stores the
minimum, quantized to a power of ``BASE`` so that it fits in 16 bits. The probability that two sets
have an equal register approximates their Jaccard similarity, and the sketch of a union is the
register-wise maximum of the sketches.
"""

from typing import NamedTuple

import numpy as np

from tillstream.llm.batches import GOLDEN_GAMMA, mix64

BASE = 1.001
RATE = 20.0
REGISTER_DTYPE = np.dtype("<u2")
_INDEX_BITS = 24
_MAX_DRAWS_PER_BATCH = 64
# Five standard deviations: the false negative rate at the threshold is below one in a million.
_LOG_LIKELIHOOD_MARGIN = 5.0**2 / 2


def sketch_sets(sets: list[np.ndarray], num_registers: int) -> np.ndarray:
    """Return a row of registers for each array of 64-bit hashes. An empty set yields zeros.

    Each element draws ascending values with exponential spacings and assigns each to a random
    register. It stops once it cannot lower any register's minimum, so the cost is roughly
    ``n + num_registers * log(num_registers)``.
    """
    elements = np.concatenate(sets)
    set_indices = np.repeat(np.arange(len(sets)), [len(hashes) for hashes in sets])
    minima = np.full((len(sets), num_registers), np.inf)
    last_values = np.zeros(len(elements))
    num_drawn = 0
    while len(elements):
        batch_size = min(1 + num_drawn // 4, _MAX_DRAWS_PER_BATCH)
        steps = np.arange(num_drawn + 1, num_drawn + batch_size + 1, dtype=np.uint64)[
            :, None
        ]
        bits = mix64(elements + steps * GOLDEN_GAMMA)
        uniform = ((bits >> _INDEX_BITS).view(np.int64) + 0.5) / 2.0 ** (
            64 - _INDEX_BITS
        )
        values = last_values - np.cumsum(np.log(uniform), axis=0) / (
            num_registers * RATE
        )
        register_indices = (bits & (2**_INDEX_BITS - 1)).view(
            np.int64
        ) * num_registers >> _INDEX_BITS
        np.minimum.at(
            minima.reshape(-1),
            (set_indices * num_registers + register_indices).ravel(),
            values.ravel(),
        )
        is_active = values[-1] < minima.max(axis=1)[set_indices]
        elements = elements[is_active]
        set_indices = set_indices[is_active]
        last_values = values[-1][is_active]
        num_drawn += batch_size
    levels = np.floor(1 - np.log(minima) / np.log(BASE))
    return np.clip(levels, 0, np.iinfo(REGISTER_DTYPE).max).astype(REGISTER_DTYPE)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sketched sets."""
    return np.maximum(left, right)


class SketchComparison(NamedTuple):
    """Sufficient statistics for estimating the similarity of pairs of non-empty sketched sets.

    Let ``u`` and ``v`` be the two set sizes as fractions of their sum. A register of the first set
    is higher with probability ``u - vJ``, lower with ``v - uJ`` and equal with ``J``. This is the
    limit as the base approaches 1; the approximation error for ``BASE`` is below 0.1%.
    """

    higher: np.ndarray
    lower: np.ndarray
    equal: np.ndarray
    u: np.ndarray
    v: np.ndarray

    def estimate(self) -> np.ndarray:
        """Return the maximum likelihood estimate of the Jaccard similarity."""
        higher, lower, equal, u, v = self
        u_term = u * u * (equal + lower)
        v_term = v * v * (equal + higher)
        root = np.sqrt((u_term - v_term) ** 2 + 4 * higher * lower * (u * v) ** 2)
        return (u_term + v_term - root) / (2 * (higher + lower + equal) * u * v)

    def may_reach(self, threshold: float) -> np.ndarray:
        """Return which pairs pass the size filter and likelihood-ratio test for ``threshold``."""
        mle = self.estimate()
        log_ratio = self._log_likelihood(mle) - self._log_likelihood(
            np.maximum(mle, threshold)
        )
        sizes_compatible = (
            np.minimum(self.u, self.v) >= threshold * np.maximum(self.u, self.v) - 1e-12
        )
        return sizes_compatible & (log_ratio <= _LOG_LIKELIHOOD_MARGIN)

    def _log_likelihood(self, similarity: np.ndarray) -> np.ndarray:
        higher, lower, equal, u, v = self
        probs = np.maximum([u - v * similarity, v - u * similarity, similarity], 1e-300)
        return (np.array([higher, lower, equal]) * np.log(probs)).sum(axis=0)


def compare_sketches(
    left: np.ndarray, left_sizes: np.ndarray, right: np.ndarray, right_sizes: np.ndarray
) -> SketchComparison:
    """Compare sketches row by row, given the exact sizes of their sets."""
    higher = np.count_nonzero(left > right, axis=1)
    lower = np.count_nonzero(left < right, axis=1)
    left_fraction = left_sizes / (left_sizes + right_sizes)
    return SketchComparison(
        higher, lower, left.shape[1] - higher - lower, left_fraction, 1 - left_fraction
    )
