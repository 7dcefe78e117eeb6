"""Approximate nearest neighbours with a permutation index.

Based on Amato and Savino, "Approximate Similarity Search in Metric Spaces using Inverted Files".
Each vector is represented by its nearest pivots, in order, and nearby vectors rank the pivots
similarly. The index is sharded by id, so a dense cluster of vectors is spread across all shards.
Each task processes one shard and one block of queries.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    mode,
    pmod,
    sequence,
    size,
    xxhash64,
)

from tillstream.llm.frames import sample_by_hash, materialize_df
from tillstream.operators.ranking import top_per_group

RERANK_FRACTION = 0.08
_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_SAMPLE_PER_PIVOT = 8
_MATMUL_BATCH_SIZE = 1024
_MIN_CANDIDATES_PER_NEIGHBOUR = 20
# Footrule distances that differ by less than this fraction of their range are treated as ties.
_TIE_TOLERANCE = 0.02


@dataclass(frozen=True)
class PermutationIndex:
    """An index with ``rows`` of ``vec_id``, ``vector`` and ``permutation`` (ranked pivots)."""

    rows: DataFrame
    pivots: np.ndarray
    depth: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        pivot_count: int = 1024,
        depth: int = 128,
        seed: int = 0,
    ) -> "PermutationIndex":
        """Index ``(vec_id, embedding)`` rows, choosing pivots from a sample of 8 x ``pivot_count``.

        Rows with a null id are skipped, as are vectors that are null, zero, contain a null or
        non-finite component or differ from the most common length. Other columns are ignored.
        """
        valid_vectors = _filter_valid_vectors(vectors)
        dimensions = valid_vectors.agg(mode(size("vector"), True)).first()[0] or 0
        valid_vectors = valid_vectors.filter(size("vector") == dimensions)
        sample = sample_by_hash(
            valid_vectors, "vec_id", _SAMPLE_PER_PIVOT * pivot_count
        ).toArrow()
        pivots = _select_pivots(
            _to_matrix(sample["vector"], dimensions), pivot_count, seed
        )
        depth = min(depth, len(pivots))
        return cls(
            materialize_df(_with_permutation(valid_vectors, pivots, depth)),
            pivots,
            depth,
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        rerank_fraction: float = RERANK_FRACTION,
        shard_rows: int = 8192,
        block_rows: int = 4096,
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score``, the exact Euclidean distance.

        Each shard ranks its rows by footrule distance, then reranks the top ``rerank_fraction``
        and any ties or near ties at the cutoff. A cluster of near-duplicates has similar
        permutations, so it is reranked in full. A fraction of 1 makes the search exact.

        Each query returns up to ``k`` of the nearest neighbours found, excluding its own id. Ties
        go to the smaller id, and a duplicate id counts once, with its minimum distance. Queries
        that would be invalid for indexing return no rows.
        """
        dimensions = self.pivots.shape[1]
        pivot_count = len(self.pivots)
        depth = self.depth
        valid_queries = _filter_valid_vectors(queries).filter(
            size("vector") == dimensions
        )
        encoded_queries = materialize_df(
            _with_permutation(valid_queries, self.pivots, depth)
        )
        shard_count = max(1, math.ceil(self.rows.count() / shard_rows))
        block_count = max(1, math.ceil(encoded_queries.count() / block_rows))
        tolerance = _TIE_TOLERANCE * depth * (depth + 1)

        def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
            shard = shard.sort_by("vec_id")
            ids = shard["vec_id"].to_numpy()
            vectors = _to_matrix(shard["vector"], dimensions)
            inverted_index = _InvertedIndex(
                _to_matrix(shard["permutation"], depth), pivot_count
            )
            candidate_count = max(
                math.ceil(rerank_fraction * len(ids)), _MIN_CANDIDATES_PER_NEIGHBOUR * k
            )
            shard_hits = {"query_id": [], "vec_id": [], "score": []}
            for query_id, vector, permutation in zip(
                query_block["vec_id"].to_numpy(),
                _to_matrix(query_block["vector"], dimensions),
                _to_matrix(query_block["permutation"], depth),
                strict=True,
            ):
                candidates = _top_k_indices(
                    inverted_index.footrule_distances(permutation),
                    candidate_count,
                    tolerance,
                )
                candidates = candidates[ids[candidates] != query_id]
                distances = np.sqrt(np.square(vectors[candidates] - vector).sum(axis=1))
                nearest = np.lexsort((candidates, distances))
                nearest = nearest[
                    np.sort(np.unique(ids[candidates[nearest]], return_index=True)[1])[
                        :k
                    ]
                ]
                shard_hits["query_id"] += [query_id] * len(nearest)
                shard_hits["vec_id"] += ids[candidates[nearest]].tolist()
                shard_hits["score"] += distances[nearest].tolist()
            # Rows with the same id share a shard or a block, so no pair recurs in another task.
            pairs = pa.table(shard_hits, _HITS_SCHEMA).group_by(
                ["query_id", "vec_id"], use_threads=False
            )
            return pairs.aggregate([("score", "min")]).rename_columns(
                {"score_min": "score"}
            )

        sharded = self.rows.withColumn("shard", _hash_partition_id(shard_count))
        shard_side = sharded.withColumn("block", _explode_partition_ids(block_count))
        query_side = encoded_queries.withColumn(
            "shard", _explode_partition_ids(shard_count)
        ).withColumn("block", _hash_partition_id(block_count))
        hits = (
            shard_side.groupBy("shard", "block")
            .cogroup(query_side.groupBy("shard", "block"))
            .applyInArrow(search_shard, "query_id bigint, vec_id bigint, score double")
        )
        ranked = top_per_group(
            hits, ["query_id"], [col("score"), col("vec_id")], k, "rank"
        )
        return ranked.select("query_id", "rank", "vec_id", "score")

    def recall(
        self, queries: DataFrame, k: int = 10, rerank_fraction: float = RERANK_FRACTION
    ) -> float:
        """Return recall@k against an exact search, or 1 if there are no true neighbours.

        Each query is compared with every row; a few hundred queries are enough for tuning.
        """
        approximate_hits = self.search(queries, k, rerank_fraction).withColumn(
            "is_found", lit(1)
        )
        joined = self.search(queries, k, 1.0).join(
            approximate_hits, ["query_id", "vec_id"], "left"
        )
        hit_count, expected_count = joined.agg(count("is_found"), count("*")).first()
        return hit_count / expected_count if expected_count else 1.0


class _InvertedIndex:
    """Maps each pivot to the shard rows that list it and its position in their permutations."""

    def __init__(self, permutations: np.ndarray, pivot_count: int):
        self._size, self._depth = permutations.shape
        by_pivot = np.argsort(permutations, axis=None, kind="stable")
        split_offsets = np.cumsum(
            np.bincount(permutations.ravel(), minlength=pivot_count)
        )[:-1]
        self._rows = np.split(by_pivot // self._depth, split_offsets)
        self._places = np.split(by_pivot % self._depth, split_offsets)

    def footrule_distances(self, permutation: np.ndarray) -> np.ndarray:
        """Return Spearman's footrule distance to every row, ranking missing pivots at ``depth``.

        Each row starts at the distance between disjoint lists, and each shared pivot reduces it.
        """
        rows = np.concatenate([self._rows[pivot] for pivot in permutation])
        max_ranks = [
            np.maximum(self._places[pivot], rank)
            for rank, pivot in enumerate(permutation)
        ]
        reductions = np.bincount(
            rows, 2 * (self._depth - np.concatenate(max_ranks)), self._size
        )
        return self._depth * (self._depth + 1) - reductions


def _top_k_indices(distances: np.ndarray, k: int, tolerance: float) -> np.ndarray:
    """Return indices of the ``k`` smallest distances and any within ``tolerance`` of the cutoff."""
    cutoff_index = min(k, len(distances)) - 1
    if cutoff_index < 0:
        return np.arange(0)
    return np.flatnonzero(
        distances <= np.partition(distances, cutoff_index)[cutoff_index] + tolerance
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_vectors = vectors.select(
        col("vec_id").cast("bigint"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda x: F.abs(x) < math.inf)
    return typed_vectors.filter(
        isnotnull("vec_id") & is_finite & exists("vector", lambda x: x != 0)
    )


def _select_pivots(sample: np.ndarray, pivot_count: int, seed: int) -> np.ndarray:
    """Select pivots with k-means++ seeding, so that a dense cluster contributes only a few."""
    rng = np.random.default_rng(seed)
    pivot_indices = []
    scaled = sample / np.abs(sample).max(initial=1.0)
    weights = np.ones(len(sample))
    while len(pivot_indices) < pivot_count and weights.any():
        pivot_indices.append(rng.choice(len(sample), p=weights / weights.sum()))
        squared_distances = np.square(scaled - scaled[pivot_indices[-1]]).sum(axis=1)
        weights = (
            np.minimum(weights, squared_distances)
            if len(pivot_indices) > 1
            else squared_distances
        )
    return sample[pivot_indices]


def _with_permutation(df: DataFrame, pivots: np.ndarray, depth: int) -> DataFrame:
    @arrow_udf("array<int>")
    def find_nearest_pivots(vectors: pa.Array) -> pa.Array:
        matrix = _to_matrix(vectors, pivots.shape[1])
        half_squared_norms = np.square(pivots).sum(axis=1) / 2
        batches = np.array_split(matrix, 1 + len(matrix) // _MATMUL_BATCH_SIZE)
        permutations = [
            np.argsort(half_squared_norms - batch @ pivots.T)[:, :depth].ravel()
            for batch in batches
        ]
        pivot_ids = np.concatenate(permutations).astype(np.int32)
        return pa.ListArray.from_arrays(np.arange(len(matrix) + 1) * depth, pivot_ids)

    return df.withColumn("permutation", find_nearest_pivots("vector"))


def _to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    combined = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return combined.flatten().to_numpy().reshape(len(combined), width)


def _hash_partition_id(partition_count: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(partition_count)).cast("int")


def _explode_partition_ids(partition_count: int) -> Column:
    return explode(sequence(lit(0), lit(partition_count - 1)))
