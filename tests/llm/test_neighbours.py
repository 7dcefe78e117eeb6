import math

import numpy as np
import pytest

from tests.llm.samples import create_df_with_extra_columns, read_rows
from tillstream.llm import queries
from tillstream.llm.neighbours import PermutationIndex

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(
    vectors: dict[int, list[float]], query_id: int
) -> list[tuple]:
    candidates = [
        (math.dist(vectors[query_id], v), i)
        for i, v in vectors.items()
        if i != query_id
    ]
    return [
        (query_id, rank, i, score)
        for rank, (score, i) in enumerate(sorted(candidates)[:10], 1)
    ]


def recall(
    neighbours: list, vectors: dict[int, list[float]], query_stride: int
) -> float:
    for row in neighbours:
        assert row.score == pytest.approx(
            math.dist(vectors[row.query_id], vectors[row.vec_id]), 1e-12
        )
    ground_truth = {
        (q, i)
        for q in vectors
        if q % query_stride == 0
        for _, _, i, _ in brute_force_neighbours(vectors, q)
    }
    assert len(neighbours) == len(ground_truth)
    return len(ground_truth & {(row.query_id, row.vec_id) for row in neighbours}) / len(
        ground_truth
    )


def test_recall_on_sample_data(spark, data_root):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_rows(data_root / "sf0.1", "embeddings")
    }
    neighbours = queries.nearest_embeddings(spark, str(data_root / "sf0.1")).collect()
    assert recall(neighbours, vectors, 100) >= 0.9


def test_recall_with_dense_cluster_across_shards_and_blocks(spark):
    points = np.random.default_rng(0).normal(size=(9000, 32))
    points[::3] = points[0] + 0.01 * points[::3]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = create_df_with_extra_columns(
        spark, list(vectors.items()), VECTORS_SCHEMA
    )
    neighbours_df = PermutationIndex.build(vectors_df).search(
        vectors_df.filter("vec_id % 200 = 0"), shard_rows=3000, block_rows=16
    )
    assert recall(neighbours_df.collect(), vectors, 200) >= 0.9


@pytest.mark.parametrize("noise", [1e-3, 1e-5])
def test_searches_cluster_exhaustively_when_pivots_cannot_separate_it(spark, noise):
    points = np.random.default_rng(0).normal(size=(9000, 32))
    points[::3] = points[0] + noise * points[::3]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = create_df_with_extra_columns(
        spark, list(vectors.items()), VECTORS_SCHEMA
    )
    neighbours_df = PermutationIndex.build(vectors_df).search(
        vectors_df.filter("vec_id % 300 = 0"), shard_rows=3000
    )
    assert recall(neighbours_df.collect(), vectors, 300) == 1


def test_index_reports_recall_and_applies_top_k_before_shuffle(spark):
    vectors = dict(enumerate(np.random.default_rng(1).normal(size=(3000, 32)).tolist()))
    vectors_df = create_df_with_extra_columns(
        spark, list(vectors.items()), VECTORS_SCHEMA
    )
    coarse_index = PermutationIndex.build(vectors_df, 16, 2)
    queries_df = vectors_df.filter("vec_id % 200 = 0")
    neighbours_df = coarse_index.search(queries_df)
    plan = neighbours_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "Exchange"
        not in plan[plan.index(", Partial") : plan.index("FlatMapCoGroupsInArrow")]
    )
    assert (
        coarse_index.recall(queries_df)
        == recall(neighbours_df.collect(), vectors, 200)
        < 0.9
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_vectors = {
        5: [1.0, 0.0],
        4: [1.0, 0.0],
        3: [0.0, 1.0],
        2: [0.0, -1.0],
        1: [1.0, 0.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 2.0, 3.0],
    ]
    vectors_df = create_df_with_extra_columns(
        spark,
        [
            *valid_vectors.items(),
            (5, valid_vectors[5]),
            (None, [1.0, 1.0]),
            *enumerate(invalid_vectors, 10),
        ],
        VECTORS_SCHEMA,
    )
    neighbours = PermutationIndex.build(vectors_df).search(vectors_df).collect()
    assert sorted(map(tuple, neighbours)) == [
        row
        for q in sorted(valid_vectors)
        for row in brute_force_neighbours(valid_vectors, q)
    ]


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    vectors_df = create_df_with_extra_columns(spark, rows, VECTORS_SCHEMA)
    index = PermutationIndex.build(vectors_df)
    assert (
        index.search(vectors_df).collect()
        == index.search(vectors_df.limit(0)).collect()
        == []
    )
