import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.samples import (
    assert_extra_columns_unchanged,
    assert_matches_sql,
    create_df_with_extra_columns,
    generate_text,
)
from tillstream.llm import queries
from tillstream.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tillstream.llm.rare_shingles import build_rare_shingle_postings
from tillstream.llm.set_sketch import compare_sketches, merge, sketch_sets
from tillstream.llm.shingles import shingle_set


def brute_force_clusters(rows: list[tuple], shingle_size: int) -> list[tuple]:
    def extract_shingles(text):
        words = re.findall(
            r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        )
        starts = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
        return {tuple(words[start : start + shingle_size]) for start in starts}

    shingle_sets = {doc_id: extract_shingles(text) for doc_id, text in rows}
    cluster_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for (a, x), (b, y) in itertools.combinations(shingle_sets.items(), 2):
        if (
            x
            and cluster_ids[a] != cluster_ids[b]
            and 100 * len(x & y) >= 80 * len(x | y)
        ):
            low, high = sorted([cluster_ids[a], cluster_ids[b]])
            cluster_ids = {
                doc_id: low if root == high else root
                for doc_id, root in cluster_ids.items()
            }
    return sorted(
        (i, len(shingle_sets[i]), cluster_ids[i], cluster_ids[i] == i) for i, _ in rows
    )


def apply_random_edits(text: str, rng: random.Random, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


@pytest.mark.parametrize(
    "likeness", [SimilarityConfig(2, block_documents=16), SimilarityConfig(5)]
)
def test_clusters_match_brute_force(spark, likeness):
    rng = random.Random(5)
    base_text = generate_text(1, 80)
    long_text_words = generate_text(2, 400).split()
    variants = [
        apply_random_edits(base_text, rng, rng.randint(0, 7)) for _ in range(250)
    ]
    sliding_windows = [
        " ".join(long_text_words[start : start + 60]) for start in range(0, 200, 5)
    ]
    shared_prefix_texts = [
        f"{generate_text(3, 60)} {generate_text(100 + n, n)}" for n in range(40)
    ]
    numeric_texts = [" ".join(map(str, range(count))) for count in (64, 81, 101)]
    edge_cases = [
        None,
        "",
        " \n",
        " \n",
        "One",
        "oNE",
        "É",
        "é",
        "a\xa0b",
        "a b",
        "a\x0bb",
        "a b a b a",
    ]
    texts = (
        variants
        + sliding_windows
        + shared_prefix_texts
        + numeric_texts
        + edge_cases
        + [generate_text(4, 60_000), generate_text(4, 59_000)]
    )
    rng.shuffle(texts)
    rows = [(3 * i - 50, text) for i, text in enumerate(texts)]
    rows += rows[:5]

    actual = cluster_near_duplicates(
        create_df_with_extra_columns(spark, rows), likeness
    ).collect()
    assert sorted(map(tuple, actual)) == brute_force_clusters(
        rows, likeness.shingle_words
    )


def make_templated_text(text_id: int, num_unique_words: int) -> str:
    """Return a shared 61-word template followed by words unique to ``text_id``."""
    return " ".join(
        [*map(str, range(61)), *(f"own{text_id}.{i}" for i in range(num_unique_words))]
    )


def test_finds_near_duplicates_among_templated_documents(spark):
    templated_texts = [make_templated_text(n, 5 + n % 20) for n in range(300)]
    near_duplicates = [make_templated_text(n, 3 + n % 20) for n in range(0, 300, 7)]
    rows = list(enumerate(templated_texts + near_duplicates))
    actual = cluster_near_duplicates(
        create_df_with_extra_columns(spark, rows),
        SimilarityConfig(2, block_documents=8),
    ).collect()
    assert sorted(map(tuple, actual)) == brute_force_clusters(rows, 2)


def test_similar_texts_share_a_rare_shingle(spark):
    rng = random.Random(6)
    texts = [
        " ".join(rng.choices("abcdefghijkl", k=rng.randint(1, 25))) for _ in range(300)
    ]
    postings_df = build_rare_shingle_postings(
        create_df_with_extra_columns(spark, list(enumerate(texts))),
        1,
        SimilarityConfig().least,
    )
    buckets = defaultdict(set)
    for row in postings_df.collect():
        buckets[row.doc_id].add(row.bucket)
    pairs = itertools.combinations(enumerate(shingle_set(text, 1) for text in texts), 2)
    similar_pairs = [
        (a, b) for (a, x), (b, y) in pairs if 5 * len(x & y) >= 4 * len(x | y)
    ]
    assert len(similar_pairs) > 1000 and all(
        buckets[a] & buckets[b] for a, b in similar_pairs
    )


def test_shared_template_does_not_cause_bucket_skew(spark):
    docs_df = create_df_with_extra_columns(
        spark, [(n, make_templated_text(n, 8 + n % 30)) for n in range(2000)]
    )
    postings = build_rare_shingle_postings(
        docs_df, 2, SimilarityConfig().least
    ).collect()
    # Allow for collisions: a few unique shingles share a frequency counter with a template shingle.
    assert max(Counter(row.bucket for row in postings).values()) <= 3


def test_clusters_match_sql_spec_on_sample_data(spark, data_root):
    assert_matches_sql(queries.duplicate_classes, spark, data_root / "sf0.01")


def test_deduplication_keeps_one_row_per_cluster(spark):
    text_a = generate_text(1, 50)
    text_b = generate_text(2, 50)
    rows = [
        (1, text_a),
        (1, text_a),
        (2, text_a),
        (2, text_b),
        (3, text_b),
        (None, text_a),
        (4, None),
        (5, None),
    ]
    deduplicated = drop_near_duplicates(
        create_df_with_extra_columns(spark, rows)
    ).collect()
    assert sorted(row.doc_id or 0 for row in deduplicated) == [0, 1, 4, 5]
    assert_extra_columns_unchanged(deduplicated)


def test_empty_input_returns_no_rows(spark):
    assert (
        cluster_near_duplicates(create_df_with_extra_columns(spark, [])).collect() == []
    )


def test_merged_sketches_equal_sketch_of_union():
    hashes = np.random.default_rng(0).integers(0, 2**64, 5000, np.uint64)
    singleton, small, large, union, empty = sketch_sets(
        [hashes[:1], hashes[:30], hashes[20:], hashes, hashes[:0]], 252
    )
    assert (merge(small, large) == union).all() and (
        merge(singleton, small) == small
    ).all()
    assert singleton.all() and not empty.any()


@pytest.mark.parametrize(
    "shared, left, right", [(80, 10, 10), (8, 0, 2), (400, 500, 100), (0, 50, 50)]
)
def test_jaccard_estimate_is_unbiased(shared, left, right):
    hashes = np.random.default_rng(1).integers(
        0, 2**64, (300, left + shared + right), np.uint64
    )
    sides = [list(hashes[:, : left + shared]), list(hashes[:, left:])]
    sketches_and_sizes = [
        (sketch_sets(side, 252), np.full(300, len(side[0]))) for side in sides
    ]
    comparison = compare_sketches(*sketches_and_sizes[0], *sketches_and_sizes[1])
    expected = shared / hashes.shape[1]
    assert (
        abs(comparison.estimate().mean() - expected) < 0.01
        and comparison.estimate().std() < 0.035
    )
    assert (comparison.may_reach(0.8) == (expected >= 0.8)).all()
