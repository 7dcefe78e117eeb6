"""Test the operators that split hot keys against brute-force reference implementations."""

from collections import Counter, defaultdict
from datetime import UTC, datetime
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from tests.compare import assert_same_rows, collect_rows
from tests.costs import counting_work
from tests.rows import at, event, create_df, landed, make_message_rows, write_datasets
from tillstream.analytics.queries import (
    product_navigation_rank,
    referrer_removal_effect,
)
from tillstream.analytics.sessions import event_transitions
from tillstream.functions.event_time import timestamp_sort_key
from tillstream.operators import windows
from tillstream.operators.baskets import frequent_pairs
from tillstream.operators.components import connected_components
from tillstream.operators.page_rank import page_rank
from tillstream.operators.quantiles import with_quantile_scores
from tillstream.operators.repeats import drop_exact_duplicates
from tillstream.operators.windows import (
    Measure,
    totals_as_of,
    with_group_totals,
    with_next_row,
)
from tillstream.schema import REFERRERS
from tillstream.sources.literals import create_literal_df
from tillstream.streaming.days import covering_ranges

TIMESTAMPED_SCHEMA = "key string, timestamp timestamp, number int"


def make_skewed_rows(seed: int) -> list[tuple]:
    """Generate rows with about half on one key and many tied timestamps, some around the Unix epoch."""
    rng = Random(seed)
    timestamps = [
        at(minutes, days) for minutes in range(0, 90, 7) for days in (0, 3, -20_148.53)
    ]
    return [(rng.choice("aaaabcde"), rng.choice(timestamps), n) for n in range(300)]


def test_with_next_row_crosses_slice_boundaries(spark):
    rows = sorted(make_skewed_rows(1))
    result_df = with_next_row(
        create_literal_df(spark, rows, TIMESTAMPED_SCHEMA),
        ["key"],
        ["number"],
        ["number"],
    )
    assert_same_rows(
        result_df.select("number", col("next.number").alias("next")),
        [(a[2], b[2] if a[0] == b[0] else None) for a, b in pairwise([*rows, (None,)])],
    )


def test_hot_key_with_identical_timestamps_is_split(spark):
    num_rows = 30_000
    df = spark.range(num_rows).select(
        lit("robot").alias("key"),
        lit(at()).alias("timestamp"),
        col("id").alias("number"),
    )
    slice_counts_df = (
        windows._split_hot_keys(df, ["key"], ["timestamp", "number"])
        .groupBy("_slice")
        .count()
    )
    assert max(count for _, count in slice_counts_df.collect()) < num_rows / 8
    assert_same_rows(
        with_next_row(df, ["key"], ["number"], ["number"]).selectExpr(
            "number", "next.number AS n"
        ),
        pairwise([*range(num_rows), None]),
    )


@pytest.mark.parametrize(
    "crowd",
    [[], [("a", at(), n) for n in range(500)], [("a", at(), 1)] * 500],
    ids=["hot keys", "stuck clock", "flood of copies"],
)
def test_with_next_row_deduplicates_and_sorts_nulls_first_under_skew(
    spark, monkeypatch, crowd
):
    monkeypatch.setattr(windows, "_COUNT_ONE_IN", 1)
    rows = [
        (None if key == "b" else key, *rest) for key, *rest in make_skewed_rows(1)
    ] + crowd
    rows += [
        (k, t, n) for k in ("a", "small", None) for t in (None, at()) for n in (None, 1)
    ]
    rows += [("a", None, None), ("a", None, 1), ("small", at(), 1), (None, at(), None)]
    input_df = create_literal_df(spark, rows, TIMESTAMPED_SCHEMA)
    sliced_df = windows._split_hot_keys(
        input_df, ["key"], ["timestamp", "number"], has_copies=True
    )
    assert_same_rows(
        sliced_df.filter("_slice IS NULL").select("key").distinct(), [("small",)]
    )

    sorted_rows = sorted(
        set(rows), key=lambda row: [(value is not None, value) for value in row]
    )
    result_df = with_next_row(
        input_df, ["key"], ["number"], ["timestamp", "number"], drop_copies=True
    )
    assert_same_rows(
        result_df.select(
            *input_df.columns, isnotnull("next"), col("next.number").alias("then")
        ),
        [
            (*a, True, b[2]) if a[0] == b[0] else (*a, False, None)
            for a, b in pairwise([*sorted_rows, ("end",)])
        ],
    )


def test_hot_key_duplicates_are_dropped_before_shuffle(spark):
    duplicates_df = spark.range(100_000).select(
        lit("robot").alias("key"),
        lit(at()).alias("timestamp"),
        (col("id") % 2).alias("n"),
    )
    with counting_work(spark) as metrics:
        actual = with_next_row(
            duplicates_df, ["key"], ["n"], ["n"], drop_copies=True
        ).collect()
    assert len(actual) == 2 and 0 < metrics["shuffled"] < 1000


@pytest.mark.parametrize("robot_events", [0, 10_000])
def test_transitions_shuffle_each_event_once(spark, robot_events):
    num_events = 30_000
    events_df = spark.range(num_events).selectExpr(
        f"if(id < {robot_events}, 'robot', string(id DIV 4)) AS session_id",
        "timestamp_seconds(id) AS timestamp",
        "string(id) AS event_id",
        "string(id % 3) AS event_type",
    )
    with counting_work(spark) as metrics:
        transitions = event_transitions(events_df).collect()
    assert sum(row.transition_count for row in transitions) == num_events
    assert num_events <= metrics["shuffled"] < 1.05 * num_events
    assert num_events <= metrics["fetched"] < 1.05 * num_events
    assert metrics["read"] <= (3 if robot_events else 2) * num_events


def test_transitions_keep_null_timestamps_ids_and_types_but_require_session_id(spark):
    sessionless_rows = [landed(session_id=None), landed(session_id="")]
    assert event_transitions(create_df(spark, sessionless_rows)).isEmpty()
    rows = [landed("x") | {"timestamp": None}, landed(None, event_id=None), landed("")]
    assert_same_rows(
        event_transitions(create_df(spark, [*rows, *sessionless_rows] * 2)),
        [("x", None, 1, 1.0, None), (None, "", 1, 1.0, 0.0), ("", None, 1, 1.0, None)],
    )


def test_totals_as_of_includes_equal_timestamps(spark):
    query_rows = [*make_skewed_rows(2), (None, at(), -1), ("unknown", at(), -2)]
    history = make_skewed_rows(3)[:99]
    totals_df = totals_as_of(
        create_literal_df(spark, query_rows, TIMESTAMPED_SCHEMA),
        create_literal_df(spark, history, TIMESTAMPED_SCHEMA),
        "key",
        {"total": Measure(F.sum, col("number"))},
    )

    def compute_total(key, as_of):
        values = [number for k, t, number in history if k == key and t <= as_of]
        return sum(values) if values else None

    assert_same_rows(
        totals_df.select("number", "total"),
        [(n, compute_total(k, t)) for k, t, n in query_rows],
    )


def test_group_totals_are_correct_across_salt_buckets(spark):
    rows = make_skewed_rows(4)
    group_sizes = Counter(key for key, _, _ in rows)
    measures = {"size": Measure(F.sum, lit(1))}
    result_df = with_group_totals(
        create_literal_df(spark, rows, TIMESTAMPED_SCHEMA), ["key"], measures, "number"
    )
    assert_same_rows(
        result_df.select("number", "size"),
        [(n, group_sizes[key]) for key, _, n in rows],
    )


def test_drop_exact_duplicates_compares_all_columns(spark):
    row = landed(location="x", device=None, price=float("nan"))
    variants = [
        {"location": None, "device": "x"},
        {"location": "", "device": "x"},
        {"price": None},
    ]
    rows = [row, row, *[row | overrides for overrides in variants]]
    assert (
        drop_exact_duplicates(create_df(spark, rows), "user_id").collect() == [(7,)] * 4
    )


def test_timestamp_sort_key_orders_by_timestamp_then_tiebreaker(spark):
    timestamps = (
        datetime.min,
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(1970, 1, 1),
    )
    tiebreakers = (-(2**63), -1, 0, 2**63 - 1)
    pairs = [
        (ts.replace(tzinfo=UTC), tiebreaker)
        for ts in (*timestamps, datetime.max)
        for tiebreaker in tiebreakers
    ]
    df = create_literal_df(spark, pairs[::-1], "time timestamp, tie bigint")
    assert collect_rows(df.orderBy(timestamp_sort_key("time", "tie"))) == pairs


@pytest.mark.parametrize("size", [0, 3, 900])
def test_quantile_scores_are_exact_and_equal_for_ties(spark, size):
    rng = Random(size)
    values = [rng.choice((5, rng.randrange(-400, 400), 2**60 + n)) for n in range(size)]
    df = create_literal_df(spark, [(value,) for value in values], "value bigint")
    assert_same_rows(
        with_quantile_scores(df, {"score": col("value")}, 5),
        [
            (value, 1 + 5 * sum(other < value for other in values) // size)
            for value in values
        ],
    )


@pytest.mark.parametrize("large_baskets", [1, 3])
def test_frequent_pairs_handles_baskets_larger_than_block_size(spark, large_baskets):
    rng = Random(large_baskets)
    basket_sizes = [25] * large_baskets + [rng.randint(1, 4) for _ in range(50)]
    baskets = [sorted(rng.sample(range(45), size)) for size in basket_sizes]
    basket_items = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    support = Counter(item for _, item in basket_items)
    pair_counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    assert_same_rows(
        frequent_pairs(
            create_literal_df(spark, basket_items * 2, "basket int, item int"),
            block_size=4,
        ),
        [
            (a, b, n, support[a], support[b], len(baskets))
            for (a, b), n in pair_counts.items()
            if n > 1
        ],
    )


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = Random(5).sample(range(1, 61), 60)
    edges = [
        *pairwise(chain),
        *[(200, leaf) for leaf in range(100, 140)],
        (300, 300),
        (-2, -1),
    ]
    assert_same_rows(
        connected_components(create_literal_df(spark, edges * 2, "a int, b int")),
        [
            *[(n, 1) for n in range(2, 61)],
            *[(n, 100) for n in (*range(101, 140), 200)],
            (-1, -2),
        ],
    )


def compute_exact_pagerank(nodes: list[str], weights: Counter) -> dict[str, float]:
    transition_matrix = np.array([[weights[a, b] for b in nodes] for a in nodes], float)
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    teleport_probs = np.full(len(nodes), 0.15 / len(nodes))
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(len(nodes)) - 0.85 * transition_matrix.T, teleport_probs
            ),
        )
    )


def test_navigation_rank_matches_exact_pagerank(spark, tmp_path):
    rng = Random(6)
    views = [
        (rng.choice("aaabcdef"), at(rng.randrange(99)), f"P{rng.randrange(30)}")
        for _ in range(200)
    ] + [("alone", at(), "unlinked")]
    ignored_views = [
        (None, at(), "P1"),
        ("", at(), "ghost"),
        ("a", at(), ""),
        ("a", at(), None),
    ]
    rows = [
        landed(session_id=s, timestamp=t, product_id=p)
        for s, t, p in views * 2 + ignored_views
    ]
    weights = Counter(
        (a[2], b[2])
        for a, b in pairwise(sorted(set(views)))
        if a[0] == b[0] and a[2] != b[2]
    )
    expected = compute_exact_pagerank(
        sorted({product for *_, product in views}), weights
    )

    actual = collect_rows(
        product_navigation_rank(spark, write_datasets(tmp_path, landed_events=rows))
    )
    assert {product: score for product, _, score in actual} == pytest.approx(
        expected, abs=1e-8
    )
    for product, out_weight, _ in actual:
        assert out_weight == sum(weights[product, target] for target in expected)


def test_page_rank_converges_within_tolerance(spark):
    weights = Counter(
        {("a", "b"): 3, ("a", "c"): 1, ("b", "c"): 1, ("b", "a"): 1, ("d", "a"): 2}
    )
    edges = [*[(*edge, weight) for edge, weight in weights.items()], ("c", None, 0)]
    edges_df = create_literal_df(
        spark, edges, "source string, target string, weight bigint"
    )
    ranks_df = page_rank(edges_df, tolerance=1e-4).select("node", "score")
    assert dict(collect_rows(ranks_df)) == pytest.approx(
        compute_exact_pagerank(list("abcd"), weights), abs=1e-4
    )


def test_removal_effect_matches_markov_chain_reference(spark, tmp_path):
    rng = Random(7)
    events = [
        event(
            "payment_success" if rng.random() < 0.1 else "product_view",
            session_id=rng.choice(("robot", f"s{rng.randrange(40)}", f"t{n % 30}", "")),
            timestamp=at(rng.randrange(0, 60, 4)),
            referrer=rng.choice((*REFERRERS[:3], "Ads", None)),
        )
        for n in range(400)
    ]
    paths = defaultdict(lambda: ["start"])
    for row in sorted(events, key=lambda row: row["timestamp"]):
        step = "paid" if row["event_type"] == "payment_success" else row["referrer"]
        if row["session_id"] and step in (*REFERRERS, "paid"):
            paths[row["session_id"]].append(step)
    transition_counts = defaultdict(Counter)
    for path in paths.values():
        path = path[: path.index("paid") + 1] if "paid" in path else [*path, "lost"]
        for source, target in pairwise(path if len(path) > 2 else []):
            transition_counts[source][target] += 1

    def conversion_prob(removed_referrer: str | None) -> float:
        probs = Counter(paid=1.0)
        for _ in range(2000):
            for state in transition_counts.keys() - {removed_referrer}:
                outgoing = transition_counts[state]
                probs[state] = (
                    sum(n * probs[next_state] for next_state, n in outgoing.items())
                    / outgoing.total()
                )
        return probs["start"]

    duplicates = [row | {"referrer": "ads"} for row in events[:50]]
    data_dir = write_datasets(
        tmp_path, topic_messages=make_message_rows([*events, *duplicates, None])
    )
    assert_same_rows(
        referrer_removal_effect(spark, data_dir),
        [
            (
                name,
                transition_counts[name].total(),
                conversion_prob(None),
                conversion_prob(name),
            )
            for name in REFERRERS[:3]
        ],
    )


@given(st.sets(st.integers(-50, 50)), st.integers(1, 5))
def test_covering_ranges_cover_all_numbers_within_range_limit(numbers, max_ranges):
    ranges = covering_ranges(numbers, max_ranges)
    assert len(ranges) <= max_ranges
    assert all(
        any(start <= number <= end for start, end in ranges) for number in numbers
    )
