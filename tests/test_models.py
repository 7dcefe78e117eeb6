"""Models beat simple baselines on held-out data, avoid data leakage, and handle edge cases."""

import math
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from itertools import islice
from random import Random

import numpy as np
import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.rows import (
    at,
    event,
    create_df,
    landed,
    messages,
    read_dataset,
    write_datasets,
)
from tillstream.models import queries
from tillstream.models.payment_failures import predict_failures
from tillstream.models.purchases import predict_purchases
from tillstream.models.recommendations import recommend
from tillstream.models.robots import without_robots
from tillstream.models.segments import COUNTED_TYPES
from tillstream.models.traffic_forecast import forecast_week


@pytest.fixture(scope="module")
def sample(data_root):
    return data_root / "sf0.1"


def area_under_roc(labels: np.ndarray, scores: np.ndarray) -> float:
    margins = scores[labels][:, np.newaxis] - scores[~labels]
    return (np.sign(margins).mean() + 1) / 2


@pytest.mark.parametrize(
    ("query", "least_area", "most_bias"),
    [
        (queries.predict_session_purchase, 0.6, 0.07),
        (queries.predict_payment_failure, 0.68, 0.1),
    ],
)
def test_classifiers_meet_auc_and_bias_thresholds(
    spark, sample, query, least_area, most_bias
):
    *_, labels, scores = map(np.array, zip(*collect_rows(query(spark, str(sample)))))
    assert area_under_roc(labels, scores) >= least_area
    assert abs(scores.mean() - labels.mean()) <= most_bias


def test_purchase_score_ignores_events_after_first_cart_add(spark, tmp_path):
    rows = [
        landed("add_to_cart", session_id="past", timestamp=at(days=-1), price=math.nan),
        landed("payment_success", session_id="past", timestamp=at(1, days=-1)),
        *[
            landed("add_to_cart", session_id=name, device=None)
            for name in ("pays", "same", "")
        ]
        * 2,
        landed("add_to_cart", session_id="pays", timestamp=at(1), price=900.0),
        landed("payment_success", session_id="pays", timestamp=at(2)),
        landed("payment_success", session_id="same"),
    ]
    scored_df = predict_purchases(create_df(spark, rows), at(), str(tmp_path / "model"))
    positive, negative = sorted(collect_rows(scored_df))
    assert (positive[:3], negative[:3]) == (("pays", at(), True), ("same", at(), False))
    assert 0 < positive[3] == negative[3] < 1


def test_failure_score_has_no_label_leakage(spark, tmp_path):
    train = [
        event(outcome, timestamp=at(-minutes), payment_method=method, user_id=minutes)
        for outcome, method in (
            ("payment_failure", "paypal"),
            ("payment_success", None),
        )
        for minutes in range(1, 9)
    ]
    test = [
        event("payment_failure", amount="x", failure_reason="x"),
        event("payment_success"),
    ]
    scored_df = predict_failures(
        messages(spark, train + test + test), at(), str(tmp_path / "model")
    )
    failed, paid = sorted(collect_rows(scored_df))
    assert (failed[:2], paid[:2]) == ((16, True), (17, False))
    assert 0 < failed[2] == paid[2] < 1


def test_recommendations_beat_popularity_baseline(spark, sample):
    cutoff = datetime(2025, 2, 17, tzinfo=UTC)
    train, test = defaultdict(set), defaultdict(set)
    for row in read_dataset(sample, "landed_events"):
        if row["event_type"] in ("product_view", "add_to_cart") and row["product_id"]:
            (train if row["timestamp"] < cutoff else test)[row["user_id"]].add(
                row["product_id"]
            )
    user_counts = Counter(
        product for products in train.values() for product in products
    )
    popular = sorted(user_counts, key=lambda product: (-user_counts[product], product))
    baseline_hits = sum(
        product in test[user]
        for user, seen in train.items()
        for product in islice(
            (product for product in popular if product not in seen), 10
        )
    )

    recommendations = defaultdict(list)
    for user, *entry in sorted(
        collect_rows(queries.recommend_products(spark, str(sample)))
    ):
        recommendations[user].append(entry)
    assert recommendations.keys() == train.keys()
    hits = 0
    for user, entries in recommendations.items():
        ranks, products, scores = map(list, zip(*entries))
        assert ranks == list(range(1, 11)) and scores == sorted(scores, reverse=True)
        assert len(set(products) - train[user]) == 10
        hits += len(test[user].intersection(products))
    assert hits >= 1.2 * baseline_hits


def test_recommends_all_unseen_products_for_small_catalogue(spark):
    seen = {1: "abc", 2: "a", 3: "cc"}
    rows = [
        landed(user_id=user, product_id=name) for user in seen for name in seen[user]
    ]
    rows += [
        landed(user_id=4, product_id=""),
        landed(user_id=5, product_id="z", timestamp=at(1)),
    ]
    assert_same_rows(
        recommend(create_df(spark, rows), at(1)).drop("score"),
        [(2, 1, "b"), (2, 2, "c"), (3, 1, "b"), (3, 2, "a")],
    )


def test_segments_explain_two_thirds_of_variance(spark, sample):
    users = np.array(collect_rows(queries.segment_users(spark, str(sample))))
    features = np.log1p(users[:, 1:-1])
    segments = users[:, -1]

    def compute_sse(points: np.ndarray) -> float:
        return ((points - points.mean(axis=0)) ** 2).sum()

    assert set(segments) == set(range(5))
    assert sum(
        compute_sse(features[segments == i]) for i in range(5)
    ) <= 0.33 * compute_sse(features)


def test_segmentation_handles_fewer_users_than_segments(spark, tmp_path):
    rows = [landed("login", user_id=1)] * 2 + [
        landed("login", user_id=2),
        landed("", user_id=3),
    ]
    users_df = queries.segment_users(
        spark, write_datasets(tmp_path, landed_events=rows)
    )
    user1, user2, user3 = sorted(
        collect_rows(users_df.select("user_id", *COUNTED_TYPES, "segment"))
    )
    assert user1[1:] == user2[1:] and user1[1:-1] == (1, 0, 0, 0, 0, 0)
    assert user3[1:-1] == (0,) * 6 and user3[-1] != user1[-1]


def test_forecast_beats_mean_baseline(spark, sample):
    start = datetime(2025, 2, 24, tzinfo=UTC)
    train_counts = Counter(
        row["event_type"]
        for row in read_dataset(sample, "landed_events")
        if start - timedelta(28) <= row["timestamp"] < start
    )
    rows = collect_rows(queries.forecast_hourly_traffic(spark, str(sample)))
    error = sum(abs(forecast - actual) for _, _, actual, forecast in rows)
    baseline_error = sum(
        abs(train_counts[event_type] / (28 * 24) - actual)
        for _, event_type, actual, _ in rows
    )
    assert len(rows) == 1008 and error <= 0.75 * baseline_error


def test_forecast_captures_seasonality_and_ignores_spike_and_target_week(spark):
    seasonal = [landed("login", timestamp=at(days=-days)) for days in range(1, 22)]
    spike = [landed("login", timestamp=at(60, days=-3))] * 50
    target_week = [landed("login")] * 9
    forecast_df = forecast_week(
        create_df(spark, [*seasonal, *spike, *target_week, landed("LOGIN")]), at()
    )
    assert_same_rows(
        forecast_df.filter("actual_count > 0 OR forecast_count > 0"),
        [(at(days=days), "login", 0 if days else 9, 1.0) for days in range(7)],
    )


def test_bot_filter_keeps_only_human_sessions(spark):
    rng, human_rows = Random(1), []
    for i in range(300):
        minutes = 0.0
        for _ in range(rng.randint(1, 12)):
            minutes += rng.expovariate(0.5)
            event_type = rng.choice(
                ("product_view", "product_view", "add_to_cart", "login")
            )
            human_rows.append(
                landed(event_type, session_id=f"person{i}", timestamp=at(minutes))
            )
    human_rows += [
        landed(session_id=None),
        landed(session_id=""),
        *[landed(session_id="retry")] * 99,
    ]
    crawler_rows = [
        landed(session_id="crawler", timestamp=at(5 * step)) for step in range(900)
    ]
    brute_force_rows = [
        landed("login", session_id="g", user_id=n, timestamp=at(n / 60))
        for n in range(60)
    ]
    filtered_df = without_robots(
        create_df(spark, human_rows + crawler_rows + brute_force_rows)
    )
    assert_same_rows(
        filtered_df.select("session_id"), [(row["session_id"],) for row in human_rows]
    )
