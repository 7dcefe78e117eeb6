"""Sketch estimates stay within their documented error bounds."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

from tests.compare import collect_rows
from tests.rows import NOON, at, landed, write_datasets
from tillstream.analytics import queries


def test_approx_distinct_users_by_day_week_and_month(spark, tmp_path):
    rng = Random(1)
    rows = [
        landed(
            event_type,
            user_id=rng.randrange(-9, id_limit),
            timestamp=at(days=rng.randint(-3, 3)),
        )
        for event_type, id_limit, row_count in (
            ("login", 40_000, 30_000),
            ("", 3, 50),
            ("LOGIN", 300, 900),
        )
        for _ in range(row_count)
    ] * 2
    users_by_group = defaultdict(list)
    for row in rows:
        day = row["timestamp"].date()
        starts = {
            "day": day,
            "week": day - timedelta(day.weekday()),
            "month": day.replace(day=1),
        }
        for grain, start in starts.items():
            users_by_group[row["event_type"], grain, start].append(row["user_id"])

    actual = collect_rows(
        queries.approx_distinct_users(
            spark, write_datasets(tmp_path, landed_events=rows)
        )
    )
    assert sorted(row[:3] for row in actual) == sorted(users_by_group)
    for *group_key, event_count, estimate in actual:
        exact = len(set(users_by_group[tuple(group_key)]))
        assert event_count == len(users_by_group[tuple(group_key)])
        assert abs(estimate - exact) <= max(0.05 * exact, 2)


def test_amount_quantile_rank_error_is_within_half_percent(spark, tmp_path):
    rng = Random(2)
    amounts_by_device = {
        "mobile": [rng.lognormvariate(3, 2) - 5 for _ in range(20_000)],
        "": [rng.choice((1.0, 2.0)) for _ in range(500)],
        None: [7.5],
    }
    rows = [
        landed("payment_failure", device=device, amount=amount)
        for device, finite_amounts in amounts_by_device.items()
        for amount in (*finite_amounts, None, math.nan, math.inf)
    ]
    data_dir = write_datasets(tmp_path, landed_events=[*rows, landed(amount=1.0)])
    actual = collect_rows(queries.approx_amount_quantiles(spark, data_dir))
    assert len(actual) == 5 * len(amounts_by_device)
    for _, device, pct, count, estimate in actual:
        amounts = amounts_by_device[device]
        assert count == len(amounts) and estimate in amounts
        assert (
            sum(amount < estimate for amount in amounts)
            <= (pct + 0.5) / 100 * count + 1
        )
        assert (
            sum(amount <= estimate for amount in amounts)
            >= (pct - 0.5) / 100 * count - 1
        )


def test_finds_hot_keys_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    counts = Counter({b"robot": 40_000, b"": 125, b"\xff\x00": 121, b"lukewarm": 55})
    counts.update(f"rare{i}".encode() for i in range(80_000))
    rows = [
        {"msg_offset": offset, "key": key, "published_at": NOON}
        for offset, key in enumerate([*counts.elements(), *[None] * 500])
    ]
    data_dir = write_datasets(tmp_path, topic_messages=rows)
    actual = collect_rows(queries.approx_hot_message_keys(spark, data_dir))
    assert sorted(key for key, _, _ in actual) == ["", "726F626F74", "FF00"]
    for key, estimate, keyed_count in actual:
        assert keyed_count == counts.total()
        assert abs(estimate - counts[bytes.fromhex(key)]) <= 0.0005 * keyed_count


def test_topic_without_keys_has_no_hot_keys(spark, tmp_path):
    data_dir = write_datasets(
        tmp_path, topic_messages=[{"msg_offset": 1, "published_at": NOON}]
    )
    assert queries.approx_hot_message_keys(spark, data_dir).collect() == []
