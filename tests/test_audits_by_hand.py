"""Boundary tests for each audit, using small inputs and hand-computed expected results."""

import math
from datetime import date

from tests.rows import ABSENT, at, event, landed, make_message_rows, make_request_rows
from tillstream.audits import queries
from tillstream.schema import ENVELOPE, TABLE_SCHEMA

DAY, TICK = date(2025, 3, 1), 1 / 60_000_000


def test_request_is_pending_only_if_received_after_last_message(expect):
    requests = make_request_rows(
        [event(event_id=name) for name in ("lost", "lost", "sent", "pending")]
    )
    requests[-1]["received_at"] = at(TICK)
    expect(
        queries.acknowledged_but_lost_requests,
        [(request_id, at(), "lost", "product_view", "s1") for request_id in (0, 1)],
        api_requests=requests,
        topic_messages=make_message_rows([{"event_id": "sent"}]),
    )


def test_boundary_delay_falls_in_upper_bucket(expect):
    events = [event(timestamp=at(-minutes)) for minutes in (-TICK, 0, 1, 60, 1440)]
    buckets = {
        "early": -1e-6,
        "under_1m": 0,
        "under_1h": 60,
        "under_1d": 3600,
        "longer": 86400,
    }
    expected = [
        (DAY, bucket, 1, 0.2, 1, float(delay)) for bucket, delay in buckets.items()
    ]
    expect(
        queries.arrival_delay_profile,
        expected,
        topic_messages=make_message_rows(events),
    )


def test_profile_distinguishes_null_from_empty_and_treats_nans_as_equal(expect):
    rows = [
        landed("x", device="", price=math.nan),
        landed("x", device=None, price=-math.nan),
    ]
    counts = {
        name: (0, 0, 1) if name in rows[0] else (2, 0, 0) for name in TABLE_SCHEMA
    }
    counts |= {"event_id": (0, 0, 2), "device": (1, 1, 1)}
    expected = [
        ("x", name, 2, *stats) for name, stats in counts.items() if name != "event_type"
    ]
    expect(queries.column_profile_by_type, expected, landed_events=rows)


def test_counts_gate_and_ingest_disagreements_in_both_directions(expect):
    bodies = [
        event(),
        event(user_id="7"),
        event(device=ABSENT),
        event(user_id=2**31),
        None,
        "{",
    ]
    expected = [
        (True, True, True, 1, 0),
        (True, False, True, 1, 1),
        (False, True, False, 1, 2),
        (True, False, False, 1, 3),
        (False, False, False, 2, 4),
    ]
    expect(
        queries.gate_disagreement_counts,
        expected,
        api_requests=make_request_rows(bodies),
    )


def test_any_deviation_from_constant_baseline_is_anomalous(expect):
    rows = [landed(timestamp=at(days=-days)) for days in range(1, 15)] + [
        landed(timestamp=at(60))
    ]
    expected = [(at(), 0, 1.0, 0.0, "drop"), (at(60), 1, 0.0, 0.0, "surge")]
    expect(queries.hourly_volume_anomalies, expected, landed_events=rows)


def test_burst_requires_five_failures_in_one_window(expect):
    def make_login(ip: str, minute: float, success: object = False) -> dict:
        return event("login", ip_address=ip, success=success, timestamp=at(minute))

    events = [make_login(ip, minute) for ip in "ab" for minute in range(4)]
    events += [
        make_login("a", 10 - TICK),
        make_login("a", 5, True),
        make_login("b", 10),
        make_login("b", 5, "false"),
    ]
    expected = [("a", at(), 5, 1, 1)]
    expect(
        queries.login_failure_bursts, expected, topic_messages=make_message_rows(events)
    )


def test_mistyped_counts_ignore_nulls_and_flag_floats_in_integer_fields(expect):
    payloads = [{"quantity": value} for value in (2, 2.0, "2", None)] + [{"price": 2}]
    expected = [(DAY, "quantity", 3, 2), (DAY, "price", 1, 0)]
    expect(
        queries.mistyped_field_counts,
        expected,
        topic_messages=make_message_rows(payloads),
    )


def test_reconciliation_matches_duplicates_one_to_one(expect):
    row = landed(event_id="")
    expect(
        queries.reconcile_topic_with_table,
        [("product_view", DAY, 3, 2, 2, 1)],
        topic_messages=make_message_rows([row] * 3),
        landed_events=[row, row | {"timestamp": at(TICK)}],
    )


def test_distinguishes_retries_from_distinct_versions(expect):
    row = landed(event_id="a")
    next_day_row = landed(event_id="a", timestamp=at(days=1))
    rows = [
        row,
        row,
        row | {"price": 1.0},
        next_day_row,
        *[landed(event_id="")] * 2,
        landed(),
    ]
    expect(
        queries.repeated_event_ids,
        [("a", 4, 3, 2, at(), at(days=1))],
        landed_events=rows,
    )


def test_value_rules_handle_boundaries_and_nulls(expect):
    rows = [
        landed(quantity=1, product_id="P0000", price=0.01, device=None),
        landed(quantity=5, amount=0.0),
        landed(quantity=6, product_id="P0000\n"),
        landed(quantity=0, device="Mobile"),
    ]
    violations = {
        "bad_quantity": 2,
        "bad_amount": 1,
        "bad_product_id": 1,
        "unknown_device": 1,
    }
    expected = [
        ("2025-03-01", rule, count, count / 4) for rule, count in violations.items()
    ]
    expect(queries.value_rule_violations, expected, landed_events=rows)


def test_publish_delay_of_exactly_one_second_is_not_slow(expect):
    events = [event(), event(), event()]
    messages = make_message_rows([*events[:2], events[0]])
    for message, seconds in zip(messages, (1, 2, 9), strict=True):
        message["published_at"] = at(seconds / 60)
    expect(
        queries.gate_publish_delays,
        [(at(), 3, 2, 1, 1.5, 2.0)],
        api_requests=make_request_rows(events * 2),
        topic_messages=messages,
    )


def test_flags_clock_skew_only_if_over_a_minute_ahead_or_always_a_year_behind(expect):
    event_times = [("edge", at(1)), ("fast", at(2)), ("slow", at(days=-366))]
    event_times += [("late", at(days=-366)), ("late", at())]
    events = [
        event(session_id=session_id, timestamp=ts) for session_id, ts in event_times
    ]
    expected = [("fast", 1, 0, 120.0), ("slow", 1, 1, -366 * 86400.0)]
    expect(
        queries.wrong_clock_sessions, expected, topic_messages=make_message_rows(events)
    )


def test_field_drift_reports_one_row_per_json_type(expect):
    messages = make_message_rows(
        [event("x", tag=1), event("x", tag="1"), event("x", tag=[], user_id=None)]
    )
    messages[1]["published_at"], next_day = at(days=1), date(2025, 3, 2)
    json_types = {
        name: "number" if name == "user_id" else "string" for name in ENVELOPE
    }
    expected = [
        ("x", name, json_type, DAY, next_day, 2, 1.0)
        for name, json_type in json_types.items()
    ]
    expected.append(("x", "tag", "number", DAY, DAY, 1, 0.5))
    expected.append(("x", "tag", "string", next_day, next_day, 1, 0.5))
    expect(queries.field_drift_by_type, expected, topic_messages=messages)
