"""Edge-case rows for every dataset. All data, including the malformed text, is synthetic.

Values are drawn from short lists so that ties, duplicates, gaps exactly at a threshold and shared
keys are common. A single bot user sends a third of the events, which skews the keys.
"""

import math
from datetime import UTC, datetime, timedelta
from random import Random

from tests.rows import (
    ABSENT,
    to_json,
    at,
    event,
    make_message_rows,
    make_request_rows,
    event_json_with_members,
)
from tillstream.schema import EVENT_TYPES

EDGE_CASE_EVENT_TYPES = (
    "",
    "LOGIN",
    " login",
    "cart/remove",
    "a=b%20",
    "__HIVE_DEFAULT_PARTITION__",
    "é🛒",
)
LONG_TEXT = 'quote " backslash \\ line\nbreak ' * 700
OUTLIER_TIMESTAMPS = tuple(
    datetime(year, 12, 31, 23, 59, 59, tzinfo=UTC) for year in (1969, 2037)
)
_ID_OFFSET = 10**9

_FIELD_CHOICES = {
    "location": ("Testville", "testville", "", None),
    "device": ("desktop", "mobile", "Tablet ", "", None),
    "product_id": (
        "P0001",
        "P0002",
        "P0003",
        "P0004",
        "P0001\n",
        "Ｐ🛒",
        "Ｐ￮",
        "",
        None,
    ),
    "category": ("books", "home", "Books", "", None),
    "quantity": (1, 2, 5, 0, -3, 2**31 - 1, None),
    "price": (9.5, 9.5, 20.25, 0.0, -1.0, None),
    "order_id": ("o1", "o2", "o3", "o4", "o5", "O1", "", None),
    "amount": (10.0, 10.125, 99.5, 0.0, -4.0, 2e9, None),
    "ip_address": ("192.0.2.1", "192.0.2.1", "192.0.2.2", "192.0.2.3", "", None),
    "success": (False, False, False, True, "true", None),
    "search_query": ("Lamp", " lamp ", "LÄMP", "la mp", "\tlamp", " ", None),
    "referrer": ("search", "email", "ads", "homepage", "Ads", "", None),
    "duration_seconds": (10, 300, "10", 2.0, None),
    "total_items": (0, 2, "2", None),
    "total_value": (0.0, 19.0, 19.004, "19", None),
    "shipping_address": (
        {"state": "ZZ", "city": "Testville", "zip": "007"},
        {},
        "none",
        None,
    ),
    "payment_method": ("paypal", "credit_card", "", None),
    "failure_reason": ("invalid_card", "", None),
}


def make_edge_case_bodies() -> list[str | None]:
    """Return payloads that exercise the message parsing and request validation rules."""
    valid_json = to_json(event())
    timestamps = (
        "2025",
        "2025-03",
        " 2025-03-01 ",
        "2025-03-01T23:30:00-05:00",
        "12:00:00",
        "soon",
    )
    epochs = ("1740830400", 1740830400123, "17408304001", "2025-02-30T00:00:00")
    user_ids = ("12", " -12 ", 12.0, 1.5, "x", 2**31, 2**63, None, [1], ABSENT)
    return [
        *(
            None,
            "",
            " ",
            "not json",
            "null",
            "12",
            "{}",
            f"[{valid_json}]",
            valid_json[:-9],
            valid_json + " end",
        ),
        *(to_json(event(timestamp=timestamp)) for timestamp in (*timestamps, *epochs)),
        *(to_json(event(user_id=user_id)) for user_id in user_ids),
        to_json(event(event_id=41, device=ABSENT, Device="mobile")),
        to_json(event(event_type=None, session_id=5, location=[1, "a"])),
        to_json(
            event(search_query=LONG_TEXT, location=LONG_TEXT, quantity=2.0, price="9.5")
        ),
        to_json(
            event(
                **{
                    "a.b": 1,
                    "tick`": True,
                    "Tag": 1,
                    "tag": 2,
                    "void": None,
                    "big": 2**70,
                }
            )
        ),
        to_json(event(nested={"list": [1, 2.0, None, {"é": "🛒"}]}, ratio=1e-7)),
        event_json_with_members('"user_id": "8", "price": 1, "price": "free"'),
        event_json_with_members('"user_id": 9, "device": "tablet"', user_id="x"),
        event_json_with_members('"event_type": "l\\u006fgin"', event_type=ABSENT),
    ]


def make_edge_case_datasets(
    num_events: int = 900, seed: int = 1
) -> dict[str, list[dict]]:
    """Build rows for each dataset, with IDs offset to avoid collisions with the sample data."""
    rng = Random(seed)
    events = _generate_events(rng, num_events)
    messages = make_message_rows(
        [*events, *make_edge_case_bodies(), b"\xff\xfe\x00junk"], _ID_OFFSET
    )
    for message in messages:
        message["published_at"] = at(rng.choice((-2, 0, 0.01, 74.99, 75, 3000)))
    return {
        "topic_messages": messages,
        "api_requests": make_request_rows(
            [*events[:150], *make_edge_case_bodies()], _ID_OFFSET
        ),
        "landed_events": _inject_duplicates(
            rng, [_make_landed_row(rng, row) for row in events[100:]]
        ),
        "backfill_events": [
            {},
            *(_make_corrected_row(rng, row) for row in events[:300]),
        ],
        "erasure_requests": [
            {
                "erasure_id": erasure_id,
                "user_id": user_id,
                "requested_at": at(-erasure_id % 7),
            }
            for erasure_id, user_id in enumerate(
                (0, 0, -3, 12, 2**31, 2**50, None), _ID_OFFSET
            )
        ],
    }


def _generate_events(rng: Random, num_events: int) -> list[dict]:
    events = []
    for _ in range(num_events):
        user_index = 0 if rng.random() < 1 / 3 else rng.randrange(1, 60)
        event_time = at(
            rng.choice((0, 0, 1, 10, 30, 60, 90.5, 720)), rng.choice((-40, -7, 0, 0))
        )
        events.append(
            event(
                rng.choice(
                    EDGE_CASE_EVENT_TYPES if rng.random() < 0.02 else EVENT_TYPES
                ),
                event_id=(
                    "" if rng.random() < 0.03 else f"odd{rng.randrange(3 * num_events)}"
                ),
                user_id=-user_index if rng.random() < 0.9 else -rng.randrange(60),
                session_id=_maybe_corrupt_key(rng, f"visit{user_index}"),
                cart_id=_maybe_corrupt_key(rng, f"cart{user_index}"),
                timestamp=(
                    rng.choice(OUTLIER_TIMESTAMPS)
                    if rng.random() < 0.01
                    else event_time
                ),
                **{name: rng.choice(values) for name, values in _FIELD_CHOICES.items()},
            )
        )
    return _inject_duplicates(rng, events)


def _maybe_corrupt_key(rng: Random, key: str) -> str | None:
    return key if rng.random() < 0.9 else rng.choice(("", None, key.upper()))


def _inject_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows_with_duplicates = rows + rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows_with_duplicates)
    return rows_with_duplicates


def _make_landed_row(rng: Random, row: dict) -> dict:
    utc_offset = timedelta(hours=-5 if rng.random() < 0.05 else 0)
    landed_row = row | {
        "event_date": (row["timestamp"] + utc_offset).date().isoformat()
    }
    if rng.random() < 0.01:
        landed_row["event_date"] = rng.choice(
            ("", "2025/03/01", "2025-3-1", "03:01 %41")
        )
    if rng.random() < 0.1:
        landed_row[rng.choice(("price", "amount"))] = rng.choice(
            (math.nan, math.inf, -math.inf)
        )
    return landed_row


def _make_corrected_row(rng: Random, row: dict) -> dict:
    event_time = row["timestamp"] + timedelta(days=rng.choice((0, 0, 1)))
    timestamp_str = rng.choice(
        (event_time.isoformat(), f"{event_time:%Y-%m-%d %H:%M:%S}", "unknown")
    )
    return row | {
        "timestamp": timestamp_str,
        rng.choice(("location", "price", "user_id")): None,
    }
