"""Tests for message and timestamp parsing. The malformed inputs are synthetic."""

from datetime import UTC, datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.compare import assert_same_rows
from tests.rows import (
    ABSENT,
    NOON,
    to_tuples,
    event,
    create_df,
    make_message_rows,
    messages,
    write_datasets,
)
from tillstream.functions.event_time import derive_event_date, parse_event_time
from tillstream.operators import parsing, quality
from tillstream.operators.payloads import project_typed_payload
from tillstream.operators.queries import decoded_messages
from tillstream.schema import TABLE_SCHEMA

FIELDS = {"n": "int", "x": "double", "b": "boolean", "s": "string"}
NULL_ROW = (None, None, None, None)
JSON_PARSE_CASES = {
    '{"n": 12, "x": 2, "b": true, "s": ""}': (12, 2.0, True, ""),
    '{"n": "12", "x": "9.5", "b": "true", "s": "kept"}': (None, None, None, "kept"),
    '{"n": 12.0, "x": 1e2, "b": 1}': (None, 100.0, None, None),
    '{"n": 2147483648, "x": 100000000000000000000}': (None, 1e20, None, None),
    '{"n": -2147483648, "x": 0.1, "s": 7}': (-(2**31), 0.1, None, "7"),
    '{"n": [1], "x": {"y": 1}, "s": {"a": [1, null]}}': (
        None,
        None,
        None,
        '{"a":[1,null]}',
    ),
    '{"n": 1, "n": "two", "s": "first", "s": null, "x": "no", "x": 3}': (
        None,
        3.0,
        None,
        None,
    ),
    '{"n": {"a": 1, "a": 2}, "s": "kept"}': (None, None, None, "kept"),
    '{"N": 1, "S": "case"}': NULL_ROW,
    ' \n{"n": 1} {"n": 2} and more': (1, None, None, None),
    b'{"s": "cut \xc3", "n": 1}': (1, None, None, "cut �"),
    '{"n": 1, "s": "cut off': NULL_ROW,
    '{"n": 1,}': NULL_ROW,
    '[{"n": 1}]': NULL_ROW,
    "null": NULL_ROW,
    "": NULL_ROW,
    None: NULL_ROW,
}
TIMESTAMP_CASES = {
    "2024": "2024-01-01T00:00:00",
    "2024-03": "2024-03-01T00:00:00",
    " 2024-03-05 ": "2024-03-05T00:00:00",
    "2024-03-05 10:11:12": "2024-03-05T10:11:12",
    "2024-03-05T10:11:12.123456789Z": "2024-03-05T10:11:12.123456",
    "2024-03-05T23:30:00-05:00": "2024-03-06T04:30:00",
    "2024-03-10T02:30:00": "2024-03-10T02:30:00",
    "1969-12-31T23:59:59.5": "1969-12-31T23:59:59.5",
    "0001-01-01": "0001-01-01T00:00:00",
}
INVALID_TIMESTAMPS = (
    "",
    "now",
    "epoch",
    "10:11:12",
    "1709633472",
    "03/05/2024",
    "2024-02-30",
    None,
)


def test_fields_are_strictly_typed_and_independent(spark):
    parsed_df = parsing.parse_messages(
        messages(spark, JSON_PARSE_CASES), FIELDS, ["msg_offset"]
    )
    assert_same_rows(
        parsed_df,
        [(offset, *row) for offset, row in enumerate(JSON_PARSE_CASES.values())],
    )


def test_timestamp_strings_parse_to_utc_or_null(spark):
    input_df = create_df(
        spark,
        [{"text": text} for text in (*TIMESTAMP_CASES, *INVALID_TIMESTAMPS)],
        {"text": "string"},
    )
    event_time = parse_event_time(col("text"))
    assert_same_rows(
        input_df.select("text", event_time, derive_event_date(event_time)),
        [
            (text, datetime.fromisoformat(utc + "Z"), utc[:10])
            for text, utc in TIMESTAMP_CASES.items()
        ]
        + [(text, None, None) for text in INVALID_TIMESTAMPS],
    )


def test_only_quarantine_captures_all_rejected_rows(spark):
    payloads = [
        event(event_id="lands", event_type="", session_id=ABSENT),
        event(event_id="logged", event_type=None),
        event(event_id="silent", user_id="7", timestamp="soon"),
    ]
    raw_df = quality.with_raw_message(messages(spark, payloads))
    parsed_df = parsing.parse_table_rows(raw_df, keep=[quality.RAW_MESSAGE])
    assert_same_rows(
        quality.drop_missing_required(parsed_df).select("event_id"), [("lands",)]
    )
    assert_same_rows(
        quality.filter_invalid(parsed_df).select("event_id"), [("logged",)]
    )
    assert_same_rows(
        quality.quarantine_rows(parsed_df).select("event_id", "missing_fields"),
        [("logged", ["event_type"]), ("silent", ["user_id", "timestamp"])],
    )


def test_conform_to_table_reorders_fills_and_drops_columns(spark):
    schema = {"extra": "int", "amount": "int", "event_id": "string"}
    conformed_df = parsing.conform_to_table(
        create_df(spark, [{"amount": 2, "event_id": "a"}], schema)
    )
    assert dict(conformed_df.dtypes) == TABLE_SCHEMA
    assert_same_rows(conformed_df, to_tuples([{"event_id": "a", "amount": 2.0}]))


def test_address_is_flattened_only_if_json_object(spark):
    addresses = [
        {"city": "Testville", "zip": "007", "State": "ZZ"},
        {"zip": 12},
        "1 Test St",
        [],
    ]
    payloads = [
        event("checkout", shipping_address=address, total_items=1)
        for address in addresses
    ]
    checkouts_df = project_typed_payload(messages(spark, payloads), "checkout")
    assert_same_rows(
        checkouts_df.select(
            "total_items", "shipping_city", "shipping_state", "shipping_zip"
        ),
        [
            (1, "Testville", None, "007"),
            (1, None, None, "12"),
            *[(1, None, None, None)] * 2,
        ],
    )


def test_address_fields_preserve_original_json_text(spark):
    address = {"street": {"b": 1, "a": 2.0}, "zip": 12.0}
    input_df = messages(spark, [event("checkout", shipping_address=address)])
    address_df = project_typed_payload(input_df, "checkout").select(
        "shipping_street", "shipping_zip"
    )
    assert_same_rows(address_df, [('{"b":1,"a":2.0}', "12.0")])


def test_decoding_replaces_and_flags_invalid_utf8(spark, tmp_path):
    rows = make_message_rows(["é🛒", b"a\xffb", b"", None])
    assert_same_rows(
        decoded_messages(spark, write_datasets(tmp_path, topic_messages=rows)).drop(
            "message_key"
        ),
        [(0, "é🛒", True), (1, "a�b", False), (2, "", True), (3, None, None)],
    )


EVENT_STRATEGY = st.fixed_dictionaries(
    {
        "event_id": st.text(),
        "event_type": st.text(),
        "user_id": st.integers(-(2**31), 2**31 - 1),
        "timestamp": st.datetimes(timezones=st.just(UTC)),
        "price": st.none() | st.floats(allow_nan=False, allow_infinity=False),
    }
)


@settings(max_examples=5, deadline=None, derandomize=True)
@given(
    st.lists(EVENT_STRATEGY, min_size=15, max_size=30),
    st.lists(st.binary(), max_size=15),
)
def test_events_round_trip_and_arbitrary_bytes_do_not_raise(
    spark, events, random_payloads
):
    parsed_df = parsing.parse_table_rows(
        messages(spark, [*events, *random_payloads, {"timestamp": NOON}])
    )
    assert_same_rows(
        parsing.conform_to_table(quality.drop_missing_required(parsed_df)),
        to_tuples(
            row | {"event_date": row["timestamp"].date().isoformat()} for row in events
        ),
    )
