"""Test request validation against a pure Python reference. The malformed bodies are synthetic."""

import json
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, input_file_name

from tests.compare import assert_same_rows, collect_rows
from tests.faults import crash_before_commit
from tests.odd_data import make_edge_case_bodies
from tests.rows import (
    to_json,
    write_stream_file,
    event,
    make_request_rows,
    requests,
    event_json_with_members,
    write_datasets,
)
from tillstream.operators.queries import request_extra_fields
from tillstream.plans.ingest import (
    gate_job,
    publish_requests,
    get_rejected_requests_log,
)
from tillstream.plans.queries import publish_accepted_requests
from tillstream.schema import ENVELOPE, REQUEST_SCHEMA, to_ddl
from tillstream.streaming.jobs import run_available_now

VALID_BODY = to_json(event())
INVALID_JSON_VALUES = (
    '"raw\nbreak"',
    '"bad \\x escape"',
    "'quoted'",
    "01",
    "[1,]",
    '["raw\ttab"]',
    "tru",
)
BODIES = [
    *make_edge_case_bodies(),
    *(
        VALID_BODY + suffix
        for suffix in (
            "",
            "",
            " \n",
            "}",
            "]",
            ",",
            ', "a": {}',
            VALID_BODY,
            "," + VALID_BODY,
        )
    ),
    *(
        event_json_with_members(f'"{name}": {value}')
        for name in ("device", "note")
        for value in INVALID_JSON_VALUES
    ),
    *('{"device": ' + value + ", " + VALID_BODY[1:] for value in INVALID_JSON_VALUES),
    json.dumps(event(timestamp="soon", extra={"a": [1.0]}), indent=2),
    event_json_with_members(
        '"user_id": 1.2e1, "quantity": 2.0, "note": "tab\\t\\u00e9", "none": null'
    ),
    event_json_with_members(
        '"user_id": "+0012", "inner": {"a": 1, "a": 2}, "": "no name"'
    ),
    event_json_with_members(
        '"user_id": "9223372036854775807", "twice": 1, "twice": "last"'
    ),
    event_json_with_members('"user_id": "9223372036854775808"'),
]
JSON_TYPE_NAMES = {
    str: "string",
    bool: "boolean",
    dict: "object",
    list: "array",
    type(None): "null",
}


def accepted_form(body: str | None) -> dict | None:
    try:
        payload = json.loads(body or "")
    except ValueError:
        return None
    if not isinstance(payload, dict):
        return None
    user_id = payload.get("user_id")
    if isinstance(user_id, str) and re.fullmatch(r" *[+-]?[0-9]+ *", user_id):
        user_id = int(user_id)
    is_bigint = (
        type(user_id) in (int, float)
        and user_id == int(user_id)
        and -(2**63) <= user_id < 2**63
    )
    has_required_strings = all(
        isinstance(payload.get(name), str) for name in ENVELOPE if name != "user_id"
    )
    return (
        payload | {"user_id": int(user_id)}
        if is_bigint and has_required_strings
        else None
    )


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_datasets(
        tmp_path_factory.mktemp("gate"), api_requests=make_request_rows(BODIES)
    )


def test_published_messages_match_accepted_bodies(spark, data_dir):
    def to_canonical_json(value: dict) -> str:
        return json.dumps(value, sort_keys=True)

    published = collect_rows(publish_accepted_requests(spark, data_dir))
    assert_same_rows(
        [(*row[:-1], to_canonical_json(json.loads(row[-1]))) for row in published],
        [
            (
                body["session_id"],
                *map(body.get, ENVELOPE),
                len(body) - len(ENVELOPE),
                to_canonical_json(body),
            )
            for body in filter(None, map(accepted_form, BODIES))
        ],
    )


def test_extra_fields_preserve_json_type_and_value(spark, data_dir):
    def to_typed_columns(value) -> tuple:
        json_type = JSON_TYPE_NAMES.get(type(value), "number")
        text = {"string": value, "boolean": json.dumps(value)}.get(json_type)
        nested = value if json_type in ("object", "array") else None
        return json_type, text, float(value) if json_type == "number" else None, nested

    actual = collect_rows(request_extra_fields(spark, data_dir))
    assert_same_rows(
        [(*row[:-1], row[-1] and json.loads(row[-1])) for row in actual],
        [
            (request_id, name, *to_typed_columns(value))
            for request_id, body in enumerate(BODIES)
            for name, value in (accepted_form(body) or {}).items()
            if name not in ENVELOPE
        ],
    )


def test_key_maps_to_same_partition_across_publishes(spark, topic):
    for _ in range(2):
        publish_requests(
            requests(spark, [event(session_id=f"s{n % 9}") for n in range(40)]), topic
        )
    partitions_by_key = defaultdict(set)
    for key, file_path in (
        topic.read().select(F.hex("key"), input_file_name()).collect()
    ):
        partitions_by_key[key].add(file_path.split("/")[-2])
    assert len(partitions_by_key) == 9 and all(
        len(partitions) == 1 for partitions in partitions_by_key.values()
    )
    assert len(set.union(*partitions_by_key.values())) > 1


def test_gate_job_processes_each_request_exactly_once(
    spark, warehouse, topic, tmp_path
):
    def build_job():
        request_stream = spark.readStream.schema(to_ddl(REQUEST_SCHEMA)).parquet(
            str(tmp_path / "posted")
        )
        return gate_job(request_stream, topic, warehouse)

    write_stream_file(
        tmp_path / "posted", make_request_rows([event(), "junk"]), REQUEST_SCHEMA
    )
    crash_before_commit(build_job())
    write_stream_file(
        tmp_path / "posted",
        make_request_rows([event(device=1), event()], 2),
        REQUEST_SCHEMA,
    )
    run_available_now(build_job())
    assert_same_rows(topic.read().select("msg_offset"), [(0,), (3,)])
    assert_same_rows(
        get_rejected_requests_log(warehouse)
        .read()
        .select("request_id", inline("errors")),
        [(1, "body", "malformed"), (2, "device", "wrong_type")],
    )
