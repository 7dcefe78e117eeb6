"""Builders for small test inputs. All events, addresses and corrupt bytes are synthetic."""

import json
import os
import time
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillstream.schema import (
    BACKFILL_SCHEMA,
    ERASURE_SCHEMA,
    MESSAGE_SCHEMA,
    REQUEST_SCHEMA,
    TABLE_SCHEMA,
    to_ddl,
)

NOON = datetime(2025, 3, 1, 12, tzinfo=UTC)
SCHEMAS = {
    "api_requests": REQUEST_SCHEMA,
    "topic_messages": MESSAGE_SCHEMA,
    "backfill_events": BACKFILL_SCHEMA,
    "landed_events": TABLE_SCHEMA,
    "erasure_requests": ERASURE_SCHEMA,
}
# Sentinel value that omits a field from the event.
ABSENT = object()

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_id_counter = count()


def at(minutes: float = 0, days: float = 0) -> datetime:
    """Return a timestamp relative to ``NOON``."""
    return NOON + timedelta(minutes=minutes, days=days)


def event(event_type: object = "product_view", **overrides: object) -> dict:
    """Build a valid event with a unique ID, then apply ``overrides``."""
    defaults = {
        "event_id": f"e{next(_id_counter)}",
        "event_type": event_type,
        "user_id": 7,
        "session_id": "s1",
        "location": "Testville",
        "device": "mobile",
        "timestamp": NOON,
    }
    return {
        name: value
        for name, value in (defaults | overrides).items()
        if value is not ABSENT
    }


def landed(event_type: str = "product_view", **overrides: object) -> dict:
    """Build an event table row whose ``event_date`` partition defaults to its UTC date."""
    row = event(event_type, **overrides)
    return {"event_date": row["timestamp"].date().isoformat()} | row


def to_json(value: object) -> str:
    return json.dumps(value, default=datetime.isoformat)


def event_json_with_members(members: str, **overrides: object) -> str:
    """Serialize an event as a JSON object with ``members`` appended verbatim."""
    return f"{to_json(event(**overrides))[:-1]}, {members}}}"


def make_message_rows(
    values: Iterable[dict | str | bytes | None], first_offset: int = 0
) -> list[dict]:
    """Build message rows in the given order, all published at ``NOON``."""
    payloads = (
        to_json(value) if isinstance(value, dict) else value for value in values
    )
    encoded = (
        payload.encode() if isinstance(payload, str) else payload
        for payload in payloads
    )
    return [
        {"msg_offset": offset, "key": b"s1", "value": value, "published_at": NOON}
        for offset, value in enumerate(encoded, first_offset)
    ]


def make_request_rows(
    bodies: Iterable[dict | str | None], first_id: int = 0
) -> list[dict]:
    """Build request rows in the given order, all received at ``NOON``."""
    payloads = (to_json(body) if isinstance(body, dict) else body for body in bodies)
    return [
        {"request_id": request_id, "received_at": NOON, "body": body}
        for request_id, body in enumerate(payloads, first_id)
    ]


def to_arrow_table(rows: Sequence[dict], schema: Mapping[str, str]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, pa.schema({n: _ARROW_TYPES[t] for n, t in schema.items()})
    )


def create_df(
    spark: SparkSession, rows: Sequence[dict], schema=TABLE_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, schema), to_ddl(schema))


def messages(spark: SparkSession, values: Iterable) -> DataFrame:
    return create_df(spark, make_message_rows(values), MESSAGE_SCHEMA)


def requests(spark: SparkSession, bodies: Iterable) -> DataFrame:
    return create_df(spark, make_request_rows(bodies), REQUEST_SCHEMA)


def to_tuples(
    rows: Iterable[dict], columns: Iterable[str] = TABLE_SCHEMA
) -> list[tuple]:
    return [tuple(map(row.get, columns)) for row in rows]


def write_datasets(data_dir: Path, **datasets: Sequence[dict]) -> str:
    """Write every dataset to ``data_dir`` as Parquet. Omitted datasets are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(datasets.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_dataset(data_dir: Path, name: str) -> list[dict]:
    return pq.read_table(data_dir / f"{name}.parquet").to_pylist()


def write_stream_file(
    source_dir: Path, rows: Sequence[dict], schema=MESSAGE_SCHEMA, days_old: int = 0
) -> None:
    """Add a file to a streaming source directory, keeping it hidden until fully written."""
    source_dir.mkdir(parents=True, exist_ok=True)
    name = f"delivery-{next(_id_counter):06d}.parquet"
    pq.write_table(to_arrow_table(rows, schema), source_dir / f".{name}")
    os.utime(source_dir / f".{name}", (time.time() - days_old * 86400,) * 2)
    (source_dir / f".{name}").rename(source_dir / name)
