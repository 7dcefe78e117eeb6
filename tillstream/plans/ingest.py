"""Publish posted requests to the topic and ingest topic messages into the event table."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if

from tillstream.operators.gate import (
    REJECTED_SCHEMA,
    accepted_requests,
    encode_keyed_json,
    gate_verdicts,
)
from tillstream.operators.parsing import (
    landing_events,
    parse_table_rows,
    parse_messages,
)
from tillstream.operators.quality import (
    QUARANTINE_SCHEMA,
    RAW_MESSAGE,
    clear_raw_message_if_valid,
    any_null,
    with_raw_message,
)
from tillstream.schema import (
    MESSAGE_SCHEMA,
    REQUIRED_FIELDS,
    STORED_FIELDS,
    field_types,
)
from tillstream.sources.event_table import EventTable
from tillstream.sources.loads import Appendable, AppendLog
from tillstream.sources.topics import Topic
from tillstream.sources.warehouse import Warehouse
from tillstream.streaming.first_seen import append_deduplicated_events
from tillstream.streaming.jobs import LiveView, StreamJob, run_available_now
from tillstream.streaming.sinks import (
    Route,
    sink_invalid_log,
    sink_quarantine,
    sink_table_append,
    stream_route,
)


def get_invalid_log(warehouse: Warehouse) -> AppendLog:
    """Return the log of parsed records that are missing an event id or event type."""
    return warehouse.log("invalid_records", STORED_FIELDS | {"event_date": "string"})


def get_quarantine(warehouse: Warehouse) -> AppendLog:
    """Return the quarantine log of rejected raw messages and their missing fields."""
    return warehouse.log("quarantine", QUARANTINE_SCHEMA)


def get_archive(warehouse: Warehouse) -> AppendLog:
    """Return the archive of raw topic messages."""
    return warehouse.log("topic_archive", MESSAGE_SCHEMA)


def get_rejected_requests_log(warehouse: Warehouse) -> AppendLog:
    """Return the log of rejected requests, stored in full with their validation errors."""
    return warehouse.log("rejected_requests", REJECTED_SCHEMA)


def ingest_job(
    messages: DataFrame,
    warehouse: Warehouse,
    invalid_log: Appendable | None = None,
    quarantine: Appendable | None = None,
) -> StreamJob:
    """Build the main job, which parses a message stream and appends valid events to the table.

    Each message is ingested exactly once across restarts and replays, but an event sent twice is
    written twice. The table schema determines which fields are parsed, so a restart picks up new
    columns. Each query progress report includes the batch's ``messages`` and ``rejected`` counts.
    """
    table = warehouse.event_table()
    routes = [sink_table_append(table)]
    if invalid_log is not None:
        routes.append(sink_invalid_log(invalid_log))
    if quarantine is None:
        rows = parse_table_rows(messages, table.schema())
    else:
        rows = parse_table_rows(
            with_raw_message(messages), table.schema(), keep=[RAW_MESSAGE]
        )
        rows = clear_raw_message_if_valid(rows)
        routes.append(sink_quarantine(quarantine))
    rejected_count = count_if(any_null(REQUIRED_FIELDS))
    rows = rows.observe(
        "ingest", count("*").alias("messages"), rejected_count.alias("rejected")
    )
    return stream_route(rows, routes, warehouse.checkpoint("ingest"))


def deduplicating_ingest_job(topic: Topic, warehouse: Warehouse) -> StreamJob:
    """Build a job like ``ingest_job`` that writes only the first valid message per event id."""
    table = warehouse.event_table()
    parse = partial(landing_events, schema=table.schema())
    return append_deduplicated_events(
        topic, parse, table, warehouse, "deduplicating_ingest"
    )


def quarantine_job(messages: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Build a quarantine-only job to run alongside ``deduplicating_ingest_job``."""
    required = field_types(*REQUIRED_FIELDS)
    rows = parse_messages(with_raw_message(messages), required, keep=[RAW_MESSAGE])
    route = sink_quarantine(get_quarantine(warehouse))
    return stream_route(rows, [route], warehouse.checkpoint("quarantine"))


def topic_archive(messages: DataFrame, warehouse: Warehouse) -> LiveView:
    """Archive every message so daily partitions can be rebuilt after topic retention expires."""
    archive = get_archive(warehouse)
    archive_route = Route(lambda batch: batch, archive)
    job = stream_route(messages, [archive_route], warehouse.checkpoint("topic_archive"))
    return LiveView(job, archive.read)


def publish_requests(
    requests: DataFrame, topic: Appendable, load_id: str | None = None
) -> None:
    """Validate requests and publish only the accepted ones, as JSON keyed by session id."""
    topic.append(encode_keyed_json(accepted_requests(requests)), load_id)


def gate_job(requests: DataFrame, topic: Appendable, warehouse: Warehouse) -> StreamJob:
    """Build a streaming job that publishes accepted requests and logs rejected ones."""

    def build_route(struct_col: str, sink: Appendable) -> Route:
        return Route(
            lambda batch: batch.dropna(subset=struct_col).select(f"{struct_col}.*"),
            sink,
        )

    routes = [
        build_route("message", topic),
        build_route("rejected", get_rejected_requests_log(warehouse)),
    ]
    return stream_route(gate_verdicts(requests), routes, warehouse.checkpoint("gate"))


def land_requests(
    requests: DataFrame, topic: Topic, warehouse: Warehouse, load_id: str | None = None
) -> EventTable:
    """Validate and publish posted requests, then ingest the topic into the event table."""
    publish_requests(requests, topic, load_id)
    run_available_now(ingest_job(topic.stream(), warehouse))
    return warehouse.event_table()
