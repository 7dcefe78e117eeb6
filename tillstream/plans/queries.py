"""Event table pipelines, each run against a data directory in a fresh warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    json_object_keys,
    octet_length,
    sha2,
    size,
    transform,
)

from tillstream.functions.json_values import decode_value
from tillstream.maintenance.summary import partition_counts
from tillstream.operators.parsing import parse_table_rows, parse_messages
from tillstream.plans.backfill import load_backfill
from tillstream.plans.ingest import (
    deduplicating_ingest_job,
    gate_job,
    ingest_job,
    get_invalid_log,
    land_requests,
    publish_requests,
    get_quarantine,
    get_rejected_requests_log,
    topic_archive,
)
from tillstream.schema import ENVELOPE, PAYMENT_TYPES
from tillstream.session import get_shuffle_partitions
from tillstream.sources.datasets import (
    api_requests,
    backfill_events,
    dataset_path,
    file_topic,
    landed_events,
    request_stream,
    topic_stream,
)
from tillstream.sources.topics import FileTopic
from tillstream.sources.warehouse import Warehouse, run_sql
from tillstream.streaming.jobs import run_available_now, running
from tillstream.streaming.sinks import sink_invalid_log, stream_route

# Pre-aggregate per user to reduce rows before the 8x grouping set expansion, especially for bots.
# Set the partition count explicitly, since AQE would size tasks by the pre-expansion data.
# Unlike CUBE, explode preserves partitioning by user, so the expanded rows are never shuffled.
TRAFFIC_REPORT_SQL = """
    WITH per_user AS (
        SELECT /*+ REPARTITION(:tasks, user_id) */
            event_type, device, location, user_id, count(*) AS events
        FROM IDENTIFIER(:events)
        GROUP BY ALL
    ),
    per_subset_and_user AS (
        SELECT
            by_type,
            by_device,
            by_location,
            if(by_type, event_type, NULL) AS event_type,
            if(by_device, device, NULL) AS device,
            if(by_location, location, NULL) AS location,
            user_id,
            sum(events) AS events
        FROM per_user
        LATERAL VIEW explode(array(true, false)) types AS by_type
        LATERAL VIEW explode(array(true, false)) devices AS by_device
        LATERAL VIEW explode(array(true, false)) locations AS by_location
        GROUP BY ALL
    )
    SELECT
        concat_ws(
            ',',
            if(by_type, 'event_type', NULL),
            if(by_device, 'device', NULL),
            if(by_location, 'location', NULL)
        ) AS grouped_by,
        event_type,
        device,
        location,
        sum(events) AS event_count,
        count(user_id) AS user_count
    FROM per_subset_and_user
    GROUP BY by_type, by_device, by_location, event_type, device, location
"""
_TABLE_BYTES_PER_TASK = 8 * 1024 * 1024


def ingest_topic_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire topic into the event table and return its rows."""
    warehouse = Warehouse.scratch(spark)
    run_available_now(
        ingest_job(topic_stream(spark, data_dir), warehouse, get_invalid_log(warehouse))
    )
    return warehouse.event_table().read()


def ingest_invalid_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire topic and return the log of parsed records missing an event ID or type."""
    warehouse = Warehouse.scratch(spark)
    invalid_log = get_invalid_log(warehouse)
    parsed_df = parse_table_rows(topic_stream(spark, data_dir))
    run_available_now(
        stream_route(
            parsed_df, [sink_invalid_log(invalid_log)], warehouse.checkpoint("invalid")
        )
    )
    return invalid_log.read()


def ingest_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the entire topic and return the messages that were quarantined instead of loaded."""
    warehouse = Warehouse.scratch(spark)
    quarantine = get_quarantine(warehouse)
    run_available_now(
        ingest_job(topic_stream(spark, data_dir), warehouse, quarantine=quarantine)
    )
    return quarantine.read().select(
        "msg_offset",
        "published_at",
        "event_id",
        array_join("missing_fields", ",").alias("missing_fields"),
        octet_length("value").cast("bigint").alias("value_bytes"),
    )


def stream_dedup_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the entire topic, deduplicating resent events, and return the event table."""
    warehouse = Warehouse.scratch(spark)
    run_available_now(deduplicating_ingest_job(file_topic(spark, data_dir), warehouse))
    return warehouse.event_table().read()


def archived_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the entire topic and return the raw messages with SHA-256 hashed values."""
    archive_df = topic_archive(
        topic_stream(spark, data_dir), Warehouse.scratch(spark)
    ).caught_up()
    return archive_df.select(
        "msg_offset",
        "published_at",
        F.hex("key").alias("key_hex"),
        sha2("value", 256).alias("value_sha256"),
    )


def publish_accepted_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all requests that pass validation and read the messages back from the topic."""
    topic = FileTopic(Warehouse.scratch(spark).root / "topic")
    publish_requests(api_requests(spark, data_dir), topic)

    published_schema = ENVELOPE | {"user_id": "bigint", "timestamp": "string"}
    decoded_value = decode_value(col("value"))
    return parse_messages(topic.read(), published_schema, keep=["key", "value"]).select(
        decode_value(col("key")).alias("message_key"),
        *ENVELOPE,
        (size(json_object_keys(decoded_value)) - len(ENVELOPE)).alias("extra_fields"),
        decoded_value.alias("message_value"),
    )


def stream_gate_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all requests through validation and return each rejected body with its errors."""
    warehouse = Warehouse.scratch(spark)
    topic = FileTopic(warehouse.root / "topic")
    run_available_now(gate_job(request_stream(spark, data_dir), topic, warehouse))
    errors = transform(
        "errors", lambda error: concat_ws(":", error.field_name, error.problem)
    )
    return (
        get_rejected_requests_log(warehouse)
        .read()
        .withColumn("errors", array_join(errors, ","))
    )


def requests_to_table_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all requests through validation, publishing and ingestion, and return the event table."""
    warehouse = Warehouse.scratch(spark)
    topic = FileTopic(warehouse.root / "topic")
    return land_requests(api_requests(spark, data_dir), topic, warehouse).read()


def backfill_fanout_write(
    spark: SparkSession, data_dir: str, max_files_per_partition: int = 1024
) -> DataFrame:
    """Load the backfill batch into the event table and return its rows."""
    table = Warehouse.scratch(spark).event_table()
    load_backfill(backfill_events(spark, data_dir), table, max_files_per_partition)
    return table.read()


def concurrent_stream_and_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream and backfill one table concurrently, then count rows and unique IDs per partition."""
    warehouse = Warehouse.scratch(spark)
    table = warehouse.event_table()
    with running([ingest_job(topic_stream(spark, data_dir), warehouse)]):
        load_backfill(backfill_events(spark, data_dir), table)
    return partition_counts(table.read(), "row_count", distinct_event_ids="event_id")


def scan_by_type_and_day(
    spark: SparkSession,
    data_dir: str,
    first_day: str = "2025-02-01",
    last_day: str = "2025-02-14",
) -> DataFrame:
    """Load all landed events into a partitioned table and return the payments in a date range."""
    table = Warehouse.scratch(spark).event_table()
    table.append(landed_events(spark, data_dir))
    return table.scan(PAYMENT_TYPES, first_day, last_day)


def sql_over_events(
    spark: SparkSession,
    data_dir: str,
    statement: str = TRAFFIC_REPORT_SQL,
    **arguments: object
) -> DataFrame:
    """Run SQL on the landed events. Defaults to a traffic report by type, device and location."""
    events_path = dataset_path(spark, data_dir, "landed_events")
    table = Warehouse.scratch(spark).attach_events(events_path)
    num_tasks = max(
        get_shuffle_partitions(spark), events_path.size() // _TABLE_BYTES_PER_TASK
    )
    return run_sql(spark, statement, table, {"tasks": num_tasks, **arguments})
