"""Audits for completeness, duplicates and latency from the API gate to the topic to the table."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnotnull,
    lit,
    when,
)

from tillstream.functions.event_time import (
    DAY,
    HOUR,
    parse_event_time,
    period_start,
    seconds_between,
    utc_day,
)
from tillstream.functions.values import is_non_empty
from tillstream.operators.gate import accepted_requests, is_accepted, validate_envelope
from tillstream.operators.joins import anti_join
from tillstream.operators.parsing import (
    parse_json_permissive,
    parse_messages,
    valid_events,
)
from tillstream.operators.quality import any_null
from tillstream.operators.repeats import filter_duplicate_ids
from tillstream.schema import PARTITION_COLUMNS, REQUIRED_FIELDS, field_types, quoted

# Exclusive upper bounds. A delay is assigned to the first bucket that matches.
DELAY_BUCKETS = {
    "early": timedelta(0),
    "under_1m": timedelta(minutes=1),
    "under_1h": HOUR,
    "under_1d": DAY,
}


def reconcile(messages: DataFrame, events: DataFrame) -> DataFrame:
    """Count missing and surplus table rows relative to valid messages, by event type and day.

    Records are matched one to one on event ID, type and timestamp. Both sides are counted in a
    single aggregation because a join would fan out on duplicate IDs.
    """
    key_columns = ["event_id", "event_type", "timestamp"]
    on_topic = col("on_topic")
    counts_df = (
        valid_events(messages)
        .select(*key_columns, lit(True).alias("on_topic"))
        .unionByName(events.select(*key_columns, lit(False).alias("on_topic")))
        .groupBy(*key_columns)
        .agg(count_if(on_topic).alias("sent"), count_if(~on_topic).alias("landed"))
    )
    count_diff = col("sent") - col("landed")
    return counts_df.groupBy("event_type", utc_day("timestamp").alias("day")).agg(
        F.sum("sent").alias("message_count"),
        F.sum("landed").alias("table_rows"),
        F.sum(greatest(count_diff, lit(0))).alias("missing_rows"),
        F.sum(greatest(-count_diff, lit(0))).alias("surplus_rows"),
    )


def lost_requests(requests: DataFrame, messages: DataFrame) -> DataFrame:
    """Return accepted requests whose event ID is not in any message, valid or invalid.

    Requests received after the topic's latest message are excluded, as they may still be in flight.
    """
    last_published_at = messages.agg(F.max("published_at")).scalar()
    expected_df = accepted_requests(
        requests.filter(col("received_at") <= last_published_at)
    )
    columns = ["request_id", "received_at", "event_id", "event_type", "session_id"]
    published_ids_df = parse_messages(messages, field_types("event_id"))
    return anti_join(expected_df.select(*columns), published_ids_df, "event_id").select(
        *columns
    )


def publish_delays(
    requests: DataFrame, messages: DataFrame, slow: timedelta = timedelta(seconds=1)
) -> DataFrame:
    """Compute publish counts and latency for accepted events, by hour received.

    Each event is measured once, from its first request to its first message, so retries on either
    side don't inflate the counts. A negative delay indicates clock skew between gate and producer.
    """
    received_df = accepted_requests(requests).select("event_id", "received_at")
    published_df = parse_messages(
        messages, field_types("event_id"), keep=["published_at"]
    )
    delay = seconds_between("received_at", "published_at")
    return (
        received_df.unionByName(published_df, allowMissingColumns=True)
        .filter(is_non_empty("event_id"))
        .groupBy("event_id")
        .agg(
            F.min("received_at").alias("received_at"),
            F.min("published_at").alias("published_at"),
        )
        .filter(isnotnull("received_at"))
        .groupBy(period_start("received_at", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("accepted_events"),
            count(delay).alias("published_events"),
            count_if(delay > slow.total_seconds()).alias("slow_events"),
            avg(delay).alias("mean_delay_seconds"),
            F.max(delay).alias("max_delay_seconds"),
        )
    )


def gate_disagreements(requests: DataFrame) -> DataFrame:
    """Count requests by validation result at the gate, at direct ingest and at post-gate ingest.

    Requests that pass the gate but fail ingest are acknowledged and then silently dropped.
    """
    is_valid_after_gate = (
        is_accepted()
        & col("user_id").try_cast("int").isNotNull()
        & parse_event_time(col("timestamp")).isNotNull()
    )
    validated_df = validate_envelope(requests).select(
        "request_id",
        "body",
        is_accepted().alias("gate_accepts"),
        is_valid_after_gate.alias("lands_after_gate"),
    )
    parsed_df = parse_json_permissive(
        validated_df,
        col("body"),
        field_types(*REQUIRED_FIELDS),
        keep=validated_df.columns,
    )
    valid_if_direct = (~any_null(REQUIRED_FIELDS)).alias("valid_if_direct")
    return parsed_df.groupBy("gate_accepts", valid_if_direct, "lands_after_gate").agg(
        count("*").alias("request_count"), F.min("request_id").alias("first_request_id")
    )


def repeated_ids(events: DataFrame) -> DataFrame:
    """Summarize duplicate event IDs. One version indicates retries; several indicate a conflict."""
    versions_df = (
        filter_duplicate_ids(events)
        .groupBy(*map(quoted, events.columns))
        .agg(count("*").alias("_copies"))
    )
    return (
        versions_df.groupBy("event_id")
        .agg(
            F.sum("_copies").alias("copies"),
            count("*").alias("versions"),
            count_distinct(*PARTITION_COLUMNS).alias("partition_count"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
        )
        .filter(col("copies") > 1)
    )


def arrival_delays(messages: DataFrame) -> DataFrame:
    """Count messages and the distinct event dates they affect, by publish date and delay bucket."""
    delay = seconds_between("timestamp", "published_at")
    buckets = [
        when(delay < bound.total_seconds(), name)
        for name, bound in DELAY_BUCKETS.items()
    ]
    bucket_stats_df = (
        valid_events(messages)
        .groupBy(
            utc_day("published_at").alias("day"),
            coalesce(*buckets, lit("longer")).alias("band"),
        )
        .agg(
            count("*").alias("message_count"),
            count_distinct(utc_day("timestamp")).alias("event_days"),
            F.max(delay).alias("max_delay_seconds"),
        )
    )
    share = col("message_count") / F.sum("message_count").over(
        Window.partitionBy("day")
    )
    return bucket_stats_df.select(
        "day",
        "band",
        "message_count",
        share.alias("share"),
        "event_days",
        "max_delay_seconds",
    )


def wrong_clocks(
    messages: DataFrame,
    ahead: timedelta = timedelta(minutes=1),
    behind: timedelta = 365 * DAY,
) -> DataFrame:
    """Find sessions with clock skew and count their events dated outside the publish date.

    An event can't be published before it occurs, so a session's minimum delay bounds its skew.
    Late delivery can explain a delay of days, but not a delay of ``behind`` on every event.
    """
    clock_skew = col("clock_error_seconds")
    return (
        valid_events(messages, "session_id")
        .filter(is_non_empty("session_id"))
        .groupBy("session_id")
        .agg(
            count("*").alias("message_count"),
            count_if(utc_day("timestamp") != utc_day("published_at")).alias(
                "on_other_day"
            ),
            F.max(seconds_between("published_at", "timestamp")).alias(
                "clock_error_seconds"
            ),
        )
        .filter(
            (clock_skew > ahead.total_seconds())
            | (clock_skew < -behind.total_seconds())
        )
    )
