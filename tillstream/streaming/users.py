"""Live views of the latest user profiles and of traffic from new and known users."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    count,
    count_if,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from tillstream.functions.event_time import utc_day
from tillstream.functions.values import is_event_type, is_non_empty
from tillstream.operators.parsing import valid_events
from tillstream.schema import PAYMENT_SUCCESS
from tillstream.sources.file_streams import UNBOUNDED_BATCH_OPTIONS
from tillstream.sources.loads import Batch
from tillstream.sources.scratch import cached
from tillstream.sources.warehouse import Warehouse
from tillstream.streaming.days import day_range_predicate
from tillstream.streaming.jobs import LiveView, StreamJob
from tillstream.streaming.sinks import upsert_live_view

_PROFILE_FIELDS = ("device", "location", "ip_address")


def user_profiles(messages: DataFrame, warehouse: Warehouse) -> LiveView:
    """Track each user's first and last seen times and latest device, location and IP address.

    Each field tracks its own timestamp, so a late message never overwrites a newer value and a
    missing field never clears an existing one.
    """

    def latest_non_empty(field: str) -> Column:
        sort_key = when(is_non_empty(field), struct("timestamp", "msg_offset"))
        return max_by(field, sort_key).alias(f"last_{field}")

    profiles = (
        valid_events(messages, *_PROFILE_FIELDS)
        .groupBy("user_id")
        .agg(
            count("*").alias("message_count"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
            *map(latest_non_empty, _PROFILE_FIELDS),
        )
    )
    return upsert_live_view(profiles, warehouse, "user_profiles", ["user_id"])


def new_and_known_users(
    messages: DataFrame, warehouse: Warehouse, history: DataFrame
) -> LiveView:
    """Count daily events, users and payments by user segment (``standing``): buyer or visitor
    for users found in ``history``, otherwise new.

    Segments are persisted on the first run, so they stay fixed even if the history later grows.
    The first micro-batch loads them into the state store, where later batches look up their users.
    """
    segment_log = warehouse.log(
        "user_standings", {"user_id": "int", "standing": "string"}
    )
    segment = when(bool_or(is_event_type(PAYMENT_SUCCESS)), "buyer").otherwise(
        "visitor"
    )
    segment_log.append(
        history.groupBy("user_id").agg(segment.alias("standing")), "history"
    )

    user_day_key = ["day", "user_id"]
    seen_users_table = warehouse.result(
        "users_by_day", "day date, user_id int", user_day_key
    )
    totals_table = warehouse.result(
        "new_and_known_users",
        "day date, standing string, event_count bigint, user_count bigint, payment_count bigint",
        ["day", "standing"],
    )

    def write_batch(batch_df: DataFrame, batch: Batch) -> bool:
        aggregated = batch_df.groupBy(*user_day_key, "standing").agg(
            count("*").alias("event_count"),
            count_if("is_payment").alias("payment_count"),
        )
        with cached(aggregated):
            per_user = aggregated.filter(isnotnull("day")).drop("standing")
            known_users = aggregated.filter(isnotnull("standing")).select(
                "user_id", "standing"
            )
            seen_users = seen_users_table.read().filter(day_range_predicate(per_user))
            increments = (
                per_user.join(
                    seen_users.withColumn("user_count", lit(0)), user_day_key, "left"
                )
                .join(known_users, "user_id", "left")
                .fillna({"user_count": 1, "standing": "new"})
            )
            # Write totals first, or a failure between the writes would mark uncounted users as seen.
            totals_table.add_up(increments.drop("user_id"), batch)
            return seen_users_table.upsert(per_user.select(*user_day_key), batch)

    events = valid_events(messages).select(
        utc_day("timestamp").alias("day"),
        "user_id",
        is_event_type(PAYMENT_SUCCESS).alias("is_payment"),
    )
    segment_stream = segment_log.stream(**UNBOUNDED_BATCH_OPTIONS)
    users = segment_stream.unionByName(
        events.select("user_id"), allowMissingColumns=True
    )
    user_segments = users.groupBy("user_id").agg(F.max("standing").alias("standing"))
    checkpoint = warehouse.checkpoint("new_and_known_users")
    job = StreamJob(
        events.unionByName(user_segments, allowMissingColumns=True),
        write_batch,
        checkpoint,
    )
    return LiveView(job, totals_table.read)
