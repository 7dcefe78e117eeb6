"""Session analytics. Data may be skewed: one bot session can hold a large share of all events."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    min_by,
    when,
)

from tillstream.functions.event_time import seconds_between, timestamp_sort_key, utc_day
from tillstream.functions.values import is_event_type, is_non_empty
from tillstream.operators.repeats import drop_exact_duplicates
from tillstream.operators.windows import with_next_row
from tillstream.schema import ADD_TO_CART, CHECKOUT, PAYMENT_SUCCESS, PRODUCT_VIEW
from tillstream.sources.scratch import materialize


def session_summary(events: DataFrame) -> DataFrame:
    """Summarize each session's first user, time range, activity and outcome after deduplication."""
    session_events = events.filter(is_non_empty("session_id"))
    count_exprs = {
        "event_count": count("*"),
        "view_count": count_if(is_event_type(PRODUCT_VIEW)),
        "cart_add_count": count_if(is_event_type(ADD_TO_CART)),
    }
    user_stats = (
        drop_exact_duplicates(
            session_events, "session_id", "user_id", "timestamp", "event_type"
        )
        .groupBy("session_id", "user_id")
        .agg(
            F.min("timestamp").alias("start_time"),
            F.max("timestamp").alias("end_time"),
            *[expr.alias(name) for name, expr in count_exprs.items()],
            bool_or(is_event_type(PAYMENT_SUCCESS)).alias("purchased"),
        )
    )
    # Union in the distinct products to avoid the row expansion of a second distinct aggregate.
    products = session_events.filter(is_non_empty("product_id")).select(
        "session_id", "product_id"
    )
    return (
        user_stats.unionByName(products.distinct(), allowMissingColumns=True)
        .groupBy("session_id")
        .agg(
            min_by("user_id", timestamp_sort_key("start_time", "user_id")).alias(
                "user_id"
            ),
            count("user_id").alias("user_count"),
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            *[F.sum(name).alias(name) for name in count_exprs],
            count("product_id").alias("product_count"),
            bool_or("purchased").alias("purchased"),
        )
    )


def conversion_funnel(events: DataFrame) -> DataFrame:
    """Count sessions that reach cart, checkout and payment in order, by day of first view.

    Two passes are enough for all stages: the earliest cart addition after the first view must
    precede the latest checkout before the last payment.
    """
    event_time = col("timestamp")

    def event_time_if(event_type: str, condition: Column | bool = True) -> Column:
        return when(is_event_type(event_type) & condition, event_time)

    session_events = events.filter(is_non_empty("session_id")).select(
        "session_id", "event_type", "timestamp"
    )
    session_bounds = (
        session_events.filter(is_event_type(PRODUCT_VIEW, PAYMENT_SUCCESS))
        .groupBy("session_id")
        .agg(
            F.min(event_time_if(PRODUCT_VIEW)).alias("first_view"),
            F.max(event_time_if(PAYMENT_SUCCESS)).alias("last_payment"),
        )
    )
    # Materialize this side of the join so that AQE can split a skewed session's partition.
    sessions_with_views = materialize(session_bounds.filter(isnotnull("first_view")))
    sessions = (
        session_events.filter(is_event_type(ADD_TO_CART, CHECKOUT))
        .join(sessions_with_views, "session_id")
        .unionByName(sessions_with_views, allowMissingColumns=True)
        .groupBy("session_id", utc_day("first_view").alias("day"))
        .agg(
            F.min(event_time_if(ADD_TO_CART, event_time >= col("first_view"))).alias(
                "carted_at"
            ),
            F.max(event_time_if(CHECKOUT)).alias("last_checkout"),
            F.max(event_time_if(CHECKOUT, event_time <= col("last_payment"))).alias(
                "last_paid_checkout"
            ),
        )
    )
    return (
        sessions.groupBy("day")
        .agg(
            count("*").alias("viewed"),
            count("carted_at").alias("carted"),
            count_if(col("last_checkout") >= col("carted_at")).alias("checked_out"),
            count_if(col("last_paid_checkout") >= col("carted_at")).alias("paid"),
        )
        .withColumn("conversion_rate", col("paid") / col("viewed"))
    )


def event_transitions(events: DataFrame) -> DataFrame:
    """Compute the count, probability and mean time gap of each transition between event types.

    A null ``to_type`` marks a session exit.
    """
    session_events = events.filter(is_non_empty("session_id")).select(
        "session_id", "timestamp", "event_id", "event_type"
    )
    tiebreakers = ["event_id", "event_type"]
    event_pairs = with_next_row(
        session_events,
        ["session_id"],
        tiebreakers,
        ["event_type", "timestamp"],
        drop_copies=True,
    )
    transitions = event_pairs.groupBy(
        col("event_type").alias("from_type"), col("next.event_type").alias("to_type")
    ).agg(
        count("*").alias("transition_count"),
        avg(seconds_between("timestamp", "next.timestamp")).alias("mean_gap_seconds"),
    )
    outgoing_count = F.sum("transition_count").over(Window.partitionBy("from_type"))
    return transitions.select(
        "from_type",
        "to_type",
        "transition_count",
        (col("transition_count") / outgoing_count).alias("probability"),
        "mean_gap_seconds",
    )
