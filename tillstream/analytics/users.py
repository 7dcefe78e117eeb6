"""User analytics: activity, retention and linked accounts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    sequence,
    when,
)

from tillstream.functions.event_time import utc_day, utc_week
from tillstream.functions.values import is_event_type, is_non_empty
from tillstream.operators.components import connected_components
from tillstream.operators.windows import Measure, with_group_totals
from tillstream.schema import LOGIN
from tillstream.sources.scratch import materialize

ACTIVE_USER_WINDOW_DAYS = {"daily_users": 1, "weekly_users": 7, "monthly_users": 30}


def active_users(events: DataFrame) -> DataFrame:
    """Count exact daily, weekly and monthly active users, and new users, for each day with events.

    Each active day covers the days until the user's next one, so a user is counted once in any
    rolling window. Users are aggregated by coverage length (``reach``) before it is exploded into
    one row per covered day.
    """
    max_window_days = max(ACTIVE_USER_WINDOW_DAYS.values())
    user_window = Window.partitionBy("user_id").orderBy("day")
    days_covered = least(
        datediff(lead("day").over(user_window), "day"), lit(max_window_days)
    )
    user_counts = (
        events.select("user_id", utc_day("timestamp").alias("day"))
        .distinct()
        .select(
            "day",
            days_covered.alias("reach"),
            lag("day").over(user_window).isNull().alias("is_new"),
        )
        .groupBy("day", "reach", "is_new")
        .count()
    )
    day_offset = col("age")

    def count_users_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        user_counts.withColumn("age", explode(sequence(lit(0), col("reach") - 1)))
        .groupBy(date_add("day", day_offset).alias("day"))
        .agg(
            *[
                count_users_if(day_offset < days).alias(name)
                for name, days in ACTIVE_USER_WINDOW_DAYS.items()
            ],
            count_users_if((day_offset == 0) & col("is_new")).alias("new_users"),
        )
        .filter(col("daily_users") > 0)
    )


def cohort_retention(events: DataFrame) -> DataFrame:
    """Compute weekly active users and retention, with cohorts defined by first active week."""
    cohort_week = F.min("week").over(Window.partitionBy("user_id"))
    weeks_since = (datediff("week", "cohort_week") / 7).cast("int")
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return (
        events.select("user_id", utc_week("timestamp").alias("week"))
        .distinct()
        .withColumn("cohort_week", cohort_week)
        .groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(count("*").alias("active_users"))
        .withColumn("cohort_users", cohort_size)
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )


def linked_accounts(events: DataFrame) -> DataFrame:
    """Group users who logged in into connected components based on shared IP addresses.

    Users are linked only to the lowest user ID on each address (its anchor) rather than pairwise,
    so a heavily shared address produces just one edge per user.
    """
    logins = events.filter(is_event_type(LOGIN) & is_non_empty("ip_address"))
    anchor_measures = {"anchor": Measure(F.min, col("user_id"))}
    ip_user_pairs = logins.select("ip_address", "user_id").distinct()
    edges = materialize(
        with_group_totals(
            ip_user_pairs, ["ip_address"], anchor_measures, "user_id"
        ).select("user_id", "anchor")
    )
    components = connected_components(edges.toDF("a", "b")).toDF("user_id", "root")

    # Count each IP address only for its anchor user so that it is counted once per group.
    address_count = count_if(col("user_id") == col("anchor")).alias("addresses")
    members = (
        edges.groupBy("user_id")
        .agg(address_count)
        .join(components, "user_id", "left")
        .withColumn("group_id", coalesce("root", "user_id"))
    )
    group_measures = {
        "group_users": Measure(F.sum, lit(1)),
        "group_addresses": Measure(F.sum, col("addresses")),
    }
    return with_group_totals(members, ["group_id"], group_measures, "user_id").select(
        "user_id", "group_id", *group_measures
    )
