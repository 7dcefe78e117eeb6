"""Traffic anomaly detection: outages, surges and brute-force login attempts."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    explode,
    lit,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    timestamp_seconds,
    when,
)

from tillstream.functions.event_time import (
    DAY,
    period_index,
    period_start,
    utc_hour_of_day,
)
from tillstream.functions.values import is_non_empty
from tillstream.operators.repeats import first_sends
from tillstream.schema import LOGIN


def hourly_volume_anomalies(
    events: DataFrame, days: int = 14, deviations: int = 3
) -> DataFrame:
    """Find hours with anomalous event counts relative to the same hour on the previous ``days``.

    A day is evaluated only if it and all baseline days have events; an empty hour counts as 0.
    A count is anomalous if it is more than ``deviations`` sample standard deviations from the mean.
    """
    hourly_counts = (
        events.groupBy(
            period_index("timestamp", DAY).alias("day"),
            utc_hour_of_day("timestamp").alias("hour"),
        )
        .count()
        .groupBy("day")
        .agg(map_from_entries(collect_list(struct("hour", "count"))).alias("by_hour"))
        .withColumn("hour", explode(sequence(lit(0), lit(23))))
        .withColumn("event_count", coalesce(col("by_hour")[col("hour")], lit(0)))
    )

    baseline_window = Window.partitionBy("hour").orderBy("day").rangeBetween(-days, -1)
    count = col("event_count").cast("decimal(15,0)")
    total = col("total")
    sum_of_squares = col("squares")
    with_baseline = hourly_counts.withColumns(
        {
            "days_seen": F.count("*").over(baseline_window),
            "total": F.sum(count).over(baseline_window),
            "squares": F.sum(count * count).over(baseline_window),
        }
    ).filter(col("days_seen") == days)

    # Square and cross-multiply the z-score test so that rounding can't affect borderline cases.
    scaled_diff = days * count - total
    scaled_variance = days * sum_of_squares - total * total
    return with_baseline.filter(
        (days - 1) * scaled_diff * scaled_diff > deviations**2 * days * scaled_variance
    ).select(
        timestamp_seconds((col("day") * 24 + col("hour")) * 3600).alias("hour_start"),
        "event_count",
        (total.cast("double") / days).alias("baseline_mean"),
        sqrt(scaled_variance.cast("double") / (days * (days - 1))).alias(
            "baseline_stddev"
        ),
        when(scaled_diff > 0, "surge").otherwise("drop").alias("direction"),
    )


def login_failure_bursts(
    messages: DataFrame,
    window: timedelta = timedelta(minutes=10),
    min_failures: int = 5,
) -> DataFrame:
    """Find bursts of failed logins per IP address and tumbling window, counting accounts tried."""
    logins = first_sends(messages, "ip_address", "success", types=[LOGIN])
    is_failure = ~col("success")
    return (
        logins.filter(is_non_empty("ip_address"))
        .groupBy("ip_address", period_start("timestamp", window).alias("window_start"))
        .agg(
            count_if(is_failure).alias("failed_logins"),
            count_distinct(when(is_failure, col("user_id"))).alias("users_tried"),
            count_if("success").alias("successful_logins"),
        )
        .filter(col("failed_logins") >= min_failures)
    )
