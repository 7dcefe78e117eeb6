"""One-week forecast of hourly event volume by type, for capacity planning."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    inline,
    lit,
    median,
    percentile,
    pmod,
    sequence,
    struct,
    timestamp_seconds,
    try_divide,
    when,
)

from tillstream.functions.event_time import HOUR, period_index
from tillstream.functions.values import is_event_type
from tillstream.schema import EVENT_TYPES
from tillstream.sources.scratch import materialize

_HOURS_IN_WEEK = 168


def forecast_week(events: DataFrame, start: datetime) -> DataFrame:
    """Return forecast and actual counts per event type for each of the 168 hours from ``start``.

    The baseline for each hour of the week is its median over all earlier weeks, which is robust to
    outages and spikes. Each week is weighted by its median daily volume, so sparse weeks caused by
    clock skew have negligible weight. The baseline is smoothed into the product of a day-of-week
    level and an hour-of-day profile, then split across event types by their historical shares.
    """
    first_hour = period_index(lit(start), HOUR)
    counts = _hourly_counts(events, start)
    # From here on there is one row per hour of each week that has events.
    hour = col("hour")
    total = sum(col(event_type) for event_type in EVENT_TYPES)
    day_total = F.sum(total).over(Window.partitionBy(floor(hour / 24)))
    daily_median = median("day_total").over(
        Window.partitionBy(floor(hour / _HOURS_IN_WEEK))
    )
    hourly_stats = (
        counts.withColumn("day_total", day_total)
        .withColumn("week_weight", 1 + floor(daily_median))
        .groupBy(pmod(hour, lit(_HOURS_IN_WEEK)).alias("hour"))
        .agg(
            percentile(when(hour < 0, total), 0.5, col("week_weight")).alias("typical"),
            F.sum(when(hour < 0, total)).alias("past"),
            *[
                F.sum(when(hour < 0, col(name))).alias(f"past_{name}")
                for name in EVENT_TYPES
            ],
            *[F.sum(when(hour >= 0, col(name))).alias(name) for name in EVENT_TYPES],
        )
    )

    whole_week = Window.partitionBy()
    day_level = F.sum("typical").over(Window.partitionBy(floor(hour / 24)))
    hourly_profile = try_divide(
        F.sum("typical").over(Window.partitionBy(hour % 24)),
        F.sum("typical").over(whole_week),
    )

    def build_forecast(name: str):
        share = try_divide(
            F.sum(f"past_{name}").over(whole_week), F.sum("past").over(whole_week)
        )
        return struct(
            lit(name).alias("event_type"),
            col(name).alias("actual_count"),
            coalesce(day_level * hourly_profile * share, lit(0.0)).alias(
                "forecast_count"
            ),
        )

    hour_start = timestamp_seconds((first_hour + hour) * 3600).alias("hour_start")
    return hourly_stats.select(
        hour_start, array(*map(build_forecast, EVENT_TYPES)).alias("types")
    ).select("hour_start", inline("types"))


def _hourly_counts(events: DataFrame, start: datetime) -> DataFrame:
    """Count events by type and ``hour`` offset from ``start``, through the forecast week."""
    timestamp = col("timestamp")
    hour = period_index(timestamp, HOUR) - period_index(lit(start), HOUR)
    counts = materialize(
        events.filter(
            (timestamp < start + timedelta(weeks=1)) & is_event_type(*EVENT_TYPES)
        )
        .groupBy(hour.alias("hour"))
        .agg(*[count_if(is_event_type(name)).alias(name) for name in EVENT_TYPES])
    )
    weeks = counts.select(floor(col("hour") / _HOURS_IN_WEEK).alias("week"))
    week_start = col("week") * _HOURS_IN_WEEK
    hours = explode(sequence(week_start, week_start + _HOURS_IN_WEEK - 1)).alias("hour")
    all_hours = weeks.union(events.sparkSession.range(1)).distinct().select(hours)
    return all_hours.join(counts, "hour", "left").fillna(0)
