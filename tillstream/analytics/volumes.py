"""Event, user and message volumes, computed exactly or estimated from bounded-size sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    struct,
    trunc,
)

from tillstream.functions.event_time import utc_day
from tillstream.functions.values import is_finite, is_event_type
from tillstream.schema import PAYMENT_TYPES

# 2^14 HyperLogLog registers take at most 16 KB and have a standard error below 1%.
USER_SKETCH_BITS = 14
# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# Pre-merge per-task sketches into this many groups so that no single task receives them all.
_MERGE_GROUPS = 256


def count_by_event_type(events: DataFrame) -> DataFrame:
    """Count rows by event type, including duplicates."""
    return events.groupBy("event_type").agg(count("*").alias("event_count"))


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """Compute the event count and a mergeable HyperLogLog user sketch per event type and day."""
    return events.groupBy("event_type", utc_day("timestamp").alias("day")).agg(
        count("*").alias("event_count"),
        hll_sketch_agg("user_id", USER_SKETCH_BITS).alias("users"),
    )


def distinct_users_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per event type by day, week and month using only daily sketches."""
    period_starts = {
        "day": col("day"),
        "week": trunc("day", "week"),
        "month": trunc("day", "month"),
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        daily_sketches.select("*", inline(array(*periods)))
        .groupBy("event_type", "grain", "period_start")
        .agg(
            F.sum("event_count").alias("event_count"),
            hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
        )
    )


def amount_quantiles(
    events: DataFrame, percents: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of finite payment amounts by outcome and device."""
    probabilities = [percent / 100 for percent in percents]
    return (
        events.filter(is_event_type(*PAYMENT_TYPES) & is_finite("amount"))
        .groupBy("event_type", "device")
        .agg(
            count("*").alias("amount_count"),
            percentile_approx("amount", probabilities, QUANTILE_ACCURACY).alias(
                "amounts"
            ),
        )
        .select(
            "*",
            explode(map_from_arrays(lit(list(percents)), "amounts")).alias(
                "pct", "approx_amount"
            ),
        )
        .select("event_type", "device", "pct", "amount_count", "approx_amount")
    )


def hot_keys(messages: DataFrame, share: float = 0.001) -> DataFrame:
    """Find keys that make up at least ``share`` of keyed messages, in one pass and bounded memory.

    Every such key is reported, and none with less than half that share. This holds regardless of
    message order: a frequent-items sketch that tracks m keys has an error of at most 3.5 / m times
    the message count.
    """
    max_items_tracked = math.ceil(16 / share)
    top_k = math.ceil(2 / share)
    merged_sketch = (
        messages.filter(isnotnull("key"))
        .withColumn("group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("group")
        .agg(
            expr(f"approx_top_k_accumulate(hex(key), {max_items_tracked})").alias(
                "sketch"
            ),
            count("*").alias("messages"),
        )
        # Group by a constant so that empty input yields no rows; combining zero sketches fails.
        .groupBy(lit(True))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
            F.sum("messages").alias("keyed_messages"),
        )
    )
    estimates = expr(f"approx_top_k_estimate(sketch, {top_k})")
    return (
        merged_sketch.select(inline(estimates), "keyed_messages")
        .toDF("key_hex", "approx_count", "keyed_messages")
        .filter(col("approx_count") >= 0.75 * share * col("keyed_messages"))
    )
