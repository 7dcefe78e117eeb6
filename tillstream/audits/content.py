"""Data quality checks on the values in raw messages and landed events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    is_variant_null,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
)

from tillstream.functions.event_time import parse_event_time, utc_day
from tillstream.functions.json_values import json_kind, strict_cast
from tillstream.functions.values import is_finite
from tillstream.operators.parsing import parse_messages, explode_raw_fields
from tillstream.schema import CATEGORIES, DEVICES, EVENT_TYPES, FIELD_TYPES, quoted

_STRICTLY_TYPED = {
    name: sql_type
    for name, sql_type in FIELD_TYPES.items()
    if sql_type in ("int", "double", "boolean")
}


def mistyped_fields(messages: DataFrame) -> DataFrame:
    """Count non-null raw values, and those that parse to null, per publish date and field."""
    raw_field_types = dict.fromkeys(_STRICTLY_TYPED, "variant") | {
        "timestamp": "string"
    }
    field_checks = {
        name: (
            isnotnull(name) & ~is_variant_null(name),
            strict_cast(col(name), sql_type),
        )
        for name, sql_type in _STRICTLY_TYPED.items()
    }
    field_checks["timestamp"] = isnotnull("timestamp"), parse_event_time(
        col("timestamp")
    )
    count_exprs = [
        struct(
            lit(name).alias("field_name"),
            count_if(is_present).alias("sent_count"),
            (count_if(is_present) - count(parsed_value)).alias("lost_count"),
        )
        for name, (is_present, parsed_value) in field_checks.items()
    ]
    parsed = parse_messages(messages, raw_field_types, keep=["published_at"])
    with_day = parsed.withColumn("day", utc_day("published_at"))
    return _aggregate_and_unpivot_counts(with_day, "day", count_exprs).filter(
        col("sent_count") > 0
    )


def field_drift(messages: DataFrame) -> DataFrame:
    """Report schema drift as the date range and frequency of each event type, field and JSON type.

    A late ``first_day`` indicates a new field or a type change, and an early ``last_day`` one that
    clients stopped sending. ``share`` is relative to the event type's valid messages.
    """
    day = utc_day("published_at")
    parsed = parse_messages(messages, {"event_type": "string"}, messages.columns)
    field_stats = (
        explode_raw_fields(parsed, "event_type", "published_at")
        .groupBy("event_type", "field_name", json_kind(col("sent")).alias("json_kind"))
        .agg(
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
            count("*").alias("message_count"),
        )
    )
    # Every valid message has a user_id, so that field's count is the total for the event type.
    user_id_count = when(col("field_name") == "user_id", col("message_count"))
    event_type_total = F.sum(user_id_count).over(Window.partitionBy("event_type"))
    return field_stats.withColumn("share", col("message_count") / event_type_total)


def build_value_rules() -> dict[str, Column]:
    """Map each rule name to its violation predicate. Null values never violate a rule."""

    def is_invalid_amount(name: str) -> Column:
        return isnotnull(name) & ~(is_finite(name) & (col(name) > 0))

    return {
        "unknown_type": ~col("event_type").isin(*EVENT_TYPES),
        "unknown_device": ~col("device").isin(*DEVICES),
        "unknown_category": ~col("category").isin(*CATEGORIES),
        "bad_product_id": ~col("product_id").rlike(r"^P[0-9]{4}\z"),
        "bad_quantity": ~col("quantity").between(1, 5),
        "bad_price": is_invalid_amount("price"),
        "bad_amount": is_invalid_amount("amount"),
        "empty_event_id": col("event_id") == "",
    }


def rule_violations(events: DataFrame) -> DataFrame:
    """Count violations per stored ``event_date`` and rule, with their share of the day's rows."""
    count_exprs = [
        struct(
            lit(rule).alias("rule_name"),
            count_if(is_violation).alias("violation_count"),
            (count_if(is_violation) / count("*")).alias("share"),
        )
        for rule, is_violation in build_value_rules().items()
    ]
    return _aggregate_and_unpivot_counts(events, "event_date", count_exprs).filter(
        col("violation_count") > 0
    )


def _aggregate_and_unpivot_counts(
    df: DataFrame, key: str, count_exprs: Sequence[Column]
) -> DataFrame:
    """Aggregate all counts by ``key`` in a single pass, then unpivot them into rows."""
    return (
        df.groupBy(key)
        .agg(array(*count_exprs).alias("counts"))
        .select(key, inline("counts"))
    )


def column_profile(events: DataFrame) -> DataFrame:
    """Count rows, nulls, empty strings and exact distinct values per event type and column."""
    typed_values = [
        _to_typed_value(name, sql_type)
        for name, sql_type in events.dtypes
        if name != "event_type"
    ]
    value_counts = (
        events.select("event_type", inline(array(*typed_values)))
        .groupBy("event_type", "column_name", "text", "whole", "real")
        .count()
    )
    is_null = isnull("text") & isnull("whole") & isnull("real")

    def count_rows_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return value_counts.groupBy("event_type", "column_name").agg(
        F.sum("count").alias("row_count"),
        count_rows_if(is_null).alias("null_count"),
        count_rows_if(col("text") == "").alias("empty_count"),
        count_if(~is_null).alias("distinct_count"),
    )


def _to_typed_value(name: str, sql_type: str) -> Column:
    """Wrap a column in a struct, storing its value losslessly in a string, bigint or double field.

    This is cheaper than casting every value to a string.
    """
    value = unix_micros(quoted(name)) if sql_type == "timestamp" else col(quoted(name))
    struct_fields = {"text": "string", "whole": "bigint", "real": "double"}
    target_field = {"string": "text", "double": "real"}.get(sql_type, "whole")
    return struct(
        lit(name).alias("column_name"),
        *[
            (value if field == target_field else lit(None))
            .cast(field_type)
            .alias(field)
            for field, field_type in struct_fields.items()
        ],
    )
