"""Schema evolution: detect event fields that are missing from the table and add them as columns.

A running query's schema is fixed, so stop the ingest job, evolve the table, then restart the job
from its checkpoint to start storing the new fields. Existing rows are null in the new columns.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, lower, when

from tillstream.functions.json_values import is_integer_literal, json_kind
from tillstream.operators.parsing import explode_raw_fields
from tillstream.sources.event_table import EventTable
from tillstream.sources.scratch import materialize


def discover_fields(messages: DataFrame, known_columns: Collection[str]) -> DataFrame:
    """Return the top-level fields of valid messages that are not in ``known_columns``.

    ``column_type`` is the narrowest of BOOLEAN, BIGINT, DOUBLE and STRING that fits all values.
    ``usable`` is false if the name differs only by case from an existing column or another new
    field, because the names would collide in a case-insensitive catalog.
    """
    name = col("field_name")
    raw_value = col("sent")
    json_type = col("kind")
    type_counts = (
        explode_raw_fields(messages)
        .filter(~name.isin(*known_columns))
        .groupBy(
            name,
            json_kind(raw_value).alias("kind"),
            is_integer_literal(raw_value).alias("is_integer"),
        )
        .count()
    )

    def all_non_null_match(condition):
        return bool_and(when(json_type != "null", condition))

    column_type = (
        when(all_non_null_match(json_type == "boolean"), "BOOLEAN")
        .when(all_non_null_match(col("is_integer")), "BIGINT")
        .when(all_non_null_match(json_type == "number"), "DOUBLE")
        .otherwise("STRING")
    )
    case_variant_count = count("*").over(Window.partitionBy(lower(name)))
    has_name_conflict = lower(name).isin(*[column.lower() for column in known_columns])
    is_usable = (case_variant_count == 1) & ~has_name_conflict
    return (
        type_counts.groupBy(name)
        .agg(column_type.alias("column_type"), F.sum("count").alias("message_count"))
        .withColumn("usable", is_usable)
    )


def evolve_schema(
    messages: DataFrame, table: EventTable, allow: Collection[str] | None = None
) -> DataFrame:
    """Add usable new fields to the table as nullable columns, restricted to ``allow`` if given.

    Returns every new field with its type, message count and an ``added`` flag. Use ``allow`` to
    stop a client that sends arbitrary field names from growing the schema without bound.
    """
    should_add = col("usable")
    if allow is not None:
        should_add &= col("field_name").isin(*allow)
    discovered = discover_fields(messages, table.taken_names())
    report = materialize(discovered.withColumn("added", should_add).drop("usable"))

    new_columns = report.filter("added").select("field_name", "column_type").collect()
    table.add_columns(
        {name: sql_type.lower() for name, sql_type in sorted(new_columns)}
    )
    return report
