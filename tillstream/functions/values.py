"""Predicates and data cleaning expressions shared by all reports."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from tillstream.schema import ADD_TO_CART


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR, using a balanced tree to limit nesting depth on large inputs."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else lit(False)
    middle = len(conditions) // 2
    return any_of(conditions[:middle]) | any_of(conditions[middle:])


def is_event_type(*event_types: str) -> Column:
    """Check whether the row's event type exactly matches one of ``event_types``."""
    return col("event_type").isin(*event_types)


def is_non_empty(col_name: str) -> Column:
    """Check whether a string column is neither null nor empty. Empty IDs count as missing."""
    return col(col_name).isNotNull() & (col(col_name) != "")


def is_finite(col_name: str) -> Column:
    """Check whether a numeric column is not null, NaN or infinite."""
    value = col(col_name)
    return value.isNotNull() & (value > float("-inf")) & (value < float("inf"))


def finite_or_zero(col_name: str) -> Column:
    """Replace null, NaN and infinite values with 0, since a single NaN would make a sum NaN."""
    return when(is_finite(col_name), col(col_name)).otherwise(0.0)


def added_units() -> Column:
    """Return the quantity of an add-to-cart event, or 0 for other events and null quantities."""
    return coalesce(when(is_event_type(ADD_TO_CART), col("quantity")), lit(0)).cast(
        "bigint"
    )


def added_value() -> Column:
    """Return the value that an event adds to the cart (quantity times price)."""
    return added_units() * finite_or_zero("price")
