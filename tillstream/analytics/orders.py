"""Build the order lines sales table from payments and cart additions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)

from tillstream.functions.values import (
    finite_or_zero,
    is_finite,
    is_event_type,
    is_non_empty,
)
from tillstream.operators.ranking import first_per_group
from tillstream.operators.repeats import first_sends
from tillstream.operators.windows import Measure, totals_as_of, with_group_totals
from tillstream.schema import ADD_TO_CART, PAYMENT_SUCCESS
from tillstream.sources.scratch import materialize


def order_lines(messages: DataFrame) -> DataFrame:
    """Return units and revenue per order and product, using each order's first successful payment.

    Each cart addition is assigned to the cart's next order. The amount paid is allocated to
    products in proportion to list value. An order without additions gets one line with a null
    product.
    """
    fields = "order_id", "cart_id", "amount", "product_id", "quantity", "price"
    events = materialize(
        first_sends(messages, *fields, types=[ADD_TO_CART, PAYMENT_SUCCESS])
    )
    payments = events.filter(is_event_type(PAYMENT_SUCCESS) & is_non_empty("order_id"))
    sort_order = [asc("timestamp"), asc("msg_offset")]
    orders = materialize(first_per_group(payments, ["order_id"], sort_order))

    product_totals = (
        _match_cart_additions_to_orders(events, orders)
        .groupBy("order_id", "product_id")
        .agg(
            F.sum("quantity").alias("units"),
            F.sum(col("quantity") * col("price")).alias("list_value"),
        )
    )
    measures = {"order_value": Measure(F.sum, col("list_value"))}
    lines = with_group_totals(
        materialize(product_totals), ["order_id"], measures, "product_id"
    )
    revenue_share = coalesce(col("list_value") / col("order_value"), lit(1.0))
    return (
        orders.drop("product_id")
        .join(lines, "order_id", "left")
        .select(
            "order_id",
            "product_id",
            "user_id",
            col("timestamp").alias("paid_at"),
            coalesce("units", lit(0)).alias("units"),
            coalesce("list_value", lit(0.0)).alias("list_value"),
            (finite_or_zero("amount") * revenue_share).alias("revenue"),
        )
    )


def _match_cart_additions_to_orders(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Add the cart's next ``order_id`` to each valid cart addition, dropping unmatched rows."""

    def negate_timestamps(df: DataFrame) -> DataFrame:
        """Negate timestamps so that a backward as-of join matches forward in time."""
        return df.withColumn("timestamp", timestamp_micros(-unix_micros("timestamp")))

    is_valid = (col("quantity") > 0) & is_finite("price") & (col("price") > 0)
    additions = events.filter(
        is_event_type(ADD_TO_CART)
        & is_non_empty("cart_id")
        & is_non_empty("product_id")
        & is_valid
    ).select("cart_id", "timestamp", "product_id", "quantity", "price")
    paid_orders = orders.withColumn(
        "order", struct("timestamp", "msg_offset", "order_id")
    )
    measures = {"next_order": Measure(F.min, col("order"))}
    joined = totals_as_of(
        negate_timestamps(additions),
        negate_timestamps(paid_orders),
        "cart_id",
        measures,
    )
    return joined.withColumn("order_id", col("next_order.order_id")).dropna(
        subset="order_id"
    )
