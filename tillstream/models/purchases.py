"""Session purchase prediction as of the first add-to-cart event."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from tillstream.functions.values import is_event_type, is_non_empty
from tillstream.models.classifier import log_scale, one_hot, train, with_probability
from tillstream.schema import ADD_TO_CART, DEVICES, PAYMENT_SUCCESS
from tillstream.sources.scratch import materialize


def predict_purchases(
    events: DataFrame, cutoff: datetime, model_path: str
) -> DataFrame:
    """Train on sessions whose first add-to-cart is before ``cutoff`` and score the later ones.

    To avoid leakage, training ignores all events from the cutoff on, including payments that
    complete an earlier session.
    """
    examples = materialize(_build_session_examples(events, cutoff))
    cart_time = col("first_cart_time")

    def has_purchase(payment_time_col: str) -> Column:
        return coalesce(col(payment_time_col) > cart_time, lit(False))

    train(
        examples.filter(cart_time < cutoff),
        _feature_columns(),
        has_purchase("last_known_payment"),
        model_path,
    )
    scored = with_probability(
        examples.filter(cart_time >= cutoff),
        _feature_columns(),
        model_path,
        "purchase_probability",
    )
    return scored.select(
        "session_id",
        cart_time,
        has_purchase("last_payment").alias("purchased"),
        "purchase_probability",
    )


def _build_session_examples(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the first add-to-cart and last payment times for each session with an add-to-cart."""
    timestamp = col("timestamp")
    is_payment = is_event_type(PAYMENT_SUCCESS)
    cart_event = struct(
        timestamp.alias("first_cart_time"), "device", "price", "quantity"
    )
    return (
        events.filter(
            is_non_empty("session_id") & is_event_type(ADD_TO_CART, PAYMENT_SUCCESS)
        )
        .groupBy("session_id")
        .agg(
            F.min(when(~is_payment, cart_event)).alias("first"),
            F.max(when(is_payment, timestamp)).alias("last_payment"),
            F.max(when(is_payment & (timestamp < cutoff), timestamp)).alias(
                "last_known_payment"
            ),
        )
        .filter(isnotnull("first"))
        .select("session_id", "first.*", "last_payment", "last_known_payment")
    )


def _feature_columns() -> list[Column]:
    """Return the device, price and quantity features of the first add-to-cart event."""
    return [
        *one_hot("device", DEVICES),
        log_scale("price"),
        log_scale("quantity"),
        isnull("price"),
    ]
