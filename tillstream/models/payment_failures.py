"""Payment failure prediction using only features available before the attempt's outcome."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, struct

from tillstream.functions.event_time import HOUR, shift_timestamp
from tillstream.functions.values import is_event_type
from tillstream.models.classifier import log_scale, one_hot, train, with_probability
from tillstream.operators.repeats import first_sends
from tillstream.operators.windows import SLICE_LENGTH, Measure, time_slice, totals_as_of
from tillstream.schema import PAYMENT_FAILURE, PAYMENT_METHODS, PAYMENT_TYPES
from tillstream.sources.scratch import materialize

# Pseudo-count of successful attempts that shrinks small-sample failure rates towards 0.
_RATE_PRIOR = 2


def predict_failures(
    messages: DataFrame, cutoff: datetime, model_path: str
) -> DataFrame:
    """Train on the payment attempts before ``cutoff`` and score those at or after it."""
    attempts = first_sends(messages, "payment_method", "amount", types=PAYMENT_TYPES)
    attempts = materialize(
        attempts.withColumn("failed", is_event_type(PAYMENT_FAILURE))
    )
    examples = materialize(_with_shop_failure_rate(_with_previous_attempt(attempts)))

    is_train = col("timestamp") < cutoff
    train(examples.filter(is_train), _feature_columns(), col("failed"), model_path)
    scored = with_probability(
        examples.filter(~is_train),
        _feature_columns(),
        model_path,
        "failure_probability",
    )
    return scored.select("msg_offset", "failed", "failure_probability")


def _with_previous_attempt(attempts: DataFrame) -> DataFrame:
    """Add ``previous``: the timestamp and outcome of the user's last strictly earlier attempt."""
    # Shift each outcome to just after its attempt so the as-of lookup cannot leak the label.
    outcomes = attempts.select(
        "user_id",
        shift_timestamp("timestamp", timedelta(microseconds=1)).alias("timestamp"),
        struct("timestamp", "failed").alias("outcome"),
    )
    measures = {"previous": Measure(F.max, col("outcome"))}
    return totals_as_of(attempts, outcomes, "user_id", measures)


def _with_shop_failure_rate(attempts: DataFrame) -> DataFrame:
    """Add the shop-wide failure rate over the preceding hour to capture provider outages."""
    sliced = attempts.withColumn("slice", time_slice())
    # This window is unpartitioned, but its input has only one row per time slice.
    prev_hour = Window.orderBy("slice").rangeBetween(-(HOUR // SLICE_LENGTH), -1)
    rate = F.sum("failures").over(prev_hour) / (
        F.sum("count").over(prev_hour) + _RATE_PRIOR
    )
    rates = (
        sliced.groupBy("slice")
        .agg(count("*").alias("count"), count_if("failed").alias("failures"))
        .select("slice", rate.alias("shop_failure_rate"))
    )
    return sliced.join(rates, "slice").drop("slice")


def _feature_columns() -> list[Column]:
    is_within_hour = shift_timestamp("previous.timestamp", HOUR) >= col("timestamp")
    is_retry = col("previous.failed") & is_within_hour
    return [
        *one_hot("payment_method", PAYMENT_METHODS),
        log_scale("amount"),
        isnull("amount"),
        is_retry,
        col("shop_failure_rate"),
    ]
