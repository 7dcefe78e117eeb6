"""Markov chain attribution of conversions to referrers, based on the removal effect."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from tillstream.functions.values import is_event_type, is_non_empty
from tillstream.operators.repeats import first_sends
from tillstream.operators.windows import (
    Measure,
    time_slice,
    with_group_totals,
    with_next_row,
)
from tillstream.schema import PAYMENT_SUCCESS, PRODUCT_VIEW, REFERRERS
from tillstream.sources.literals import create_literal_df
from tillstream.sources.scratch import materialize

_PAID, _LOST = "paid", "lost"


def referrer_removal_effect(
    messages: DataFrame, referrers: Sequence[str] = REFERRERS
) -> DataFrame:
    """Return each referrer's touch count and the conversion probability with and without it.

    A session's path is the sequence of referrers of its views before its first payment. Spark
    aggregates all paths into a transition count matrix whose size depends only on ``referrers``.
    """
    transitions = _count_transitions(messages, referrers).collect()
    observed_referrers = sorted({source for source, _, _ in transitions})
    states = [*observed_referrers, _PAID, _LOST]
    count_matrix = np.zeros((len(observed_referrers), len(states)))
    for source, target, count in transitions:
        count_matrix[states.index(source), states.index(target)] = count

    referrer_indices = range(len(observed_referrers))
    rows = []
    for removed_idx, referrer in enumerate(observed_referrers):
        baseline_prob = _compute_conversion_probability(
            count_matrix, list(referrer_indices)
        )
        prob_without = _compute_conversion_probability(
            count_matrix, [i for i in referrer_indices if i != removed_idx]
        )
        rows.append(
            (
                referrer,
                int(count_matrix[removed_idx].sum()),
                baseline_prob,
                min(baseline_prob, prob_without),
            )
        )
    return create_literal_df(
        messages.sparkSession,
        rows,
        "referrer string, touch_count bigint, paid_chance double, paid_chance_without double",
    )


def _count_transitions(messages: DataFrame, referrers: Sequence[str]) -> DataFrame:
    """Count transitions from each referrer to the next referrer, a payment or a drop-off."""
    is_payment = is_event_type(PAYMENT_SUCCESS)
    deduped_df = first_sends(
        messages, "session_id", "referrer", types=[PRODUCT_VIEW, PAYMENT_SUCCESS]
    )
    is_path_event = is_non_empty("session_id") & (
        is_payment | col("referrer").isin(*referrers)
    )
    events_df = materialize(deduped_df.filter(is_path_event))

    sort_key = struct("timestamp", "msg_offset")
    first_payment = col("first_payment")
    measures = {"first_payment": Measure(F.min, when(is_payment, sort_key))}
    touches_df = with_group_totals(
        events_df, ["session_id"], measures, time_slice()
    ).filter(first_payment.isNull() | (sort_key < first_payment))
    outcome = when(first_payment.isNull(), _LOST).otherwise(_PAID)
    return (
        with_next_row(touches_df, ["session_id"], ["msg_offset"], ["referrer"])
        .groupBy("referrer", coalesce("next.referrer", outcome))
        .count()
    )


def _compute_conversion_probability(
    count_matrix: np.ndarray, allowed: list[int]
) -> float:
    """Return the probability that a path reaches a payment through ``allowed`` referrers only."""
    num_referrers = len(count_matrix)
    touch_counts = count_matrix.sum(axis=1)
    # A touch with no incoming transition is the start of a path.
    start_counts = touch_counts - count_matrix[:, :num_referrers].sum(axis=0)
    transition_probs = count_matrix / touch_counts[:, np.newaxis]
    transient_probs = transition_probs[np.ix_(allowed, allowed)]
    conversion_probs = np.linalg.solve(
        np.eye(len(allowed)) - transient_probs, transition_probs[allowed, num_referrers]
    )
    return float(start_counts[allowed] @ conversion_probs / start_counts.sum())
