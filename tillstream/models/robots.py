"""Unsupervised bot detection, used to exclude automated sessions from reports.

No labels are available, but most sessions are human even when bots generate most events. Each
session is therefore compared with a baseline in which all sessions are weighted equally.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    log,
    nullif,
    percentile_approx,
    stddev,
    struct,
    when,
    xxhash64,
)

from tillstream.functions.event_time import HOUR, period_index, seconds_between
from tillstream.functions.values import is_event_type, is_non_empty
from tillstream.operators.windows import with_next_row
from tillstream.schema import EVENT_TYPES
from tillstream.sources.scratch import materialize

RAPID_SECONDS = 3
# Minimum distance to flag a session as automated. Distance 1 is the 99th percentile of one signal.
AUTOMATED_DISTANCE = 2.0
# Pseudo-count of typical events, used to smooth the ratios of short sessions.
_PRIOR_EVENTS = 5


class Signal(NamedTuple):
    """A bot indicator, and a floor on the spread used to scale its deviation above the median."""

    value: Column
    least_spread: float


def score_sessions(events: DataFrame) -> DataFrame:
    """Return each session's signals, score from 0 to 1, automation flag and top reason.

    ``is_automated`` is true when ``automation_score`` is at least 0.5.
    """
    sessions = _with_mix_divergence(materialize(_compute_session_metrics(events)))
    signals = {
        "rapid_pace": Signal(col("rapid_share"), 0.25),
        "even_pace": Signal(col("evenness"), 0.25),
        "never_rests": Signal(log("active_hours"), 1.25),
        "many_accounts": Signal(log("user_count"), 0.7),
        "odd_event_mix": Signal(col("mix_divergence"), 0.5),
    }
    baselines = sessions.agg(
        *[percentile_approx(signal.value, [0.5, 0.99]) for signal in signals.values()]
    ).first()

    deviations = {}
    for (reason, signal), percentiles in zip(signals.items(), baselines, strict=True):
        median, p99 = percentiles or (0.0, 0.0)
        spread = max(p99 - median, signal.least_spread)
        deviations[reason] = greatest((signal.value - median) / spread, lit(0.0))
    odds = sum(dev * dev for dev in deviations.values()) / AUTOMATED_DISTANCE**2
    top_signal = greatest(
        *[
            struct(dev.alias("by"), lit(name).alias("name"))
            for name, dev in deviations.items()
        ]
    )
    return sessions.select(
        "session_id",
        "event_count",
        "user_count",
        "active_hours",
        "rapid_share",
        "evenness",
        "mix_divergence",
        (odds / (1 + odds)).alias("automation_score"),
        (odds >= 1).alias("is_automated"),
        when(odds >= 1, top_signal["name"]).alias("reason"),
    )


def without_robots(events: DataFrame) -> DataFrame:
    """Filter out events that belong to automated sessions."""
    bot_sessions = materialize(
        score_sessions(events).filter("is_automated").select("session_id")
    )
    return events.join(bot_sessions, "session_id", "left_anti").to(events.schema)


def _compute_session_metrics(events: DataFrame) -> DataFrame:
    """Compute counts and timing metrics per session.

    Events with identical timestamps are treated as one batched upload, not as rapid activity.
    """
    # The event id only distinguishes events with equal timestamps; its hash is far smaller.
    session_events = events.filter(is_non_empty("session_id")).select(
        "session_id",
        "timestamp",
        xxhash64("event_id").alias("event"),
        "event_type",
        "user_id",
    )
    events_with_next = with_next_row(
        session_events.distinct(),
        ["session_id"],
        ["event", "event_type", "user_id"],
        ["timestamp"],
    )
    gap = nullif(seconds_between("timestamp", "next.timestamp"), lit(0.0))
    crosses_hour = period_index("timestamp", HOUR) != period_index(
        "next.timestamp", HOUR
    )
    gap_count = count(gap)
    # The coefficient of variation of the gaps is about 1 for humans and near 0 for timed scripts.
    regularity = greatest(1 - stddev(gap) / avg(gap), lit(0.0))
    return events_with_next.groupBy("session_id").agg(
        count("*").alias("event_count"),
        count_distinct("user_id").alias("user_count"),
        (1 + count_if(crosses_hour)).alias("active_hours"),
        (count_if(gap <= RAPID_SECONDS) / (gap_count + _PRIOR_EVENTS)).alias(
            "rapid_share"
        ),
        (regularity * gap_count / (gap_count + 2 * _PRIOR_EVENTS)).alias("evenness"),
        *[count_if(is_event_type(name)).alias(name) for name in EVENT_TYPES],
    )


def _with_mix_divergence(sessions: DataFrame) -> DataFrame:
    """Add the KL divergence of each session's event type distribution from the average one."""
    event_count = col("event_count")
    mean_shares = sessions.agg(
        *[avg(col(name) / event_count) for name in EVENT_TYPES]
    ).first()
    divergence = lit(0.0)
    for name, mean_share in zip(EVENT_TYPES, mean_shares, strict=True):
        if mean_share:
            share = (col(name) + _PRIOR_EVENTS * mean_share) / (
                event_count + _PRIOR_EVENTS
            )
            divergence += share * log(share / mean_share)
    return sessions.withColumn("mix_divergence", greatest(divergence, lit(0.0)))
