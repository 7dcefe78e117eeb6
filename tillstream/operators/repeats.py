"""Event deduplication.

Each task deduplicates locally before the shuffle, so even millions of duplicates of one id shuffle
a single row per task. Rows with an empty event id are never deduplicated by id.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, min_by, struct, when, xxhash64

from tillstream.functions.values import is_event_type, is_non_empty
from tillstream.operators.parsing import valid_events
from tillstream.operators.ranking import first_per_group
from tillstream.schema import quoted, working_column
from tillstream.sources.scratch import materialize

_ID_HASH = working_column("id_hash")


def first_sends(messages: DataFrame, *fields: str, types: Sequence[str]) -> DataFrame:
    """Return deduplicated valid events of ``types`` with offset, type, user, time and ``fields``.

    Only the earliest valid message per event id is kept. It may be of any type, so deduplication
    covers all types, but only the id and offset are shuffled for those not in ``types``.
    """
    events = valid_events(messages, *fields)
    event = struct("msg_offset", "event_type", "user_id", "timestamp", *fields)
    empty_id_key = when(col("event_id") == "", col("msg_offset"))
    earliest = events.groupBy("event_id", empty_id_key).agg(
        min_by(when(is_event_type(*types), event), "msg_offset").alias("event")
    )
    return earliest.filter(col("event").isNotNull()).select("event.*")


def filter_duplicate_ids(events: DataFrame) -> DataFrame:
    """Return all rows whose non-empty event id occurs more than once.

    Ids are counted by hash to reduce data size, so a very rare collision can add false positives.
    """
    id_hash = xxhash64("event_id")
    events_with_id = events.filter(is_non_empty("event_id"))
    hash_counts = events_with_id.groupBy(id_hash.alias(_ID_HASH)).count()
    duplicate_hashes = materialize(
        hash_counts.filter(col("count") > 1).select(_ID_HASH)
    )
    return events_with_id.join(duplicate_hashes, id_hash == col(_ID_HASH), "left_semi")


def drop_exact_duplicates(events: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate rows on all columns and return only ``columns``.

    The other columns are shuffled as a 128-bit fingerprint. Among a trillion rows, the probability
    of any collision is about one in 10^15.
    """
    other_columns = [
        col(quoted(name)) for name in events.columns if name not in columns
    ]
    # xxhash64 skips nulls, so without null flags (x, null) and (null, x) would hash the same.
    hash_inputs = [*other_columns, *map(isnull, other_columns)]
    hashes = {
        working_column(f"hash{seed}"): xxhash64(lit(seed), *hash_inputs)
        for seed in (0, 1)
    }
    return (
        events.withColumns(hashes).select(*columns, *hashes).distinct().select(*columns)
    )


def first_per_event_id(events: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Keep the first row by ``order_by`` per non-empty event id, and all rows with an empty id."""
    deduplicated = first_per_group(
        events.filter(col("event_id") != ""), ["event_id"], order_by
    )
    return deduplicated.unionByName(events.filter(col("event_id") == ""))


def tiebreak_order(events: DataFrame) -> list[Column]:
    """Return a deterministic sort order over all columns, ascending with nulls last."""
    return [col(quoted(name)).asc_nulls_last() for name in events.columns]
