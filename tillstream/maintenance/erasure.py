"""Erase users' personal data (addresses, locations and purchases) from the data stores.

Replaced files are deleted if the current run wrote them. Files from earlier runs are moved to the
store's ``retired`` directory, and erasure is complete only once their owner deletes them there.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    grouping,
    isnotnull,
    lit,
)

from tillstream.functions.json_values import cast_to_long
from tillstream.operators.parsing import parse_messages
from tillstream.schema import PARTITION_COLUMNS
from tillstream.sources.event_table import EventTable
from tillstream.sources.loads import LOG_FILE, AppendLog
from tillstream.sources.scratch import materialize

SearchFn = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]
"""A function that finds the partitions or files containing the given users.

It takes a store's rows, the users, and the columns that identify a row's partition or file. The
result must include those columns.
"""


def dormant_users(events: DataFrame, since: datetime) -> DataFrame:
    """Return the ``user_id`` of each user with no events at or after ``since``."""
    last_seen = events.groupBy("user_id").agg(F.max("timestamp").alias("last_seen"))
    return last_seen.filter(col("last_seen") < since).select("user_id")


def _find_user_locations(
    rows: DataFrame, users: DataFrame, place: Sequence[str]
) -> DataFrame:
    return rows.join(users, "user_id", "left_semi").select(*place)


def erase_users(
    users: DataFrame,
    table: EventTable,
    *logs: AppendLog,
    search: SearchFn = _find_user_locations,
) -> None:
    """Delete the events of ``users`` from the table and their messages from the given raw logs.

    Only affected partitions and log files are rewritten. ``search`` finds them and is called once
    per store, in argument order. Null user ids are ignored.
    """
    user_ids = materialize(
        users.select(col("user_id").cast("bigint")).dropna().distinct()
    )
    table.rewrite(
        table.partitions_of(search(table.open().read(), user_ids, PARTITION_COLUMNS)),
        lambda rows: rows.join(user_ids, "user_id", "left_anti"),
    )
    for log in logs:
        log.rewrite(
            lambda rows: search(with_owner(rows), user_ids, [LOG_FILE]),
            lambda rows: with_owner(rows).join(user_ids, "user_id", "left_anti"),
        )


def with_owner(messages: DataFrame) -> DataFrame:
    """Add ``user_id`` to raw messages, including ids too large or loosely formatted to ingest."""
    parsed = parse_messages(messages, {"user_id": "variant"}, messages.columns)
    return parsed.withColumn(
        "user_id", cast_to_long(col("user_id"), quoted_form="[0-9]+")
    )


def erasure_report(
    requests: DataFrame, table: EventTable, logs: Mapping[str, AppendLog]
) -> DataFrame:
    """Apply erasure requests and report every user's row count in each store before and after.

    The pre-erasure counts come from the same scan that finds the partitions or files to rewrite.
    """
    store_names, counts_before = ["table", *logs], []

    def search_and_count(
        rows: DataFrame, user_ids: DataFrame, place: Sequence[str]
    ) -> DataFrame:
        counts = materialize(_count_by_owner_and_location(rows, user_ids, place))
        counts_before.append(counts.filter(~col("is_place")))
        return counts.filter(col("is_place") & col("is_affected"))

    def alias_counts(counts: Sequence[DataFrame], suffix: str) -> list[DataFrame]:
        return [
            df.select(
                col("user_id").cast("bigint"), col("count").alias(f"{name}_{suffix}")
            )
            for name, df in zip(store_names, counts, strict=True)
        ]

    erase_users(requests, table, *logs.values(), search=search_and_count)
    remaining = [table.read(), *[with_owner(log.read()) for log in logs.values()]]
    counts_after = [rows.groupBy("user_id").count() for rows in remaining]

    combined = _union_by_name(
        requests.select("user_id", "requested_at").dropna(subset="user_id"),
        *alias_counts(counts_before, "before"),
        materialize(_union_by_name(*alias_counts(counts_after, "after"))),
    )
    count_columns = [
        f"{name}_{suffix}" for name in store_names for suffix in ("before", "after")
    ]
    return combined.groupBy("user_id").agg(
        F.min("requested_at").alias("requested_at"),
        *[coalesce(F.sum(column), lit(0)).alias(column) for column in count_columns],
    )


def _count_by_owner_and_location(
    rows: DataFrame, user_ids: DataFrame, place: Sequence[str]
) -> DataFrame:
    """Count rows per user and per location, flagging the groups that contain rows to erase."""
    flagged = rows.join(user_ids.withColumn("is_leaving", lit(True)), "user_id", "left")
    return flagged.groupingSets([["user_id"], place], "user_id", *place).agg(
        (grouping("user_id") == 1).alias("is_place"),
        count("*").alias("count"),
        bool_or(isnotnull("is_leaving")).alias("is_affected"),
    )


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda rows, df: rows.unionByName(df, allowMissingColumns=True), dfs)
