"""Replay of messages rejected for a non-standard user id or timestamp format."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    isnull,
    lit,
    timestamp_millis,
    timestamp_seconds,
    when,
)

from tillstream.functions.event_time import parse_event_time
from tillstream.functions.json_values import strict_cast, cast_to_long
from tillstream.operators.parsing import (
    OFFSET,
    conform_to_table,
    event_fields,
    parse_messages,
    with_event_date,
)
from tillstream.operators.quality import (
    RAW_MESSAGE,
    drop_missing_required,
    any_null,
    quarantine_rows,
    with_raw_message,
)
from tillstream.schema import IDENTITY_FIELDS
from tillstream.sources.event_table import EventTable
from tillstream.sources.loads import Appendable, AppendLog
from tillstream.sources.scratch import materialize

LEDGER_SCHEMA = {"replay": "string", "msg_offset": "bigint"}


def replay_rejects(
    messages: DataFrame,
    table: EventTable,
    quarantine: Appendable,
    load_id: str | None = None,
) -> DataFrame:
    """Append repairable rejects to ``table`` and quarantine the rest as raw messages.

    ``messages`` may come from the topic or an earlier quarantine; valid messages are skipped.
    Returns the recovered rows, each with the ``OFFSET`` of its source message.
    """
    schema = table.schema()
    raw_fields = event_fields(schema) | {"user_id": "variant", "timestamp": "string"}
    parsed = parse_messages(with_raw_message(messages), raw_fields, keep=[RAW_MESSAGE])
    user_id = col("user_id")
    timestamp = col("timestamp")
    was_rejected = (
        any_null(IDENTITY_FIELDS)
        | strict_cast(user_id, "int").isNull()
        | parse_event_time(timestamp).isNull()
    )
    repairs = {
        "user_id": cast_to_long(user_id, quoted_form="[0-9]+").try_cast("int"),
        "timestamp": coalesce(parse_event_time(timestamp), _epoch_time(timestamp)),
    }
    rejects = materialize(
        with_event_date(parsed.filter(was_rejected).withColumns(repairs))
    )

    recovered = drop_missing_required(rejects)
    table.append(recovered, load_id)
    quarantine.append(quarantine_rows(rejects), load_id)
    with_offset = recovered.withColumn(OFFSET, col(RAW_MESSAGE)["msg_offset"])
    return conform_to_table(with_offset, {OFFSET: "bigint"} | schema)


def replay_new_rejects(
    rejects: DataFrame, table: EventTable, dead_letters: Appendable, ledger: AppendLog
) -> None:
    """Replay the rejects not yet recorded in ``ledger``, a log with schema ``LEDGER_SCHEMA``.

    Each replay logs its offsets before writing, and a commit marker (a null offset) afterwards. The
    next run can therefore resume an interrupted replay, and no message is written twice.
    """
    new_rejects = rejects.join(ledger.read(), "msg_offset", "left_anti")
    ledger.append(new_rejects.withColumn("replay", lit(uuid4().hex)))
    entries = ledger.read()
    replays = entries.groupBy("replay").agg(
        bool_or(isnull("msg_offset")).alias("is_closed")
    )
    for replay_id, _ in replays.filter("NOT is_closed").collect():
        batch = entries.filter(col("replay") == replay_id)
        replay_rejects(
            rejects.join(batch, "msg_offset", "left_semi"),
            table,
            dead_letters,
            replay_id,
        )
        ledger.append(batch.select("replay").distinct())


def _epoch_time(text: Column) -> Column:
    """Parse a Unix epoch string: 10 digits as seconds, 13 digits as milliseconds."""
    epoch = text.try_cast("bigint")
    return when(text.rlike(r"^[0-9]{10}\z"), timestamp_seconds(epoch)).when(
        text.rlike(r"^[0-9]{13}\z"), timestamp_millis(epoch)
    )
