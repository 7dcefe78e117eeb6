"""Test the ingest jobs across restarts, replays, failures and schema changes."""

import time

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_same_rows
from tests.faults import crash_before_commit, cut_power
from tests.rows import (
    ABSENT,
    at,
    write_stream_file,
    event,
    create_df,
    make_message_rows,
    make_request_rows,
)
from tillstream.maintenance.evolution import evolve_schema
from tillstream.maintenance.housekeeping import expire
from tillstream.plans.backfill import load_backfill
from tillstream.plans.ingest import (
    deduplicating_ingest_job,
    gate_job,
    ingest_job,
    get_invalid_log,
    get_quarantine,
    topic_archive,
)
from tillstream.schema import BACKFILL_SCHEMA, REQUEST_SCHEMA
from tillstream.sources.file_streams import file_stream
from tillstream.sources.loads import ConsoleLog
from tillstream.sources.paths import StorePath
from tillstream.sources.topics import FileTopic
from tillstream.streaming.jobs import run_available_now, running


def test_sinks_receive_messages_exactly_once_after_crash(
    warehouse, table, inbox, topic
):
    invalid_log = get_invalid_log(warehouse)
    quarantine = get_quarantine(warehouse)
    duplicate = event(event_id="twice")
    malformed = b"\xffmade-up junk"
    write_stream_file(
        inbox,
        make_message_rows(
            [duplicate, malformed, event(event_id="no user", user_id=ABSENT)]
        ),
    )
    crash_before_commit(ingest_job(topic.stream(), warehouse, invalid_log, quarantine))
    write_stream_file(
        inbox,
        make_message_rows(
            [duplicate, event(event_id="late", timestamp="1999-12-31")], 3
        ),
    )
    for _ in range(2):
        run_available_now(
            ingest_job(topic.stream(), warehouse, invalid_log, quarantine)
        )

    assert_same_rows(
        table.read().select("event_id", "event_date"),
        [("twice", "2025-03-01"), ("twice", "2025-03-01"), ("late", "1999-12-31")],
    )
    assert_same_rows(invalid_log.read(), [(None,) * 15])
    quarantined_by_offset = {row.msg_offset: row for row in quarantine.read().collect()}
    assert (
        quarantine.read().count() == 2 and quarantined_by_offset[1].value == malformed
    )
    assert quarantined_by_offset[2].missing_fields == ["user_id"]


def test_sink_failure_stops_job_without_data_loss(
    spark, warehouse, table, inbox, topic
):
    failing_log = get_invalid_log(warehouse)
    failing_log.append = cut_power
    write_stream_file(inbox, make_message_rows([event(), event(event_id=ABSENT)]))
    with pytest.raises(StreamingQueryException):
        run_available_now(ingest_job(topic.stream(), warehouse, failing_log))
    assert not spark.streams.active

    invalid_log = get_invalid_log(warehouse)
    run_available_now(ingest_job(topic.stream(), warehouse, invalid_log))
    assert (table.read().count(), invalid_log.read().count()) == (1, 1)


def test_observed_metrics_count_total_and_rejected_messages(warehouse, inbox, topic):
    write_stream_file(
        inbox, make_message_rows([event(), event(), event(timestamp="soon")])
    )
    job = ingest_job(topic.stream(), warehouse, quarantine=get_quarantine(warehouse))
    with running([job]) as (query,):
        query.awaitTermination()
    assert query.lastProgress.observedMetrics["ingest"].asDict() == {
        "messages": 3,
        "rejected": 1,
    }


def test_console_log_prints_untruncated_and_persists_all_invalid_records(
    warehouse, inbox, topic, capsys
):
    invalid_log = get_invalid_log(warehouse)
    write_stream_file(
        inbox, make_message_rows([event(event_id=ABSENT, location="far" * 50)] * 25)
    )
    run_available_now(ingest_job(topic.stream(), warehouse, ConsoleLog(invalid_log)))
    stdout = capsys.readouterr().out
    assert (
        "far" * 50 in stdout
        and "25 invalid records" in stdout
        and invalid_log.read().count() == 25
    )


def test_backdated_file_is_read_after_restart(spark, warehouse, table, inbox, topic):
    requests_dir = inbox.parent / "posted"
    output_topic = FileTopic(warehouse.root / "published")
    for offset, days_old in enumerate([0, 30]):
        write_stream_file(
            inbox, make_message_rows([event()], offset), days_old=days_old
        )
        write_stream_file(
            requests_dir, make_request_rows([event()], offset), REQUEST_SCHEMA, days_old
        )
        archive = topic_archive(topic.stream(), warehouse)
        request_stream = file_stream(
            StorePath(spark, str(requests_dir)), REQUEST_SCHEMA
        )
        validation_job = gate_job(request_stream, output_topic, warehouse)
        run_available_now(
            ingest_job(topic.stream(), warehouse), archive.job, validation_job
        )
    assert (
        table.read().count()
        == archive.read().count()
        == output_topic.read().count()
        == 2
    )


def test_restart_populates_columns_added_by_schema_evolution(
    warehouse, table, inbox, topic
):
    write_stream_file(
        inbox,
        make_message_rows(
            [event(event_id="old", coupon="a", points=1, rate=1, DEVICE="")]
        ),
    )
    run_available_now(ingest_job(topic.stream(), warehouse))
    write_stream_file(
        inbox,
        make_message_rows(
            [event(event_id="new", coupon=[5], points=2**40, rate=0.5)], 1
        ),
    )
    for _ in range(2):
        evolve_schema(topic.read(), table)
    run_available_now(ingest_job(topic.stream(), warehouse))

    assert table.added_columns() == {
        "coupon": "string",
        "points": "bigint",
        "rate": "double",
    }
    assert_same_rows(
        table.read().select("event_id", *table.added_columns()),
        [("old", None, None, None), ("new", "[5]", 2**40, 0.5)],
    )


def test_fields_named_like_internal_columns_do_not_break_ingest(
    warehouse, table, inbox, topic
):
    field_names = (
        "value",
        "key",
        "msg_offset",
        "_till_x",
        "_source_file",
        "offset",
        "event",
        "",
        "a b",
        "*",
    )
    write_stream_file(
        inbox,
        make_message_rows(
            [event(event_id="a", **dict.fromkeys(field_names, 1))] * 2, 5
        ),
    )
    assert all(row.added for row in evolve_schema(topic.read(), table).collect())
    run_available_now(
        ingest_job(topic.stream(), warehouse, quarantine=get_quarantine(warehouse))
    )
    run_available_now(deduplicating_ingest_job(topic, warehouse))
    archive = warehouse.event_table("archive")
    expire(table, archive, "2026")
    assert [
        {row[name] for name in field_names} for row in archive.read().collect()
    ] == [{1}] * 3


def test_deduplicates_across_batches_after_crash(warehouse, table, inbox, topic):
    def make_event(event_id: str, location: str, **fields) -> dict:
        return event(event_id=event_id, location=location, **fields)

    first_batch = [
        make_event("a", "first"),
        make_event("a", "second"),
        make_event("b", "bad", user_id=None),
        make_event("", "1"),
    ]
    write_stream_file(inbox, make_message_rows(first_batch)[::-1])
    crash_before_commit(deduplicating_ingest_job(topic, warehouse))
    second_batch = [
        make_event("a", "third", timestamp=at(days=-400)),
        make_event("b", "good"),
        make_event("", "2"),
    ]
    write_stream_file(inbox, make_message_rows(second_batch, 4))
    run_available_now(deduplicating_ingest_job(topic, warehouse))
    assert_same_rows(
        table.read().select("event_id", "location"),
        [("a", "first"), ("b", "good"), ("", "1"), ("", "2")],
    )


@pytest.mark.parametrize(
    "bound", [{}, {"maxFilesPerTrigger": "1"}, {"maxBytesPerTrigger": "3000"}]
)
def test_deduplication_keeps_lowest_offset_across_files_and_batches(
    warehouse, table, inbox, topic, bound
):
    for event_ids_by_offset in (
        {9: "a", 4: "b"},
        {1: "a", 8: "c"},
        {5: "a", 6: "b", 2: "c"},
    ):
        rows = [
            make_message_rows([event(event_id=i, quantity=n)], n)[0]
            for n, i in event_ids_by_offset.items()
        ]
        write_stream_file(inbox, rows)
    job = deduplicating_ingest_job(FileTopic(topic.location, bound), warehouse)
    run_available_now(job)
    assert_same_rows(
        table.read().select("event_id", "quantity"), [("a", 1), ("b", 4), ("c", 2)]
    )
    assert (len(job.checkpoint.find("commits/*")) > 1) == bool(bound)
    assert not warehouse.root.find("logs/*/*.parquet")


def test_running_stream_and_backfill_write_to_same_partition(
    spark, warehouse, table, inbox, topic
):
    backfill_df = create_df(
        spark, [event(event_id="batch", timestamp="2025-03-01")], BACKFILL_SCHEMA
    )
    write_stream_file(inbox, make_message_rows([event(event_id="before")]))
    with running([ingest_job(topic.stream(), warehouse)], every="100 milliseconds") as (
        query,
    ):
        load_backfill(backfill_df, table)
        write_stream_file(inbox, make_message_rows([event(event_id="after")], 1))
        deadline = time.monotonic() + 60
        while table.read().count() < 3 and time.monotonic() < deadline:
            query.processAllAvailable()
        query.stop()
    assert_same_rows(
        table.read().select("event_id"), [("before",), ("batch",), ("after",)]
    )
