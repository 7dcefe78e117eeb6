"""Test that maintenance jobs are idempotent and leave unrelated data untouched."""

import pytest

from tests.compare import assert_same_rows
from tests.costs import counting_work
from tests.faults import PowerCut, cut_power
from tests.rows import to_tuples, at, event, create_df, landed, messages
from tillstream.maintenance import corrections, erasure, evolution, housekeeping
from tillstream.maintenance.filling import fill_dropped_fields
from tillstream.maintenance.replay import LEDGER_SCHEMA, replay_new_rejects
from tillstream.maintenance.summary import DailySummary
from tillstream.plans.ingest import get_archive, get_quarantine
from tillstream.schema import BACKFILL_SCHEMA, ERASURE_SCHEMA

UNAFFECTED_EVENT = landed("checkout", user_id=99, timestamp=at(days=20))


@pytest.fixture
def check(spark, table):
    """Return a helper that runs a job twice and checks the rows and that an unrelated file is not rewritten."""

    def get_unaffected_files():
        return table.data_files().filter("type_label = 'checkout'").collect()

    def run_and_verify(
        job, initial_rows: list[dict], expected_rows: list[dict]
    ) -> None:
        table.append(create_df(spark, [*initial_rows, UNAFFECTED_EVENT]))
        original_files = get_unaffected_files()
        for _ in range(2):
            job()
            assert_same_rows(
                table.read(), to_tuples([*expected_rows, UNAFFECTED_EVENT])
            )
        assert get_unaffected_files() == original_files

    return run_and_verify


def test_deduplicate_keeps_earliest_record_and_all_empty_ids(table, check):
    earliest = landed(event_id="a", location="A")
    empty_id_row = landed(event_id="")
    duplicates = [
        earliest | {"location": None},
        landed("login", event_id="a", timestamp=at(days=1)),
    ]
    expected_rows = [earliest, empty_id_row, empty_id_row]
    check(
        lambda: corrections.deduplicate(table),
        [*expected_rows, *duplicates, earliest],
        expected_rows,
    )


def test_merge_inserts_first_message_per_new_event_id(spark, table, check):
    existing = landed(event_id="a")
    new = landed("login", event_id="b")
    messages_df = messages(
        spark, [event("login", event_id="a"), new, event(event_id="b")]
    )
    check(
        lambda: corrections.merge_messages(messages_df, table),
        [existing] * 2,
        [existing, existing, new],
    )


def test_upsert_moves_event_to_new_date_partition(spark, table, check):
    original = landed(event_id="a", price=1.0)
    updated = landed(event_id="a", timestamp=at(days=2))
    changes = [
        row | {"timestamp": row["timestamp"].isoformat()} for row in (original, updated)
    ]
    backfill_df = create_df(spark, changes, BACKFILL_SCHEMA)
    check(
        lambda: corrections.upsert_backfill(backfill_df, table),
        [original, original],
        [updated],
    )


def test_rebuild_also_clears_event_types_without_messages(spark, table, check):
    duplicate = landed()
    messages_df = messages(spark, [duplicate, duplicate, event(timestamp=at(days=1))])
    initial_rows = [landed(), landed("login"), landed("")]
    check(
        lambda: corrections.rebuild_days(messages_df, table, ["2025-03-01"]),
        initial_rows,
        [duplicate, duplicate],
    )


def test_repair_dates_moves_rows_to_their_utc_date_partition(table, check):
    correct_row, misplaced_row = landed(), landed()
    initial_rows = [correct_row, misplaced_row | {"event_date": "2025-02-28"}]
    check(
        lambda: corrections.repair_dates(table),
        initial_rows,
        [correct_row, misplaced_row],
    )


def test_repair_dates_scans_only_given_dates_but_moves_rows_to_others(spark, table):
    correct_row, misplaced_row = landed(), landed()
    rows = [correct_row, *[UNAFFECTED_EVENT] * 1000]
    table.append(
        create_df(spark, [*rows, misplaced_row | {"event_date": "2025-02-28"}])
    )
    with counting_work(spark) as metrics:
        assert corrections.repair_dates(table, []).isEmpty()
        moves_df = corrections.repair_dates(table, ["2025-02-28"])
    assert 0 < metrics["read"] < 1000
    assert_same_rows(moves_df, [("product_view", "2025-02-28", "2025-03-01", 1)])
    assert_same_rows(table.read(), to_tuples([*rows, misplaced_row]))


def test_erasing_dormant_users_keeps_old_events_of_active_users(table, check):
    def erase_dormant_users():
        erasure.erase_users(erasure.dormant_users(table.read(), at(days=20)), table)

    active_user_event = landed(user_id=UNAFFECTED_EVENT["user_id"])
    check(
        erase_dormant_users,
        [active_user_event, landed(), landed("", timestamp=at(days=19))],
        [active_user_event],
    )


def test_expire_archives_each_row_exactly_once_after_crash(
    spark, warehouse, table, check, monkeypatch
):
    archive = warehouse.event_table("archive")
    expired_row = landed()

    def crash_and_retry():
        with monkeypatch.context() as patch:
            patch.setattr(table.folder, "replace", cut_power)
            if table.scan(last_day="2025-03-01").head():
                with pytest.raises(PowerCut):
                    housekeeping.expire(table, archive, "2025-03-02")
        housekeeping.expire(table, archive, "2025-03-02")

    check(crash_and_retry, [expired_row, expired_row], [])
    table.append(create_df(spark, [expired_row]))
    housekeeping.expire(table, archive, "2025-03-02")
    assert_same_rows(
        archive.read().drop(housekeeping.source_column(archive)),
        to_tuples([expired_row] * 3),
    )


def test_expire_rejects_table_as_its_own_archive(table):
    with pytest.raises(ValueError, match="own archive"):
        housekeeping.expire(table, table, "2025-03-02")


def test_compaction_preserves_rows_and_leaves_one_file_per_partition(spark, table):
    rows = [landed("login", event_id="a"), landed("", event_id="", timestamp=at(5))]
    for batch in (rows, rows, [*rows, UNAFFECTED_EVENT]):
        table.append(create_df(spark, batch))
    assert_same_rows(
        housekeeping.compaction_report(table),
        [
            ("login", "2025-03-01", 3, 1, at(), at(), 3, 1),
            ("", "2025-03-01", 3, 1, at(5), at(5), 3, 1),
            ("checkout", "2025-03-21", 1, 1, at(days=20), at(days=20), 1, 1),
        ],
    )
    housekeeping.compact(table)
    assert_same_rows(table.read(), to_tuples([*rows * 3, UNAFFECTED_EVENT]))
    assert len(table.folder.files()) == 3


def test_summary_refresh_reflects_appends_and_deletes(spark, warehouse, table):
    summary = DailySummary(warehouse, table)
    table.append(
        create_df(spark, [landed("login"), landed("", user_id=1), UNAFFECTED_EVENT])
    )
    summary.refresh()
    table.append(
        create_df(spark, [landed("login", timestamp=at(1)), landed("login", user_id=8)])
    )
    erasure.erase_users(create_df(spark, [{"user_id": 1}]), table)
    for is_first_refresh in (True, False):
        summary.refresh()
        assert_same_rows(
            summary.read(),
            [
                ("login", "2025-03-01", 3, 2, at(1), is_first_refresh),
                ("checkout", "2025-03-21", 1, 1, at(days=20), False),
            ],
        )


def test_maintenance_on_empty_table_is_noop(warehouse, table):
    summary = DailySummary(warehouse, table)
    summary.refresh()
    corrections.deduplicate(table)
    assert summary.read().isEmpty() and housekeeping.compaction_report(table).isEmpty()


def test_evolve_schema_handles_many_fields_with_or_without_allowlist(spark, table):
    messages_df = messages(
        spark, [event(first=True, **{f"field{n}": n for n in range(2001)})]
    )
    evolution.evolve_schema(messages_df, table, allow=["first"])
    assert table.added_columns() == {"first": "boolean"}
    assert evolution.evolve_schema(messages_df, table).filter("added").count() == 2001
    assert len(table.added_columns()) == 2002


def test_erasure_deletes_from_raw_logs_and_completes_after_crash(
    spark, warehouse, table, monkeypatch
):
    archive = get_archive(warehouse)
    archive.append(messages(spark, [event(user_id=8), None]))
    unaffected_files = archive.folder.files()
    archive.append(
        messages(
            spark,
            [event(user_id=user_id) for user_id in (7, "7", 7.0, 2**40, " 7", 7.5)],
        )
    )
    users_df = create_df(
        spark,
        [{"user_id": user_id} for user_id in (7, 7, None, 2**40)],
        {"user_id": "bigint"},
    )
    with monkeypatch.context() as patch, pytest.raises(PowerCut):
        patch.setattr(archive.folder, "_swap", cut_power)
        erasure.erase_users(users_df, table, archive)
    erasure.erase_users(users_df, table, archive)
    assert_same_rows(archive.read().select("msg_offset"), [(0,), (1,), (4,), (5,)])
    assert (
        set(unaffected_files) < set(archive.folder.files())
        and not warehouse.retired_folders()
    )


def erasure_requests(spark, *user_ids: int | None):
    rows = [
        {"user_id": user_id, "requested_at": at(index)}
        for index, user_id in enumerate(user_ids)
    ]
    return create_df(spark, rows, ERASURE_SCHEMA)


def test_erasure_report_scans_each_store_three_times(spark, warehouse, table):
    rows = [landed(user_id=user_id) for user_id in [1, *[2] * 999]]
    archive = get_archive(warehouse)
    table.append(create_df(spark, rows))
    archive.append(messages(spark, rows))
    with counting_work(spark) as metrics:
        erasure.erasure_report(
            erasure_requests(spark, 1), table, {"archive": archive}
        ).collect()
    assert 2 < metrics["read"] / (2 * len(rows)) < 3.1


def test_erasure_report_counts_edge_case_user_ids_and_ignores_later_changes(
    spark, warehouse, table
):
    logs = {"archive": get_archive(warehouse), "quarantine": get_quarantine(warehouse)}
    table.append(create_df(spark, [UNAFFECTED_EVENT, landed("login", user_id=None)]))
    # The malformed JSON is synthetic test data.
    logs["archive"].append(messages(spark, [event(user_id=99), None, '{"user_id": 7']))
    unaffected_files = {*table.folder.files(), *logs["archive"].folder.files()}
    table.append(
        create_df(spark, [landed("", event_date=""), landed(None, event_date=None)] * 2)
    )
    logs["archive"].append(
        messages(spark, [event(user_id=user_id) for user_id in (7, "7", 2**40, 7.5)])
    )

    report_df = erasure.erasure_report(
        erasure_requests(spark, 7, 7, None, 2**40, 5), table, logs
    )
    assert unaffected_files < {*table.folder.files(), *logs["archive"].folder.files()}
    erasure.erase_users(erasure_requests(spark, 99), table, *logs.values())
    assert_same_rows(
        report_df,
        [
            (None, None, 1, 1, 3, 3, 0, 0),
            (5, at(4), 0, 0, 0, 0, 0, 0),
            (7, at(), 4, 0, 2, 0, 0, 0),
            (99, None, 1, 1, 1, 1, 0, 0),
            (2**40, at(3), 0, 0, 1, 0, 0, 0),
        ],
    )


def test_erasure_report_is_empty_without_requests_or_rows(spark, warehouse, table):
    logs = {"archive": get_archive(warehouse)}
    assert erasure.erasure_report(erasure_requests(spark), table, logs).isEmpty()


def test_dropped_fields_are_backfilled_from_first_matching_message(spark, table):
    row = landed(event_id="a")
    later_row = landed(event_id="a", timestamp=at(1))
    table.append(create_df(spark, [row, row, later_row, UNAFFECTED_EVENT]))
    unaffected_file = table.folder.files()[0]
    payloads = [
        event("login", event_id="a", referrer="login"),
        row | {"referrer": 1},
        row | {"referrer": "x"},
    ]
    for retained_payloads in (payloads, payloads, []):
        fill_dropped_fields(messages(spark, retained_payloads), table)
        assert_same_rows(
            table.read().select("referrer"), [("1",), ("1",), (None,), (None,)]
        )
    assert unaffected_file in table.folder.files()


def test_replaying_rejected_messages_is_idempotent(
    spark, warehouse, table, monkeypatch
):
    rejects = [event(event_id="a", user_id="7"), None, event(event_id="b", user_id="8")]
    quarantine = get_quarantine(warehouse)
    ledger = warehouse.log("replays", LEDGER_SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(PowerCut):
        patch.setattr(quarantine, "append", cut_power)
        replay_new_rejects(messages(spark, rejects[:2]), table, quarantine, ledger)
    for _ in range(2):
        replay_new_rejects(messages(spark, rejects), table, quarantine, ledger)
    assert_same_rows(table.read().select("event_id"), [("a",), ("b",)])
    assert quarantine.read().count() == 1
