"""End-to-end tests for the command-line interface."""

import inspect

import pytest

from tests.compare import assert_same_rows
from tests.rows import (
    at,
    write_stream_file,
    event,
    make_message_rows,
    make_request_rows,
)
from tillstream.cli.main import main
from tillstream.cli.menu import REPORTS
from tillstream.plans.ingest import get_quarantine
from tillstream.schema import BACKFILL_SCHEMA, REQUEST_SCHEMA
from tillstream.sources import paths


@pytest.fixture
def run(warehouse):
    def run_command(*args: object) -> None:
        main(
            [
                *map(str, args),
                "--root",
                warehouse.root.uri,
                "--database",
                warehouse.database,
            ]
        )

    return run_command


def test_pipeline_runs_from_api_requests_to_report(
    spark, run, warehouse, inbox, tmp_path, capsys, monkeypatch
):
    bodies = [
        event("login", user_id="7"),
        event(timestamp="1740830400"),
        event(),
        "made-up junk",
    ]
    write_stream_file(tmp_path / "posted", make_request_rows(bodies), REQUEST_SCHEMA)
    run("gate", "--requests", tmp_path / "posted", "--topic", inbox)
    run("ingest", "--topic", inbox, "--topic-option", "maxFilesPerTrigger=1")
    run("replay")
    monkeypatch.setattr(paths, "_THIS_RUN", "anotherrun")
    run("replay")
    run("compact")
    run("report", "count_by_event_type", "--output", tmp_path / "out")
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")), [("login", 1), ("product_view", 2)]
    )

    statement = f"SELECT user_id * 1111 FROM {warehouse.database}.events WHERE event_type = :kind"
    run("sql", statement, "--arg", "kind=login")
    run("list-retired")
    stdout = capsys.readouterr().out
    assert "7777" in stdout and stdout.count("/_events/retired") == 1


def test_maintenance_commands_update_table(run, table, inbox, tmp_path):
    dates_by_id = {"old": "2020-01-01", "twice": "2025-02-01", "replaced": "2025-03-01"}
    batch = [
        event(event_id=event_id, timestamp=day) for event_id, day in dates_by_id.items()
    ]
    write_stream_file(tmp_path / "batch", batch, BACKFILL_SCHEMA)
    write_stream_file(tmp_path / "users", [{"user_id": 8}], {"user_id": "int"})
    next_day_events = [
        event(event_id=str(user_id), user_id=user_id, timestamp=at(days=1))
        for user_id in (8, 9)
    ]
    write_stream_file(
        inbox, make_message_rows([event(event_id="rebuilt"), *next_day_events])
    )

    run("upsert", tmp_path / "batch")
    run("backfill", tmp_path / "batch", "--max-files", 1)
    run("dedupe")
    run("rebuild", "2025-03-01", "--topic", inbox)
    run("merge", "--topic", inbox)
    run("erase", tmp_path / "users")
    run("expire", "--before", "2021-01-01")
    assert_same_rows(
        table.read().select("event_id"), [("twice",), ("rebuilt",), ("9",)]
    )


def test_watch_and_show_live_views(spark, run, inbox, tmp_path):
    write_stream_file(inbox, make_message_rows([event(), None]))
    run("watch", "ingest_health", "user_visits", "--topic", inbox)
    run("show", "ingest_health", "--topic", inbox, "--output", tmp_path / "health")
    health_df = spark.read.parquet(str(tmp_path / "health"))
    assert_same_rows(health_df.select("landed_count", "logged_count"), [(1, 1)])


def test_ingest_unique_deduplicates_archived_topic(run, warehouse, table, inbox):
    write_stream_file(inbox, make_message_rows([event(event_id="twice")] * 2 + [None]))
    run("archive-topic", "--topic", inbox)
    run("ingest-unique", "--topic", f"{warehouse.root.uri}/logs/topic_archive")
    assert (table.read().count(), get_quarantine(warehouse).read().count()) == (1, 1)


def test_report_error_names_missing_option(run):
    with pytest.raises(SystemExit, match="abandoned_carts needs --topic"):
        run("report", "abandoned_carts")


def test_reports_require_only_inputs_provided_by_cli():
    for report in REPORTS.values():
        parameters = inspect.signature(report).parameters.values()
        required = {param.name for param in parameters if param.default is param.empty}
        assert required <= {
            "events",
            "messages",
            "requests",
            "cutoff",
            "start",
            "model_path",
        }
