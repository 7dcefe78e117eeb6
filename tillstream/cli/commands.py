"""CLI command handlers. Each handler's docstring is used as its help text."""

import inspect
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from tillstream.cli.menu import LIVE_VIEWS, REPORTS
from tillstream.maintenance import corrections, erasure, housekeeping
from tillstream.maintenance.evolution import evolve_schema
from tillstream.maintenance.filling import fill_dropped_fields
from tillstream.maintenance.replay import LEDGER_SCHEMA, replay_new_rejects
from tillstream.maintenance.summary import DailySummary
from tillstream.models.robots import without_robots
from tillstream.operators.quality import QUARANTINE_SCHEMA
from tillstream.plans import ingest as flows
from tillstream.plans.backfill import load_backfill
from tillstream.schema import BACKFILL_SCHEMA, REQUEST_SCHEMA, to_ddl
from tillstream.sources.file_streams import file_stream
from tillstream.sources.loads import ConsoleLog
from tillstream.sources.paths import StorePath
from tillstream.sources.topics import Topic
from tillstream.sources.warehouse import Warehouse, run_sql
from tillstream.streaming.jobs import StreamJob, run_continuously, run_available_now


def gate(warehouse: Warehouse, topic: Topic, requests: str, every: str | None) -> None:
    """Validate posted events, publish accepted ones keyed by session, and log rejected ones."""
    requests_df = file_stream(StorePath(warehouse.spark, requests), REQUEST_SCHEMA)
    _run_jobs([flows.gate_job(requests_df, topic, warehouse)], every)


def ingest(warehouse: Warehouse, topic: Topic, rejects: str, every: str | None) -> None:
    """Stream the topic into the event table, processing each message exactly once.

    Quarantine mode stores every rejected message. Log mode stores only parsed records that are
    missing an event ID or event type. Console mode also prints those records as they are logged.
    """
    if rejects == "quarantine":
        job = flows.ingest_job(
            topic.stream(), warehouse, quarantine=flows.get_quarantine(warehouse)
        )
    else:
        log = flows.get_invalid_log(warehouse)
        invalid_sink = ConsoleLog(log) if rejects == "console" else log
        job = flows.ingest_job(topic.stream(), warehouse, invalid_log=invalid_sink)
    _run_jobs([job], every)


def ingest_unique(warehouse: Warehouse, topic: Topic, every: str | None) -> None:
    """Stream the topic into the event table and the quarantine, deduplicating resent events."""
    ingest_job = flows.deduplicating_ingest_job(topic, warehouse)
    _run_jobs([ingest_job, flows.quarantine_job(topic.stream(), warehouse)], every)


def archive_topic(warehouse: Warehouse, topic: Topic, every: str | None) -> None:
    """Archive raw messages to the topic_archive log, which other commands can read as a topic."""
    _run_jobs([flows.topic_archive(topic.stream(), warehouse).job], every)


def backfill(
    warehouse: Warehouse, batch: str, max_files: int | None, load_id: str | None
) -> None:
    """Validate an unsorted batch of parsed events and append the valid ones."""
    batch_df = _read_parquet(warehouse, batch, BACKFILL_SCHEMA)
    load_backfill(batch_df, warehouse.event_table(), max_files, load_id)


def sql(
    warehouse: Warehouse,
    statement: str,
    arguments: list[tuple[str, str]],
    output: str | None,
) -> None:
    """Run Spark SQL against the event table, referenced by name or as IDENTIFIER(:events)."""
    table = warehouse.event_table()
    _write_or_show(
        run_sql(warehouse.spark, statement, table.name, dict(arguments)), output
    )


def report(
    warehouse: Warehouse,
    name: str,
    topic: Topic | None,
    requests: str | None,
    cutoff: datetime | None,
    model_path: str | None,
    humans_only: bool,
    output: str | None,
) -> None:
    """Run a report, audit or model on the event table, the topic and the requests."""
    events_df = warehouse.event_table().read()
    inputs = {
        "events": ("--root", without_robots(events_df) if humans_only else events_df),
        "messages": ("--topic", topic and topic.read()),
        "requests": (
            "--requests",
            requests and _read_parquet(warehouse, requests, REQUEST_SCHEMA),
        ),
        "cutoff": ("--cutoff", cutoff),
        "start": ("--cutoff", cutoff),
        "model_path": ("--model-path", model_path),
    }
    report_fn, kwargs = REPORTS[name], {}
    for parameter in inspect.signature(report_fn).parameters.keys() & inputs.keys():
        option, kwargs[parameter] = inputs[parameter]
        if kwargs[parameter] is None:
            raise SystemExit(f"{name} needs {option}")
    _write_or_show(report_fn(**kwargs), output)


def watch(
    warehouse: Warehouse, names: list[str], topic: Topic, every: str | None
) -> None:
    """Run the streaming jobs that update the given live views from the topic."""
    _run_jobs([LIVE_VIEWS[name](topic, warehouse).job for name in names], every)


def show(warehouse: Warehouse, name: str, topic: Topic, output: str | None) -> None:
    """Output a snapshot of a live view without interrupting its streaming job."""
    _write_or_show(LIVE_VIEWS[name](topic, warehouse).read(), output)


def evolve(
    warehouse: Warehouse, topic: Topic, allow: list[str] | None, output: str | None
) -> None:
    """Add new event fields to the table schema. Ingest populates them after a restart."""
    _write_or_show(evolve_schema(topic.read(), warehouse.event_table(), allow), output)


def upsert(warehouse: Warehouse, batch: str) -> None:
    """Upsert a batch of corrected and missing events by event ID."""
    corrections.upsert_backfill(
        _read_parquet(warehouse, batch, BACKFILL_SCHEMA), warehouse.event_table()
    )


def rebuild(warehouse: Warehouse, topic: Topic, days: list[str]) -> None:
    """Overwrite the given date partitions from the topic's retained messages."""
    corrections.rebuild_days(topic.read(), warehouse.event_table(), days)


def replay(warehouse: Warehouse) -> None:
    """Repair and ingest quarantined messages whose user ID or timestamp only needs reformatting.

    The rest are copied to the beyond_repair log. Previously replayed messages are skipped.
    """
    rejects_df = flows.get_quarantine(warehouse).read()
    ledger = warehouse.log("replays", LEDGER_SCHEMA)
    unrecoverable_log = warehouse.log("beyond_repair", QUARANTINE_SCHEMA)
    replay_new_rejects(rejects_df, warehouse.event_table(), unrecoverable_log, ledger)


def fill(warehouse: Warehouse, topic: Topic) -> None:
    """Add the payload fields that ingest drops and backfill them from retained topic messages."""
    fill_dropped_fields(topic.read(), warehouse.event_table())


def compact(warehouse: Warehouse, file_mb: int) -> None:
    """Compact the small files that appends create in each partition."""
    housekeeping.compact(warehouse.event_table(), file_mb * 1024 * 1024)


def expire(warehouse: Warehouse, before: str, archive: str) -> None:
    """Move date partitions older than a cutoff to an archive table."""
    housekeeping.expire(warehouse.event_table(), warehouse.event_table(archive), before)


def erase(warehouse: Warehouse, users: str) -> None:
    """Delete the given users' data from the table, the topic archive and the quarantine."""
    unrecoverable_log = warehouse.log("beyond_repair", QUARANTINE_SCHEMA)
    logs = (
        flows.get_archive(warehouse),
        flows.get_quarantine(warehouse),
        unrecoverable_log,
    )
    erasure.erase_users(
        warehouse.spark.read.parquet(users), warehouse.event_table(), *logs
    )


def list_retired(warehouse: Warehouse) -> None:
    """List the folders containing files replaced by earlier runs, for manual cleanup."""
    for folder in warehouse.retired_folders():
        print(f"{folder.size()}\t{folder.uri}")


def merge(warehouse: Warehouse, topic: Topic) -> None:
    """Insert topic events that are missing from the table, e.g. after a lost checkpoint."""
    corrections.merge_messages(topic.read(), warehouse.event_table())


def dedupe(warehouse: Warehouse) -> None:
    """Deduplicate the table by event ID, keeping the earliest row."""
    corrections.deduplicate(warehouse.event_table())


def repair_dates(warehouse: Warehouse, output: str | None) -> None:
    """Move incorrectly partitioned rows to their UTC date partition and report the moves."""
    _write_or_show(corrections.repair_dates(warehouse.event_table()), output)


def summarize(warehouse: Warehouse, output: str | None) -> None:
    """Refresh the stored daily summary from the partitions that have changed."""
    summary = DailySummary(warehouse, warehouse.event_table())
    summary.refresh()
    _write_or_show(summary.read(), output)


def _read_parquet(warehouse: Warehouse, path: str, schema: dict[str, str]) -> DataFrame:
    return warehouse.spark.read.schema(to_ddl(schema)).parquet(path)


def _run_jobs(jobs: Sequence[StreamJob], every: str | None) -> None:
    if every:
        run_continuously(*jobs, every=every)
    else:
        run_available_now(*jobs)


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(50, truncate=False)
