"""Task and batch counts scale with input, while their sizes stay bounded and results unchanged."""

from pathlib import Path
from types import ModuleType
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tests.compare import assert_same_rows, connect_duckdb, collect_rows
from tests.faults import crash_before_commit
from tests.rows import (
    at,
    write_stream_file,
    event,
    landed,
    make_message_rows,
    write_datasets,
)
from tillstream.operators import joins
from tillstream.plans import queries
from tillstream.plans.ingest import deduplicating_ingest_job
from tillstream.session import overriding
from tillstream.sources.scratch import materialize
from tillstream.sources.warehouse import Warehouse
from tillstream.specs import spec_sql
from tillstream.streaming import carts, first_seen, sequencing
from tillstream.streaming.first_seen import _offset_spans_and_duplicates
from tillstream.streaming.jobs import StreamJob, run_available_now

IDS_PER_FILE = 10


@pytest.fixture
def small_tasks(spark, monkeypatch):
    """Use two shuffle partitions and limit each task to a few IDs."""
    monkeypatch.setattr(sequencing, "_MOST_IDS_PER_FILE", IDS_PER_FILE, raising=False)
    monkeypatch.setattr(sequencing, "_FEWEST_IDS_PER_FILE", 1, raising=False)
    with overriding(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def merged_by_size(spark):
    """Coalesce partitions as on a cluster, and join and distribute small inputs like large ones."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overriding(spark, overrides):
        yield


def get_max_task_share(materialized_df: DataFrame) -> float:
    """Return the largest fraction of a materialized DataFrame's rows written by one task."""
    files = [file.removeprefix("file://") for file in materialized_df.inputFiles()]
    row_counts = [pq.read_metadata(file).num_rows for file in files]
    return max(row_counts) / sum(row_counts)


def record_max_task_shares(monkeypatch, module: ModuleType) -> list[float]:
    """Return a list that records the max task share of each DataFrame ``module`` materializes."""
    shares = []

    def materialize_and_record(df: DataFrame) -> DataFrame:
        materialized_df = materialize(df)
        shares.append(get_max_task_share(materialized_df))
        return materialized_df

    monkeypatch.setattr(module, "materialize", materialize_and_record)
    return shares


def assert_dedup_task_size_bounded(
    job: StreamJob, warehouse: Warehouse, message_count: int
) -> None:
    """Run the job with a simulated mid-range crash and assert that no task exceeds the ID limit."""
    run_available_now(job.upstream)
    logs_dir = Path(warehouse.root.uri.removeprefix("file:")) / "logs"
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in logs_dir.glob("*_in_order/*.parquet")
    ]
    assert sum(row_counts) == message_count and max(row_counts) <= IDS_PER_FILE

    crash_before_commit(job)
    run_available_now(job)
    assert len(job.checkpoint.find("commits/*")) >= message_count / (2 * IDS_PER_FILE)
    assert not list(logs_dir.glob("*_in_order/**/*.parquet"))


def get_max_stage_tasks(df: DataFrame) -> int:
    """Execute ``df`` and return the highest task count of any stage."""
    sc = df.sparkSession.sparkContext
    job_group = uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        df.write.format("noop").mode("append").save()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    return max(stage.numCompletedTasks for stage in stages if stage)


def test_ingest_keeps_first_occurrence_across_large_range(
    small_tasks, warehouse, table, inbox, topic
):
    events = [
        event(event_id=f"id{n % 25}" if n < 58 else "", quantity=n) for n in range(60)
    ]
    write_stream_file(inbox, make_message_rows(events)[::-1])
    assert_dedup_task_size_bounded(
        deduplicating_ingest_job(topic, warehouse), warehouse, len(events)
    )
    assert_same_rows(
        table.read().select("event_id", "quantity"),
        [*[(f"id{n}", n) for n in range(25)], ("", 58), ("", 59)],
    )


def test_duplicate_detection_is_distributed_across_all_tasks(spark):
    positions_df = spark.range(199, numPartitions=1).selectExpr(
        "struct(0L AS delivery, id % 100 AS offset) AS position",
        "string(id % 100 % 99) AS event_id",
        "if(id < 100, 'f', NULL) AS file",
        "if(id < 100, 'r', NULL) AS range",
    )
    result_df = _offset_spans_and_duplicates(positions_df)
    assert_same_rows(result_df, [("f", "r", None, 0, 98), ("f", "r", 99, 99, 99)])
    assert get_max_stage_tasks(result_df) == 8


def test_cart_adds_are_deduplicated_across_large_range(
    small_tasks, warehouse, inbox, topic
):
    fields = {"cart_id": "c", "product_id": "p", "price": 2.0}
    events = [
        event("add_to_cart", event_id=f"id{n % 15}", quantity=n, **fields)
        for n in range(24)
    ]
    write_stream_file(inbox, make_message_rows(events))
    view = carts.cart_state(topic, warehouse)
    assert_dedup_task_size_bounded(view.job.upstream, warehouse, len(events))
    assert_same_rows(view.caught_up(), [("c", "add_to_cart", at(), 1, 105, 210.0)])


def test_checkout_matches_payment_across_large_range(
    small_tasks, warehouse, inbox, topic
):
    checkout = event("checkout", cart_id="c")
    payment = event("payment_success", cart_id="c", timestamp=at(1))
    events = [checkout] * 20 + [payment] * 4
    write_stream_file(inbox, make_message_rows(events))
    view = carts.checkout_payment_match(topic, warehouse)
    assert_dedup_task_size_bounded(view.job.upstream, warehouse, len(events))
    assert_same_rows(view.caught_up(), [(0, 20, "c", at(), "payment_success", 60.0)])


def test_payment_failures_are_deduplicated_across_large_range(
    small_tasks, warehouse, inbox, topic
):
    events = [event("payment_failure") for _ in range(3)] * 8 + [
        event("payment_success")
    ]
    write_stream_file(inbox, make_message_rows(events))
    view = carts.payment_failure_alerts(topic, warehouse)
    assert_dedup_task_size_bounded(view.job.upstream, warehouse, len(events))
    assert_same_rows(
        view.caught_up(), [(at(-minutes), 4, 3, 0.75) for minutes in (0, 15, 30, 45)]
    )


def test_duplicates_are_distributed_across_tasks(
    merged_by_size, monkeypatch, warehouse, inbox, topic
):
    shares = record_max_task_shares(monkeypatch, first_seen)
    events = [
        event("payment_failure" if n % 4 else "payment_success") for n in range(200)
    ]
    write_stream_file(inbox, make_message_rows(events * 5))
    alerts_df = carts.payment_failure_alerts(topic, warehouse).caught_up()
    assert_same_rows(
        alerts_df, [(at(-minutes), 200, 150, 0.75) for minutes in (0, 15, 30, 45)]
    )
    assert max(shares) < 0.6
    assert (
        get_max_task_share(
            warehouse.log("cart_events", {"msg_offset": "bigint"}).read()
        )
        < 0.6
    )


def test_cart_sort_is_distributed_across_tasks(
    merged_by_size, monkeypatch, warehouse, inbox, topic
):
    shares = record_max_task_shares(monkeypatch, joins)
    checkouts = [event("checkout", cart_id=f"c{n}") for n in range(200)]
    payments = [
        event("payment_success", cart_id=f"c{n}", timestamp=at(1)) for n in range(200)
    ]
    view = carts.checkout_payment_match(topic, warehouse)
    write_stream_file(inbox, make_message_rows(checkouts[:100] + payments[100:]))
    run_available_now(view.job)
    write_stream_file(inbox, make_message_rows(payments[:100] + checkouts[100:], 200))
    offsets = [(n, n + 200) if n < 100 else (n + 200, n) for n in range(200)]
    assert_same_rows(
        view.caught_up(),
        [
            (*pair, f"c{n}", at(), "payment_success", 60.0)
            for n, pair in enumerate(offsets)
        ],
    )
    assert max(shares) < 0.6


def test_traffic_report_task_count_scales_with_table_size(spark, tmp_path, monkeypatch):
    rows = [
        landed(
            event_type,
            user_id=n % 199,
            device=[None, "", "mobile"][n % 3],
            location=location,
        )
        for n in range(300)
        for event_type, location in [("login", None), ("checkout", f"town {n % 7}")] * 2
    ]
    data_dir = write_datasets(tmp_path, landed_events=rows)
    table_bytes = (tmp_path / "landed_events.parquet").stat().st_size
    monkeypatch.setattr(
        queries, "_TABLE_BYTES_PER_TASK", table_bytes // 20, raising=False
    )
    report_df = queries.sql_over_events(spark, data_dir)
    assert_same_rows(
        report_df,
        collect_rows(connect_duckdb(tmp_path).sql(spec_sql(queries.sql_over_events))),
    )
    assert get_max_stage_tasks(report_df) == 20
