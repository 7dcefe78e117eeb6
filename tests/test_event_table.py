"""Tests for the Parquet event table: layout, idempotent loads, crash recovery and concurrency."""

from collections import Counter
from uuid import uuid4

import duckdb
import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.faults import PowerCut, cut_power
from tests.odd_data import EDGE_CASE_EVENT_TYPES
from tests.rows import to_tuples, at, create_df, landed
from tillstream.plans.backfill import sink_fanout_write
from tillstream.schema import TABLE_SCHEMA
from tillstream.sources import paths
from tillstream.sources.event_table import Partition
from tillstream.sources.loads import Batch, ConcurrentRewriteError
from tillstream.sources.parquet_table import ParquetEventTable
from tillstream.sources.paths import StorePath
from tillstream.sources.warehouse import Warehouse, run_sql

LOGIN_PARTITION = Partition("login", "2025-03-01")


def reopen_table(table: ParquetEventTable) -> ParquetEventTable:
    """Open the same location under a new catalog name to simulate a new process."""
    return ParquetEventTable(f"{table.name}_{uuid4().hex}", table.location).open()


def read_with_external_engine(table: ParquetEventTable) -> list[tuple]:
    file_glob = f"{table.location.uri.removeprefix('file:')}/**/*.parquet"
    relation = duckdb.sql(
        f"FROM read_parquet('{file_glob}', hive_types_autocast = false)"
    )
    return collect_rows(relation.select(*TABLE_SCHEMA))


def count_scanned_files(df) -> int:
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(n).metrics().apply("numFiles").value() for n in range(scans.size())
    )


def test_reopen_preserves_database_and_rows(spark, warehouse, table):
    rows = [landed()]
    table.append(create_df(spark, rows))
    reopened_table = Warehouse(
        spark, warehouse.root.uri, warehouse.database
    ).event_table()
    assert list(reopened_table.schema().items()) == list(TABLE_SCHEMA.items())
    assert_same_rows(reopened_table.read(), to_tuples(rows))


def test_rejects_same_table_name_at_different_location(
    spark, warehouse, table, tmp_path
):
    with pytest.raises(ValueError, match="another folder"):
        Warehouse(spark, str(tmp_path), warehouse.database).event_table()


@pytest.mark.parametrize(
    "layout", [{"root": ""}, {"root": "/x", "database": "a; DROP"}]
)
def test_rejects_invalid_layout(spark, layout):
    with pytest.raises(ValueError):
        Warehouse(spark, **layout)


def test_edge_case_partition_values_round_trip(spark, table):
    rows = [
        landed(name)
        for name in (*EDGE_CASE_EVENT_TYPES, "login", "x" * 20_000, "null", "007", "..")
    ]
    rows += [
        landed(event_date=date)
        for date in ("", "2025/03/01", "1:2 %41", "it's", "0012")
    ]
    table.append(create_df(spark, rows))
    assert_same_rows(table.read(), to_tuples(rows))
    table.rewrite(table.partitions(), lambda df: df)
    assert_same_rows(reopen_table(table).read(), to_tuples(rows))
    assert_same_rows(table.scan(["", "LOGIN"]), to_tuples(rows[:2]))


def test_scan_and_sql_prune_partitions(spark, table):
    types = ("login", "checkout", "LOGIN")
    table.append(
        create_df(
            spark, [landed(t, timestamp=at(days=d)) for t in types for d in range(4)]
        )
    )
    assert count_scanned_files(table.scan(["login"], "2025-03-02", "2025-03-03")) == 2
    statement = "SELECT * FROM IDENTIFIER(:events) WHERE event_date = :day"
    assert (
        count_scanned_files(
            run_sql(spark, statement, table.name, {"day": "2025-03-02"})
        )
        == 3
    )


def test_load_interrupted_after_commit_marker_completes_exactly_once(
    spark, table, monkeypatch
):
    rows = [landed(), landed("login")]
    with monkeypatch.context() as patch, pytest.raises(PowerCut):
        patch.setattr(StorePath, "make_folder", cut_power)
        table.append(create_df(spark, rows), "night/1")
    for _ in range(2):
        table.append(create_df(spark, rows), "night/1")
    assert_same_rows(table.read(), to_tuples(rows))


def test_open_recovers_interrupted_load_without_id(spark, table, monkeypatch):
    rows = [landed(), landed("login")]
    with monkeypatch.context() as patch, pytest.raises(PowerCut):
        patch.setattr(table.folder, "_move_in", cut_power)
        table.append(create_df(spark, rows))
    assert_same_rows(table.open().open().read(), to_tuples(rows))


@pytest.mark.parametrize(
    ("stops_at", "rows_at_stop", "rows_left"),
    [("swap.json", 2, 2), ("old file", 2, 1), ("new file", 0, 1)],
)
def test_interrupted_rewrite_never_exposes_both_old_and_new_rows(
    spark, table, monkeypatch, stops_at, rows_at_stop, rows_left
):
    table.append(create_df(spark, [landed("login")] * 2))
    monkeypatch.setattr(paths, "_THIS_RUN", uuid4().hex)
    original_move = StorePath.move_to

    def move_or_crash(source: StorePath, target: StorePath) -> None:
        file_kind = "old file" if "/retired/" in target.uri else "new file"
        step = file_kind if target.name.endswith(".parquet") else target.name
        (cut_power if step == stops_at else original_move)(source, target)

    with monkeypatch.context() as patch, pytest.raises(PowerCut):
        patch.setattr(StorePath, "move_to", move_or_crash)
        table.rewrite([LOGIN_PARTITION], lambda df: df.distinct())
    assert spark.table(table.name).count() == rows_at_stop
    assert (
        table.open().read().count()
        == len(read_with_external_engine(table))
        == rows_left
    )


def test_rewrite_deletes_current_run_files_and_retires_older_files(
    spark, warehouse, table, monkeypatch
):
    rows = [landed(name) for name in ("login", "LOGIN", "", "cart/remove")]
    table.append(create_df(spark, rows))
    monkeypatch.setattr(paths, "_THIS_RUN", uuid4().hex)
    table.append(create_df(spark, rows))
    table.rewrite(table.partitions(), lambda df: df.distinct())

    assert_same_rows(read_with_external_engine(table), to_tuples(rows))
    [retired_dir] = warehouse.retired_folders()
    assert (
        len(retired_dir.find("*/*/*.parquet")) == len(table.folder.files()) == len(rows)
    )


def test_micro_batches_do_not_accumulate_partitions_or_commit_markers(spark, table):
    for batch_id in range(12):
        table.append(
            create_df(spark, [landed("login"), landed()]), Batch("stream", batch_id)
        )
    assert not table.append(create_df(spark, [landed()]), Batch("stream", 11))
    assert spark.sql(f"SHOW PARTITIONS {table.name}").count() == 2
    assert (
        table.folder.work.find("*/*") == ["loads/stream-11"]
        and table.read().count() == 24
    )


def test_supports_sql_insert_by_catalog_name(spark, table):
    rows = [landed("login"), landed("")]
    spark.sql(
        f"INSERT INTO {table.name} BY NAME SELECT * FROM {{rows}}",
        rows=create_df(spark, rows),
    )
    assert_same_rows(read_with_external_engine(table), to_tuples(rows))
    assert_same_rows(table.open().scan(["", "login"]), to_tuples(rows))
    assert len(table.partitions()) == 2


def test_rewrite_preserves_concurrent_append(spark, table):
    old_row = landed("login")
    new_row = landed("login")
    table.append(create_df(spark, [old_row, old_row]))

    def deduplicate_with_concurrent_append(df):
        reopen_table(table).append(create_df(spark, [new_row]))
        return df.distinct()

    table.rewrite([LOGIN_PARTITION], deduplicate_with_concurrent_append)
    assert_same_rows(table.open().read(), to_tuples([old_row, new_row]))


def test_rejects_second_commit_of_conflicting_rewrites(spark, table):
    table.append(create_df(spark, [landed("login")] * 2))

    def run_conflicting_rewrite(df):
        reopen_table(table).rewrite(
            [LOGIN_PARTITION], lambda other_df: other_df.distinct()
        )
        return df

    with pytest.raises(ConcurrentRewriteError):
        table.rewrite([LOGIN_PARTITION], run_conflicting_rewrite)
    assert table.open().read().count() == 1


def test_rewrite_reads_changes_from_other_sessions(spark, table):
    table.append(create_df(spark, [landed("login")] * 2))
    other_table = reopen_table(table)
    for _ in range(2):
        other_table.rewrite([LOGIN_PARTITION], lambda df: df.distinct())
    table.rewrite([LOGIN_PARTITION], lambda df: df)
    assert reopen_table(table).read().count() == 1


def test_add_columns_is_metadata_only_and_persists_across_sessions(spark, table):
    table.append(create_df(spark, [landed(event_id="old")]))
    files_before = table.data_files().collect()
    assert table.add_columns({"a.b": "int", "Device": "int"}) == {"a.b": "int"}
    assert table.add_columns({"a.b": "int"}) == {}
    assert table.data_files().collect() == files_before
    table.append(
        create_df(spark, [landed(event_id="new") | {"a.b": 1}], table.schema())
    )
    reopened_df = reopen_table(table).read().select("event_id", "`a.b`")
    assert_same_rows(reopened_df, [("old", None), ("new", 1)])


def test_rewrite_preserves_columns_added_by_another_session(spark, table):
    other_table = reopen_table(table)
    other_table.add_columns({"coupon": "string"})
    other_table.append(
        create_df(spark, [landed("login", coupon="spring")], other_table.schema())
    )
    table.rewrite([LOGIN_PARTITION], lambda df: df)
    assert_same_rows(other_table.open().read().select("coupon"), [("spring",)])


def test_fanout_write_splits_only_large_partitions_within_file_limit(spark, table):
    rows = [landed("login") for _ in range(300)] + [
        landed(timestamp=at(days=d)) for d in range(5)
    ]
    sink_fanout_write(
        create_df(spark, rows * 2).repartition(8), table, 3, rows_per_file=50
    )
    file_counts = Counter(
        (row.type_label, row.event_date) for row in table.data_files().collect()
    )
    assert (
        2 <= file_counts.pop(LOGIN_PARTITION) <= 3
        and list(file_counts.values()) == [1] * 5
    )
    assert_same_rows(table.read(), to_tuples(rows * 2))
