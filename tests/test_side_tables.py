"""Tests for log tables, result tables and scratch storage."""

import pytest
from pyspark.sql.functions import col

from tests.compare import assert_same_rows
from tests.faults import PowerCut, cut_power
from tillstream.session import overriding
from tillstream.sources import scratch
from tillstream.sources.literals import create_literal_df
from tillstream.sources.loads import Batch
from tillstream.sources.result_table import ResultTable

SIDE_TABLE_SCHEMA = "name string, total int"


def test_interrupted_log_append_completes_exactly_once(spark, warehouse, monkeypatch):
    log = warehouse.log("numbers", {"id": "bigint"})
    with monkeypatch.context() as patch, pytest.raises(PowerCut):
        patch.setattr(log.folder, "_move_in", cut_power)
        log.append(spark.range(2), "first")
    assert log.read().isEmpty()
    for load_id in ("first", "first", "second"):
        log.append(spark.range(2), load_id)
    assert_same_rows(log.read(), [(0,), (0,), (1,), (1,)])


def test_upsert_updates_deletes_and_compacts(spark, warehouse):
    table = ResultTable(
        warehouse.root / "totals", SIDE_TABLE_SCHEMA, ["name"], fold_after=1
    )
    batches = [
        {"a": 1, None: 1},
        {"a": 2, "b": 1},
        {"b": 0},
        {None: 5, "c": 0},
        {"a": 0, "b": 3},
    ]
    expected = {}
    for batch_id, changes in enumerate(batches):
        changes_df = create_literal_df(spark, list(changes.items()), SIDE_TABLE_SCHEMA)
        table.upsert(changes_df, Batch("job", batch_id), withdraw=col("total") == 0)
        expected = {
            name: total for name, total in (expected | changes).items() if total
        }
        assert_same_rows(table.read(), expected.items())
    assert len(table.location.find("*")) < len(batches)


def test_result_table_ignores_replayed_batch_and_rejects_other_checkpoint(
    spark, warehouse
):
    table = warehouse.result("totals", SIDE_TABLE_SCHEMA, ["name"])
    for total in (1, 2):
        table.upsert(
            create_literal_df(spark, [("a", total)], SIDE_TABLE_SCHEMA), Batch("job", 0)
        )
    assert_same_rows(table.read(), [("a", 1)])
    with pytest.raises(ValueError, match="another checkpoint"):
        table.upsert(table.read(), Batch("other", 1))


def test_scratch_cleanup_deletes_only_folders_created_in_context(spark):
    def create_non_empty_folder():
        folder = scratch.scratch_folder(spark, "test")
        (folder / "file").write_text("content")
        return folder

    existing_folder = create_non_empty_folder()
    with scratch.freeing_scratch():
        scoped_folder = create_non_empty_folder()
    assert existing_folder.uri.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert existing_folder.exists() and not scoped_folder.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "is_local", lambda _: False)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_folder(spark, "test")


def test_overridden_settings_are_restored(spark):
    overrides = {"spark.sql.shuffle.partitions": "3", "spark.sql.cbo.enabled": "true"}
    original_values = [spark.conf.get(key, None) for key in overrides]
    with overriding(spark, overrides):
        assert [spark.conf.get(key) for key in overrides] == list(overrides.values())
    assert [spark.conf.get(key, None) for key in overrides] == original_values
