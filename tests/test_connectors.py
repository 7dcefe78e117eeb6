"""Tests for the options and calls passed to the Kafka and Iceberg connectors. Hostnames are fake."""

from unittest.mock import Mock

import pytest

from tests.compare import assert_same_rows
from tests.rows import NOON, create_df, landed
from tillstream.sources.event_table import Partition
from tillstream.sources.iceberg_table import IcebergEventTable
from tillstream.sources.literals import create_literal_df
from tillstream.sources.topics import FileTopic, from_kafka_records, open_topic
from tillstream.sources.warehouse import Warehouse


def test_kafka_uri_sets_reader_and_writer_options(spark):
    options = {"maxOffsetsPerTrigger": "1000", "kafka.security.protocol": "SSL"}
    topic = open_topic(spark, "kafka://a.example:9092,b.example:9092/shop", **options)
    servers = {"kafka.bootstrap.servers": "a.example:9092,b.example:9092"}
    assert topic.reader_options() == {
        **servers,
        "subscribe": "shop",
        "startingOffsets": "earliest",
        **options,
    }
    assert topic.writer_options() == {
        **servers,
        "topic": "shop",
        "kafka.security.protocol": "SSL",
    }


def test_non_kafka_uri_opens_file_topic_and_kafka_uri_requires_topic(spark):
    assert isinstance(open_topic(spark, "s3a://example/topic"), FileTopic)
    with pytest.raises(ValueError):
        open_topic(spark, "kafka://a.example:9092")


def test_mapped_kafka_offsets_are_unique_and_ordered_within_partitions(spark):
    schema = (
        "partition int, offset bigint, key binary, value binary, timestamp timestamp"
    )
    positions = [(0, 0), (1, 0), (0, 1), (1, 2**40)]
    records_df = create_literal_df(
        spark, [(*position, b"k", None, NOON) for position in positions], schema
    )
    expected_offsets = (0, 1, 2**16, 2**56 + 1)
    assert_same_rows(
        from_kafka_records(records_df),
        [(n, b"k", None, NOON) for n in expected_offsets],
    )


def test_configures_iceberg_catalog_only_if_missing(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.catalog.theirs", "org.example.TheirCatalog")
    for catalog in ("theirs", "ours"):
        Warehouse(session, str(tmp_path), iceberg_catalog=catalog)
    assert session.conf.get("spark.sql.catalog.theirs.warehouse", None) is None
    assert (
        session.conf.get("spark.sql.catalog.ours")
        == "org.apache.iceberg.spark.SparkCatalog"
    )
    assert (
        session.conf.get("spark.sql.catalog.ours.warehouse")
        == f"file:{tmp_path}/warehouse"
    )


class RecordingWriter:
    """Fake table writer that records its options and its append and overwrite calls."""

    def __init__(self):
        self.settings = {}
        self.append = Mock()
        self.overwrite = Mock()

    def options(self, **settings):
        self.settings |= settings
        return self

    def option(self, name, value):
        return self.options(**{name: value})


@pytest.fixture
def iceberg(spark, warehouse, monkeypatch):
    """Return a stubbed two-row Iceberg table and its writer. Snapshot 41 has load ID "done"."""
    df = create_df(spark, [landed("login"), landed("checkout")])
    writer = RecordingWriter()
    metadata = {
        "snapshots": spark.sql("SELECT map('tillstream-load-id', 'done') AS summary"),
        "refs": spark.sql("SELECT 'main' AS name, 41 AS snapshot_id"),
    }
    table = IcebergEventTable("lake.shop.events", warehouse.root)
    monkeypatch.setattr(table, "read", lambda: df)
    monkeypatch.setattr(table, "_metadata", metadata.get)
    monkeypatch.setattr(type(df), "writeTo", lambda *_: writer)
    return table, writer


def test_iceberg_append_records_load_id_and_skips_committed_load(iceberg):
    table, writer = iceberg
    assert [table.append(table.read(), load_id) for load_id in ("done", "new")] == [
        False,
        True,
    ]
    writer.append.assert_called_once()
    assert writer.settings["snapshot-property.tillstream-load-id"] == "new"


def test_iceberg_rewrite_overwrites_partitions_and_validates_from_read_snapshot(
    iceberg,
):
    table, writer = iceberg
    table.rewrite([Partition("login", "2025-03-01")], lambda df: df)
    (overwrite_filter,) = writer.overwrite.call_args.args
    assert_same_rows(
        table.read().filter(overwrite_filter).select("event_type"), [("login",)]
    )
    assert writer.settings["validate-from-snapshot-id"] == "41"
