import os
from pathlib import Path

import pytest

from tests.compare import assert_same_rows
from tests.odd_data import make_edge_case_datasets
from tests.rows import read_dataset, write_datasets
from tillstream.session import build_session
from tillstream.sources.paths import StorePath
from tillstream.sources.topics import FileTopic
from tillstream.sources.warehouse import Warehouse

# Tests run many query plans on small data, so favour JVM startup time over throughput.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=1g",
    "-XX:+UseSerialGC",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    return build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
            "spark.buffer.pageSize": "2m",
            "spark.log.level": "FATAL",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            # Use a zone far from UTC with daylight saving to catch timezone-dependent results.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
            "spark.checkpoint.dir": str(spark_dir / "shared"),
        }
    )


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the sample data folders sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(data_root, tmp_path_factory) -> Path:
    """Create a data directory from the smallest sample, adding edge-case rows to each dataset."""
    data_dir = tmp_path_factory.mktemp("odd")
    sample_dir = data_root / "sf0.001"
    write_datasets(
        data_dir,
        **{
            name: read_dataset(sample_dir, name) + rows
            for name, rows in make_edge_case_datasets().items()
        }
    )
    return data_dir


@pytest.fixture
def expect(spark, tmp_path):
    """Return a helper that writes the given datasets, runs a query and checks its result."""

    def assert_query_returns(query, rows: list[tuple], **datasets: list[dict]) -> None:
        assert_same_rows(query(spark, write_datasets(tmp_path, **datasets)), rows)

    return assert_query_returns


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture
def table(warehouse):
    return warehouse.event_table()


@pytest.fixture
def inbox(tmp_path) -> Path:
    """Create the directory backing the ``topic`` fixture, where tests publish messages."""
    topic_dir = tmp_path / "topic"
    topic_dir.mkdir()
    return topic_dir


@pytest.fixture
def topic(spark, inbox) -> FileTopic:
    return FileTopic(StorePath(spark, str(inbox)))
