"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest

from tests import ledgers
from tillbook.session import build_session
from tillbook.sources.store import Store


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local session in a time zone with DST transitions, since results must not depend on the time zone."""
    session = build_session(
        "local[4]",
        {
            "spark.driver.memory": "4g",
            # Tests are short and write many tiny files, so disable the C2 JIT compiler and checksum files.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """The directory containing the sample tables at scale factors sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> Path:
    """A small dataset with many ties, duplicates, nulls, malformed values and skewed keys."""
    return ledgers.write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def extreme_data(tmp_path_factory) -> Path:
    """A small dataset with boundary values for dates, amounts and ids."""
    return ledgers.write_extreme_value_dataset(tmp_path_factory.mktemp("extreme"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> Path:
    """A dataset in which every table is empty."""
    return ledgers.write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def store(spark, tmp_path) -> Store:
    """An empty store under ``out`` in the test's temporary directory."""
    return Store(spark, str(tmp_path / "out"))
