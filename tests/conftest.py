"""Shared fixtures."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from bookwright.session import GROUP_ROWS_SETTING, configure, create_session
from tests import awkward
from tests.rows import write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = create_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def splitting_spark(spark) -> SparkSession:
    """Return a session in which even keys with few rows count as skewed and groups span Arrow batches."""
    session = configure(spark.newSession())
    session.conf.set(GROUP_ROWS_SETTING, "40")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory containing the sample tables at several scale factors."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def awkward_tables() -> dict[str, list[tuple]]:
    return awkward.tables()


@pytest.fixture(scope="session")
def awkward_dir(spark, awkward_tables, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_tables)
