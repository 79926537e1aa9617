from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from holdfast.session import build_session, session_settings
from holdfast.sources.scratch import SHARED_DIR_SETTING
from tests.awkward import generate_edge_case_tables
from tests.helpers import LARGE_DATA_SETTINGS, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "holdfast-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Disable the JVM's optimizing compiler; it costs more than it saves on thousands of tiny queries.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.buffer.pageSize": "2m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            SHARED_DIR_SETTING: str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    with session_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(scope="session")
def sample() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_rows() -> dict[str, list[dict]]:
    return generate_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def awkward(tmp_path_factory, awkward_rows) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_rows)


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tables(tmp_path_factory):
    """Return a factory that writes the given rows to a new source directory. Omitted tables are empty."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("source"), **rows_by_table
    )


@pytest.fixture
def warehouse(tmp_path) -> str:
    return str(tmp_path / "warehouse")
