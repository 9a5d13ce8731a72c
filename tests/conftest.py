"""Shared fixtures: a Spark session, the test tables and an empty warehouse."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from starloom import Warehouse, build_session
from tests.awkward import write_edge_case_tables

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a local session that retries a failed task once, to mimic a cluster.

    The session time zone observes daylight saving, to verify that no result depends on it.
    """
    session = build_session(
        "starloom-tests",
        master="local[*,2]",
        settings={
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("databases")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables() -> str:
    """Return the directory of the smallest sample tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_tables() -> str:
    """Return the directory of sample tables large enough to evaluate estimates and models."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    """Return a directory of small edge-case tables."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def facts_only(tmp_path_factory) -> str:
    """Return a directory in which every table except the fact table is empty."""
    data_dir = tmp_path_factory.mktemp("facts_only")
    write_edge_case_tables(data_dir)
    for path in data_dir.iterdir():
        if path.stem != "fact_table":
            pq.write_table(pq.read_schema(path).empty_table(), path)
    return str(data_dir)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Return an empty warehouse at an explicit path, as in production."""
    return Warehouse(spark, str(tmp_path / "warehouse"), f"test_{uuid.uuid4().hex}")
