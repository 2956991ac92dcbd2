"""Shared fixtures for the Spark session and test tables."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallymart.session import build_local_session
from tallymart.sources.tables import RetailData
from tests.support.frames import write_tables
from tests.support.odd_rows import generate_edge_case_rows
from tests.support.shop import make_retail_data


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_local_session("tallymart tests")
    yield session
    session.stop()


def _get_sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the tables {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return _get_sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return _get_sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Small tables consisting mostly of edge-case values."""
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def shop(spark: SparkSession) -> RetailData:
    """A retail dataset small enough to compute the expected marts by hand."""
    return make_retail_data(spark)
