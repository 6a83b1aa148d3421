"""Shared pytest fixtures."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from epiledger.schemas import WEEKLY, TableSpec
from epiledger.session import build_session
from epiledger.sources.warehouse import Warehouse
from tests.odd_datasets import generate_edge_case_datasets, write_datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # The tests run thousands of short jobs, so codegen compilation dominates the runtime.
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.artifact.isolation.enabled": "false",
            # Use a time zone with daylight saving time to catch code that assumes UTC.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Root directory of the sample datasets for all scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    """Sample datasets with about a hundred countries."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Datasets with nulls, NaN, ties, duplicates, padding, malformed weeks and corrupt files."""
    return write_datasets(
        tmp_path_factory.mktemp("odd"), generate_edge_case_datasets(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_datasets(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(
    params=[WEEKLY, WEEKLY.partitioned("year_week"), WEEKLY.bucketed(8)],
    ids=["plain", "by_week", "bucketed"],
)
def layout(request: pytest.FixtureRequest) -> TableSpec:
    """Each supported storage layout of the weekly table."""
    return request.param


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), prefix=f"{tmp_path.name}_")
