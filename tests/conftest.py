"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from bindery.operators.slicing import MIN_SLICE_ROWS_SETTING
from bindery.session import build_session
from bindery.sources.scratch import SHARED_FOLDER_SETTING
from bindery.sources.warehouse import Warehouse
from tests.odd_tables import EdgeCaseTableGenerator
from tests.tables import write_tables

_TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.default.parallelism": "2",
    # Results must not depend on the session time zone, so use one with an unusual UTC offset.
    "spark.sql.session.timeZone": "Asia/Kathmandu",
    "spark.ui.showConsoleProgress": "false",
    # On data this small, optimizing JIT compilation takes longer than the work itself.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.driver.memory": "6g",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session("bindery tests", "local[*]", _TEST_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return a directory of realistic tables with about 20,000 order items."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Return a directory of small tables with edge-case rows."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), files=2, **EdgeCaseTableGenerator(seed=0).all()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Return a directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(params=[1_000_000, 3], ids=["whole", "sliced"])
def any_slicing(request, configure) -> None:
    """Run the test once with unsliced groups and once with groups split into very small slices."""
    configure(MIN_SLICE_ROWS_SETTING, request.param)
