"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ordermill import LakeDataset
from ordermill.operators.split_window import MIN_BLOCK_ROWS_KEY
from ordermill.workspace import scratch_scope
from tests import awkward_shop


@pytest.fixture(scope="session")
def session(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a SparkSession in a time zone with DST. Results must not depend on the time zone."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={tmp_dir}/derby.log",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Europe/Warsaw",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    spark = SparkSession.builder.master("local[*]").config(map=spark_conf).getOrCreate()
    spark.sparkContext.setLogLevel("FATAL")
    return spark


@pytest.fixture
def spark(session: SparkSession) -> Iterator[SparkSession]:
    """Yield the shared SparkSession and remove the test's scratch directories on teardown."""
    with scratch_scope(session):
        yield session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides a Spark config value for the duration of one test."""
    original_conf: dict[str, str | None] = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def tiny_blocks(configure) -> None:
    """Lower the split-window block size so groups of a few dozen rows are split like large ones."""
    configure(MIN_BLOCK_ROWS_KEY, 16)


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> LakeDataset:
    """Return an empty ``LakeDataset`` in a caller-owned directory."""
    return LakeDataset(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def shop() -> str:
    """Return the directory of the sample shop dataset (30,000 orders)."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sf0.01 tables",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the edge-case tables from ``awkward_shop`` and return their directory."""
    return awkward_shop.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward_shop.tables()
    )
