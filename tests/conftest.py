"""Shared test fixtures. TEST_DATA_DIR must point to the directory containing the sample warehouses."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from churnloom.operators import joins
from churnloom.session import build_session
from churnloom.sources.folders import Folder
from tests.builders import write_dirty_copy

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The tests run many short jobs, for which the JVM's optimising JIT compiler only adds overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to expose results that depend on the time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def rough(samples: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a sample warehouse with extra nulls, duplicates, non-finite numbers and edge-case strings."""
    location = tmp_path_factory.mktemp("rough")
    write_dirty_copy(samples / "sf0.01", location)
    return str(location)


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> Folder:
    return Folder(spark, str(tmp_path / "output"))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, object]], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings: dict[str, object]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(
    configure: Callable[[dict[str, object]], None], monkeypatch: pytest.MonkeyPatch
) -> None:
    """Disable broadcast joins and partition coalescing so Spark plans small inputs like large ones."""
    monkeypatch.setattr(joins, "MAX_LOOKUP_BYTES", -1)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
