from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from sensemill import StudyStore, build_session
from tests.odd_study import write_fuzzed_dump


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a session whose time zone is neither UTC nor the study's, to expose any dependence on that setting."""
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    yield build_session("local[*]", spark_conf)


@pytest.fixture(scope="session")
def sample_dumps() -> Path:
    """Return the folder containing the sample study dumps ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dump(tmp_path_factory: pytest.TempPathFactory) -> Path:
    """Write a small fuzzed dump that covers edge cases, and return its path."""
    return write_fuzzed_dump(tmp_path_factory.mktemp("odd_dump"))


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> StudyStore:
    return StudyStore(spark, str(tmp_path / "store"))
