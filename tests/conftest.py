import os
import shutil
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from milkshed.operators.groups import MAX_GROUP_ROWS_SETTING
from milkshed.plans.relations import RAW_SERIES
from milkshed.session import get_spark
from tests.messy_data import write_empty_inputs, write_messy_inputs
from tests.support import settings


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session in a DST time zone to catch time-zone-dependent results. Failed tasks are retried once."""
    session = get_spark(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Chicago",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("messy")
    write_messy_inputs(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    write_empty_inputs(data_dir)
    return str(data_dir)


@pytest.fixture
def feed_dir(messy_dir, tmp_path) -> Path:
    """Copy the messy raw tables and create empty input folders for revisions and downloads."""
    for name in RAW_SERIES:
        shutil.copytree(
            Path(messy_dir) / f"{name}.parquet", tmp_path / "in" / f"{name}.parquet"
        )
    for name in ("revisions", "extract_files"):
        os.mkdir(tmp_path / "in" / f"{name}.parquet")
    return tmp_path / "in"


@pytest.fixture
def tiny_tasks(spark) -> Iterator[None]:
    """Treat any group of more than 20 rows as too large for a single task."""
    with settings(spark, {MAX_GROUP_ROWS_SETTING: 20}):
        yield
