"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from forgepulse.session import build_session, local_settings
from forgepulse.sources.tables import SCHEMAS
from tests import awkward
from tests.building import write_table


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a session with a large, fractional-hour UTC offset to expose time zone dependence."""
    settings = {
        "spark.log.level": "ERROR",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("forgepulse tests", {**local_settings(8), **settings})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    for name, rows in awkward.generate_tables().items():
        write_table(data_dir, name, rows)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a data directory where every table except ``tracked_languages`` is empty."""
    data_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        write_table(
            data_dir,
            name,
            awkward.TRACKED_LANGUAGES if name == "tracked_languages" else [],
        )
    return str(data_dir)
