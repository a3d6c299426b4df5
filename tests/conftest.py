"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from creditcue.session import local_session
from creditcue.sources import scratch
from tests.made_up_bank import generate_edge_case_tables, write_tables
from tests.support import plans_of_large_tables


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, memory="6g")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_root() -> Path:
    """Root directory of the sample tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(sample_root) -> str:
    """Directory of the sample tables at the smallest scale factor."""
    return str(sample_root / "sf0.001")


@pytest.fixture(scope="session")
def odd_bank() -> dict[str, list[dict]]:
    """Synthetic tables with ties, missing data, duplicates and malformed values, as row lists."""
    return generate_edge_case_tables()


@pytest.fixture(scope="session")
def odd_dir(odd_bank, tmp_path_factory) -> str:
    """Directory of the synthetic edge-case tables, each written as multiple Parquet files."""
    return write_tables(tmp_path_factory.mktemp("odd"), odd_bank, files=3)


@pytest.fixture
def scratch_dir(monkeypatch, tmp_path_factory) -> str:
    """Directory for the test's scratch tables, isolated from other applications."""
    folder = str(tmp_path_factory.mktemp("scratch"))
    monkeypatch.setattr(scratch, "shared_folder", lambda spark: folder)
    return folder


@pytest.fixture
def large_table_plans(spark):
    """Run the test with the query plans used for large tables."""
    with plans_of_large_tables(spark):
        yield
