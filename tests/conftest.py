"""Shared fixtures: the Spark session, a temporary folder per test and the datasets for query tests."""

import os
from pathlib import Path

import pytest

from coldshelf.session import build_session
from coldshelf.sources.folders import Folder
from coldshelf.sources.warehouse import Warehouse
from tests import awkward_tables, small_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with task retries and a DST time zone far from both UTC and the service's time zone."""
    scratch_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.checkpoint.dir": str(scratch_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path))


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    """Return the path of the sample with nulls, duplicate rows and duplicate keys, or skip if it is missing."""
    path = Path(os.environ["TEST_DATA_DIR"]) / "odd"
    return (
        str(path) if path.exists() else pytest.skip("there is no folder of odd tables")
    )


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward_tables.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), with_rows=False)


@pytest.fixture(scope="session", params=["sample", "odd", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def warehouse(spark, folder):
    """Create a warehouse containing the six-row table ``things``."""
    initial_warehouse = Warehouse(folder)
    initial_warehouse.table("things").replace(small_table.create_df(spark).coalesce(1))
    return initial_warehouse.reopened()
