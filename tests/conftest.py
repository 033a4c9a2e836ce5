"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest

from reelmart.session import build_session
from reelmart.sources.location import Location
from tests import awkward_tables
from tests.support import NO_BROADCAST_CONF, Dataset, settings


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01,awkward,empty",
        help="folders under TEST_DATA_DIR, 'awkward' (or 'awkward-<seed>') and 'empty'",
    )


def pytest_generate_tests(metafunc):
    if "dataset" in metafunc.fixturenames:
        names = metafunc.config.getoption("--tables").split(",")
        metafunc.parametrize("dataset", names, indirect=True, scope="session")


def get_data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def dataset(request, tmp_path_factory):
    dataset_name, _, seed = request.param.partition("-")
    if dataset_name not in ("awkward", "empty"):
        return Dataset(get_data_dir() / request.param)
    folder = tmp_path_factory.mktemp(dataset_name)
    if dataset_name == "empty":
        awkward_tables.write(folder, {})
        return Dataset(folder)
    awkward_tables.write(folder, awkward_tables.generate_raw_tables(int(seed or 0)))
    return Dataset(
        folder, {**NO_BROADCAST_CONF, "spark.sql.session.timeZone": "America/Sao_Paulo"}
    )


@pytest.fixture(scope="session")
def realistic():
    return Dataset(get_data_dir() / "sf0.01")


@pytest.fixture(scope="session")
def small():
    return Dataset(get_data_dir() / "sf0.001")


@pytest.fixture
def folder(spark, tmp_path):
    return Location(spark, str(tmp_path))


@pytest.fixture
def at_scale(spark):
    with settings(spark, NO_BROADCAST_CONF):
        yield
