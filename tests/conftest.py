"""Shared fixtures for the Spark session and test extracts."""

import os
import shutil

import pytest

from starwright.session import build_session
from tests.extracts import write_empty_extract, write_edge_case_extract
from tests.support import LARGE_DATA_SETTINGS, EXTRACT_SETTINGS, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Test queries are too short to benefit from the optimizing (C2) JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def shop(data_dir):
    """Return the path to a realistic extract with 30,000 order lines."""
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def extracts(shop, tmp_path_factory):
    paths = {
        name: str(tmp_path_factory.mktemp(name))
        for name in ("odd", "odd_as_if_large", "empty")
    }
    write_edge_case_extract(paths["odd"], seed=1)
    write_edge_case_extract(paths["odd_as_if_large"], seed=2)
    write_empty_extract(paths["empty"])
    return {"shop": shop, **paths}


@pytest.fixture(params=EXTRACT_SETTINGS)
def extract(request, spark, extracts):
    """Yield each extract's path with its Spark settings applied."""
    with settings(spark, EXTRACT_SETTINGS[request.param]):
        yield extracts[request.param]


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture
def location(tmp_path):
    """Return a temporary output path for published tables."""
    return str(tmp_path / "published")
