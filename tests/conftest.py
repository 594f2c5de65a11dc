"""Fixtures for the Spark session and the three shop datasets."""

import os
from pathlib import Path

import pytest

from aislewise.session import build_session
from tests.shops import generate_edge_case_tables, write_shop

pytest.register_assert_rewrite("tests.compare", "tests.brute_force")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a daylight saving time zone. Results must not depend on the zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override session config for one test."""
    original_conf = {}

    def set_conf(key: str, value) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def no_broadcast(configure):
    """Disable automatic broadcast joins to exercise the large-table join path."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture(scope="session")
def sample_shop() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory) -> str:
    return write_shop(tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    return write_shop(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def any_shop(request) -> str:
    """Parametrize over all shop datasets, disabling broadcast joins for the edge-case dataset."""
    if request.param == "awkward":
        request.getfixturevalue("no_broadcast")
    return request.getfixturevalue(f"{request.param}_shop")


@pytest.fixture(params=["sample", "awkward"])
def filled_shop(request) -> str:
    """Parametrize over the non-empty shop datasets."""
    return request.getfixturevalue(f"{request.param}_shop")
