"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from clickmart.plans.clickstream import Clickstream
from clickmart.sources.warehouse import Warehouse
from tests import shops
from tests.sessions import local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return local_session(tmp_path_factory.mktemp("session"))


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def golden_dir(tmp_path_factory) -> str:
    return shops.make_golden_shop().write(tmp_path_factory.mktemp("golden"))


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return shops.make_messy_shop(seed=1).write(tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return shops.Shop().write(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test, and restore them afterwards."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def opened(spark, tmp_path_factory):
    """Return a function that writes a `Shop` to a temporary directory and loads it as a `Clickstream`."""
    return lambda shop: Clickstream.from_folder(
        spark, shop.write(tmp_path_factory.mktemp("shop"))
    )
