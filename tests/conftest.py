import os
from pathlib import Path

import pytest

from pulsemill.session import SMALL_DATA_CONF, build_session
from tests import awkward
from tests.support import WarehouseBuilder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        **SMALL_DATA_CONF,
        "spark.master": "local[*]",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use an unusual UTC offset with DST: results must not depend on the session time zone.
        "spark.sql.session.timeZone": "Australia/Lord_Howe",
    }
    session = build_session("pulsemill-tests", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Directory containing the sample warehouses."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory) -> WarehouseBuilder:
    """A small, shared warehouse of edge cases. Tests must not write to it."""
    return awkward.build(WarehouseBuilder(spark, tmp_path_factory.mktemp("awkward")))


@pytest.fixture
def tables(spark, tmp_path) -> WarehouseBuilder:
    """A warehouse of empty tables for a test to populate."""
    return WarehouseBuilder(spark, tmp_path / "warehouse")


@pytest.fixture
def out(tmp_path) -> str:
    """Path to a job output directory that does not exist yet."""
    return str(tmp_path / "out")
