import os
from pathlib import Path

import pytest

from clickweave.session import build_session
from tests.marketplace import write_marketplace
from tests.support import ReferenceDataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def market(tmp_path_factory) -> ReferenceDataset:
    """A small synthetic marketplace dataset with known user preferences, hot keys and edge-case rows."""
    return ReferenceDataset(write_marketplace(tmp_path_factory.mktemp("market")))


@pytest.fixture(scope="session")
def empty_market(tmp_path_factory) -> ReferenceDataset:
    """The marketplace tables with no rows."""
    return ReferenceDataset(
        write_marketplace(tmp_path_factory.mktemp("empty"), empty=True)
    )


@pytest.fixture(scope="session")
def sample() -> ReferenceDataset:
    """The sample tables, at a scale large enough to compare model quality."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables")
    return ReferenceDataset(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test, and restore them afterwards."""
    original_settings = {}

    def override_settings(settings: dict) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)
