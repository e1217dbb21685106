import os
from pathlib import Path

import pytest

from cowatch.plans.broadcast import LIMIT_SETTING
from cowatch.session import get_session
from tests.datasets import EDGE_CASE_ROWS, write_dataset
from tests.support import settings

# On small datasets the optimising JIT compiler costs more time than it saves.
FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": FAST_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.local.dir": str(tmp_path_factory.mktemp("local")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a time zone with daylight saving time to expose time-zone-dependent results.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_data(data_root, tmp_path_factory):
    """The smallest dataset, extended with all edge-case rows."""
    return write_dataset(
        tmp_path_factory.mktemp("odd"), base=data_root / "sf0.001", **EDGE_CASE_ROWS
    )


@pytest.fixture(scope="session")
def medium_data(data_root):
    """A dataset that is large enough to measure the quality of estimates and models."""
    return str(data_root / "sf0.01")


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcast joins to simulate tables that are too large to broadcast."""
    overrides = {LIMIT_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    with settings(spark, overrides):
        yield
