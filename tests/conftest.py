import os
import uuid
from pathlib import Path

import pytest

from churnlake.operators.joins import BROADCAST_CONFIG_KEY
from churnlake.session import build_session, changed_settings
from churnlake.sources.lake import Lake

# Tests run thousands of tiny jobs, too short to benefit from the JVM's optimising JIT compiler.
FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC -Xmn400m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": FAST_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the test data root, which has one subdirectory of tables per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"), f"test_{uuid.uuid4().hex[:12]}")


@pytest.fixture
def landing(tmp_path) -> str:
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    return str(landing_dir)


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcast joins, since most tables would be too large for them on a real cluster."""
    thresholds = {
        BROADCAST_CONFIG_KEY: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with changed_settings(spark, thresholds):
        yield


@pytest.fixture
def no_coalescing(spark):
    """Disable AQE coalescing so that small shuffles keep multiple partitions, as large ones do."""
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield
