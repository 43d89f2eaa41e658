from __future__ import annotations

import os

import pytest

from tallyworks.operators.running import MIN_SLICE_ROWS_SETTING
from tallyworks.session import build_session
from tests import odd_rows
from tests.support import settings

TEST_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    # Match cluster behaviour: workers cannot import the package from the working directory.
    "spark.executorEnv.PYTHONSAFEPATH": "1",
    # Query planning dominates on tiny tables and warms up faster with the JVM's C1 compiler.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", TEST_SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(spark, tmp_path_factory) -> str:
    return odd_rows.write_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def split_everything(spark):
    """Lower the hot-key threshold and disable AQE partition coalescing to simulate a large cluster run."""
    with settings(
        spark,
        {
            MIN_SLICE_ROWS_SETTING: "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        yield


@pytest.fixture(params=["whole keys", "split keys"])
def either_layout(request):
    """Run a test twice: with default partitioning, and with keys and sort ranges split across partitions."""
    if request.param == "split keys":
        request.getfixturevalue("split_everything")
