import os

import pytest

from tallymill.session import build_session
from tallymill.sources.store import Store
from tests.support import LARGE_DATA_CONF, get_data_dir, settings
from tests.variants import write_empty_copy, write_skewed_copy

# These settings don't affect results. They reduce the overhead of the thousands of small jobs the tests run.
FAST_JVM_OPTIONS = "-XX:+UseParallelGC -Xms3g -XX:MetaspaceSize=512m"
FAST_SPARK_CONF = {
    "spark.buffer.pageSize": "1m",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create the shared SparkSession, with DST session and JVM time zones to expose time-zone-dependent results."""
    os.environ.setdefault(
        "SPARK_SUBMIT_OPTS", f"{FAST_JVM_OPTIONS} -Duser.timezone=America/Chicago"
    )
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            **FAST_SPARK_CONF,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def small_data():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def data():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def lopsided_data(small_data, tmp_path_factory):
    return write_skewed_copy(small_data, tmp_path_factory.mktemp("lopsided"))


@pytest.fixture(scope="session")
def empty_data(small_data, tmp_path_factory):
    return write_empty_copy(small_data, tmp_path_factory.mktemp("empty"))
