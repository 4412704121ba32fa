import os
from pathlib import Path

import pytest

from queuetally.session import build_session
from tests.odd_data import write_edge_case_dataset

# Tests run many tiny jobs, where the overhead of the optimizing JIT compiler outweighs its benefit.
JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -XX:TieredStopAtLevel=1"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone with DST, to expose any dependence on the session time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "2g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.ui.retainedExecutions": "10",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def dirty_sample_dir(sample_dir):
    """Return the directory of sample tables with injected nulls, duplicate rows and duplicate keys."""
    data_dir = Path(sample_dir).with_name("odd")
    if not data_dir.is_dir():
        pytest.skip("TEST_DATA_DIR has no folder named odd")
    return str(data_dir)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_dataset(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def conf(spark):
    """Yield a setter for Spark config options and restore the original values after the test."""
    original_values = {}

    def set_option(key, value):
        original_values.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_option
    for key, value in original_values.items():
        spark.conf.set(key, value)
