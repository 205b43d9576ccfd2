import os

import pytest

from labelflow.cluster import joins, ordering, sizing
from labelflow.cluster.session import build_session

# Tests are too short to benefit from the JVM's optimising JIT compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "3",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
        # Mimic a cluster, where executors cannot import the library from the working directory.
        "spark.executorEnv.PYTHONSAFEPATH": "1",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_test_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def data_dir():
    """Return the path to a dataset with a few thousand labelled rows."""
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_data_dir():
    """Return the path to a dataset with a few hundred labelled rows."""
    return _get_test_data_dir("sf0.001")


@pytest.fixture(params=["small", "large"])
def any_size(request, monkeypatch):
    """Run a test with default thresholds, then with low ones that force large-table code paths."""
    if request.param == "large":
        monkeypatch.setattr(sizing, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(ordering, "ROWS_PER_RANGE", 5)
        monkeypatch.setattr(joins, "MIN_HOT_GROUP_ROWS", 5)
