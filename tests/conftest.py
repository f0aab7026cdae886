"""Shared fixtures: a local SparkSession and the sample data directories."""

import os
from contextlib import chdir
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from tests.odd_tables import write_edge_case_tables
from troycast.session import get_or_create_session

# Every Hypothesis example runs Spark jobs, so use a few examples that each cover many series.
settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "2g",
        # On tables this small, the optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": (
            "-XX:+UseSerialGC -Xmn300m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m"
        ),
        "spark.buffer.pageSize": "1m",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    # Start outside the repository so Python workers cannot import the package, as on a cluster.
    with chdir(tmp_path_factory.mktemp("workers")):
        session = get_or_create_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=2,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tiny_dir, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), tiny_dir)


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")
