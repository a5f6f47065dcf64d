"""Shared fixtures for the Spark session, test data directories and large-data code paths."""

import os
from pathlib import Path

import pytest
from hypothesis import settings

from tickertide.jobs.store import Store
from tickertide.session import BROADCAST_BYTES_KEY, build_session, configured

# Every Hypothesis example runs Spark jobs, so use a small, deterministic set of examples.
settings.register_profile(
    "spark", max_examples=4, deadline=None, derandomize=True, database=None
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # On tiny tables the JVM's optimising JIT compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # A UTC+05:45 offset exposes any result that depends on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(params=["broadcast", "shuffled"])
def any_join(spark, request):
    """Run a test once with broadcast joins and once with shuffle joins."""
    with configured(
        spark, {BROADCAST_BYTES_KEY: 0} if request.param == "shuffled" else {}
    ):
        yield
