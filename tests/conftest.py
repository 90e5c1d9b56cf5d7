import os
from functools import partial
from pathlib import Path

import pytest

from editpulse.session import build_session, run_concurrently
from tests.captures import write_edge_case_capture, write_capture

# The suite runs thousands of tiny jobs, dominated by code compilation and memory page allocation.
TEST_SESSION_SETTINGS = {
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.buffer.pageSize": "1m",
}


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        **TEST_SESSION_SETTINGS,
    }
    session = build_session("editpulse-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def side_by_side(spark):
    """Run `check(session, path)` concurrently on several captures, each in its own session."""

    def run(check, data_dirs):
        return run_concurrently(
            spark, *(partial(check, spark.newSession(), path) for path in data_dirs)
        )

    return run


@pytest.fixture(scope="session")
def sized_dirs():
    """Return the sample capture directory for each scale factor."""
    scale_factors = ("sf0.001", "sf0.01", "sf0.1")
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {', '.join(scale_factors)}",
            pytrace=False,
        )
    return [
        str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)
        for scale_factor in scale_factors
    ]


@pytest.fixture(scope="session")
def sample_dir(sized_dirs):
    return sized_dirs[1]


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_capture(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_capture(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    """Parametrize a test over the sample, edge-case and empty captures."""
    return request.getfixturevalue(f"{request.param}_dir")
