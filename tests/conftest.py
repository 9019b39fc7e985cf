import os

import pytest

from sensorflow.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[*]", shuffle_partitions=8, app_name="sensorflow-tests")
    yield session


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture
def chunked(spark):
    """Force prefix scans to cut even tiny inputs into many chunks."""
    spark.conf.set("sensorflow.scan.minRowsPerChunk", "16")
    spark.conf.set("sensorflow.scan.maxChunks", "64")
    yield
    spark.conf.unset("sensorflow.scan.minRowsPerChunk")
    spark.conf.unset("sensorflow.scan.maxChunks")
