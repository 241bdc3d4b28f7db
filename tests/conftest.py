import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from postlake.session import build_session


@pytest.fixture(scope="session")
def spark():
    # Some tests look for table names in plans, which would cut long paths short.
    session = build_session(master="local[4]", shuffle_partitions=8, extra={"spark.sql.maxMetadataStringLength": "1000"})
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="postlake-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_root(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd_root(data_dir):
    path = os.path.join(data_dir, "odd")
    return path if os.path.isdir(path) else os.path.join(data_dir, "sf0.001")


@pytest.fixture()
def out_dir():
    return tempfile.mkdtemp(prefix="postlake-test-out-")
