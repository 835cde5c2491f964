import os
import tempfile

import pytest

from msgstream.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_folder(scale: str) -> str:
    return os.path.join(DATA_ROOT, scale)


@pytest.fixture(scope="session")
def spark():
    s = build_session(master="local[4]", app="msgstream-tests", shuffle_partitions=8)
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="msgstream-tests-"))
    yield s


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="msgstream-test-")
