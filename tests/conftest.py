import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from citylake.session import build_session

    state = tempfile.mkdtemp(prefix="citylake-tests-")
    s = build_session("local[4]", shuffle_partitions=4, app="citylake-tests", checkpoint_dir=state)
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()
