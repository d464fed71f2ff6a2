import os
import tempfile

import pytest

from gridlens.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    s = build_session(
        "local[4]",
        app_name="gridlens-tests",
        **{"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"},
    )
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None):
        path = os.path.join(scratch, "checkpoints")
        s.sparkContext.setCheckpointDir(path)
        s.conf.set("spark.checkpoint.dir", path)
    yield s
    s.stop()
