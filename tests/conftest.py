import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))
sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from aerostat.session import build_session

    conf = {"spark.driver.memory": "8g"}
    session = build_session("aerostat-tests", master="local[*]", shuffle_partitions=8, conf=conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get(
        "spark.checkpoint.dir", None
    ):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="aerostat-ckpt-"))
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    """A fresh folder for one test's files."""
    return tempfile.mkdtemp(prefix="aerostat-test-")
