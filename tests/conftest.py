import os
import time

import pytest

from dockwatch.session import build_session

# Collected timestamps are turned into local datetimes; pin the local zone to UTC.
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    ckpt = tmp_path_factory.mktemp("checkpoints")
    session = build_session(
        app_name="dockwatch-tests", master="local[4]", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": str(ckpt), "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def fresh_dir(tmp_path):
    """A new folder for one test's output."""
    return str(tmp_path)
