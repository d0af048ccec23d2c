import os
import sys
import tempfile

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if REPO not in sys.path:
    sys.path.insert(0, REPO)
# Python workers started by Spark import the package from here.
os.environ["PYTHONPATH"] = os.pathsep.join(p for p in (REPO, os.environ.get("PYTHONPATH")) if p)


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    from callcorpus.session import build_session
    existing = SparkSession.getActiveSession()
    session = existing or build_session("local[4]", shuffle_partitions=8)
    if not session.sparkContext.getCheckpointDir() and not session.sparkContext.getConf().get(
            "spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    yield session


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-")

