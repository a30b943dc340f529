import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="tastelake-ckpt-")
    builder = (SparkSession.builder.master("local[*]")
               .appName("tastelake-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(ckpt)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def sf01():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
