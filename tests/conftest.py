import os
import tempfile
import time

os.environ["TZ"] = "UTC"
time.tzset()

import pytest
from pyspark.sql import SparkSession


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("kgmill-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.ui.retainedExecutions", "50")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="kgmill-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def folder():
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def odd_folder():
    return os.path.join(os.path.dirname(data_dir().rstrip("/")), "odd") if not os.path.isdir(
        os.path.join(data_dir(), "odd")) else os.path.join(data_dir(), "odd")
