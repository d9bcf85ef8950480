import os
import tempfile

import pytest

from clicklens.session import build_session


def data_root(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="clicklens-test-")
    spark = build_session(
        master="local[4]", app_name="clicklens-tests", shuffle_partitions=8,
        extra={"spark.driver.memory": "4g",
               "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
               "clicklens.results.dir": os.path.join(scratch, "results")})
    spark.sparkContext.setLogLevel("ERROR")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield spark
    spark.stop()


@pytest.fixture(scope="session")
def root():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def odd_root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="clicklens-case-")
