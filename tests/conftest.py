import os
import tempfile

import pytest

from examflow.session import build_session


@pytest.fixture(scope="session")
def spark():
    spark = build_session(master="local[8]", app_name="examflow-tests", shuffle_partitions=8,
                          extra={"spark.driver.memory": "8g"})
    if not spark.conf.get("spark.checkpoint.dir", None) and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="examflow-ckpt-"))
    spark.sparkContext.setLogLevel("ERROR")
    yield spark


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
