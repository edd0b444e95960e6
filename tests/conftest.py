import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from driftscope.session import get_spark
    scratch = tempfile.mkdtemp(prefix="driftscope-tests-")
    s = get_spark("driftscope-tests", master="local[*]", shuffle_partitions=8,
                  **{"spark.driver.memory": "8g", "spark.checkpoint.dir": scratch + "/ckpt",
                     "spark.local.dir": scratch})
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]
