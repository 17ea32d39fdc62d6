import os
import tempfile

import pytest

from emporia.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session(master="local[2]", shuffle_partitions=4,
                      extra={"spark.ui.showConsoleProgress": "false", "spark.driver.memory": "4g"})
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="emporia-test-"))
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]
