import os
import sys
import time

os.environ["TZ"] = "UTC"
time.tzset()

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def spark():
    from kestrel.session import get_session

    conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"}
    s = get_session(master="local[*]", app_name="kestrel-tests", conf=conf)
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root():
    root = os.environ["TEST_DATA_DIR"]
    return root


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")
