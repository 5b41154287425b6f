import os

import pytest

from simledger.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", "simledger-tests", **{"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g",
                                                        "spark.default.parallelism": "8"})
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def sf0001(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="session")
def odd(data_dir):
    return f"{data_dir}/odd"
