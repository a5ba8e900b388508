import os

import pytest

from retail_star.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="retail-star-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
