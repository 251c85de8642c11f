import os
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    from tidewater.session import build_session

    s = build_session("local[4]", app_name="tidewater-tests", shuffle_partitions=4)
    s.sparkContext.setLogLevel("ERROR")
    yield s
