import tempfile

import pytest

from martforge.session import build_session


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    session = build_session(
        "local[*]", app_name="martforge-tests", shuffle_partitions=8,
        extra_conf={"spark.sql.warehouse.dir": f"{scratch}/warehouse",
                    "spark.checkpoint.dir": f"{scratch}/checkpoints"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
