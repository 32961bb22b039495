import os

import pytest

from holdings_engine.session import build_session, checkpoint_dir, work_dir


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        "holdings-engine-tests",
        **{"spark.sql.shuffle.partitions": "8", "spark.ui.enabled": "false"},
    )
    session.sparkContext.setLogLevel("ERROR")
    checkpoint_dir(session)
    yield session


@pytest.fixture()
def scratch(spark):
    """A new folder under the session's checkpoint folder."""
    return work_dir(spark, "test")


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]
