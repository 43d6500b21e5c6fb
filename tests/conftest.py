import os
import tempfile

import pytest

from tickmart.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tickmart-test-")
    session = build_session(
        "local[4]",
        app_name="tickmart-tests",
        sql_shuffle_partitions="8",
        checkpoint_dir=os.path.join(scratch, "checkpoints"),
        sql_warehouse_dir=os.path.join(scratch, "warehouse"),
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
