import os
import tempfile

import pytest

from shelfrank.session import build_session


def data_root(scale: str) -> str:
    """Folder of one scale of the test tables, under ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="shelfrank-tests-")
    session = build_session(
        "local[4]",
        shuffle_partitions=8,
        extra={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints")},
    )
    yield session
    session.stop()
