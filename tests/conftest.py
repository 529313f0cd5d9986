import os
import tempfile

import pytest

from tezgah.session import build_session


def data_root() -> str:
    """The folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


def data_folder(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    # The checkpoint folder comes from the Spark configuration; build_session picks a
    # fresh local folder only when none is configured.
    session = build_session("local[4]", app_name="tezgah-tests", shuffle_partitions=4)
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tezgah-test-")
