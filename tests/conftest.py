import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, ROOT)
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, *filter(None, [os.environ.get("PYTHONPATH")])])  # for Spark's Python workers


@pytest.fixture(scope="session")
def spark():
    from fincairn.session import local_session

    session = local_session(cores="*", shuffle_partitions=8, app="fincairn-tests")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """The folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]
