import os
import tempfile

import pytest

from gridwind.session import build_session


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    # Tests get a work folder of their own, so streaming checkpoints and job
    # outputs of one run never leak into the next.
    work = tempfile.mkdtemp(prefix="gridwind-test-")
    s = build_session("local[*]", "gridwind-tests", shuffle_partitions=8,
                      extra={"spark.checkpoint.dir": work,
                             "spark.ui.showConsoleProgress": "false"})
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def sf_small():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    """Small copy of the tables with nulls, repeated rows and repeated keys."""
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows tables next to the scale folders")
    return path
