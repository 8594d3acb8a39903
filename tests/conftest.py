import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from curata.session import build_session

    ckpt = str(tmp_path_factory.mktemp("checkpoints"))
    session = build_session("local[4]", app_name="curata-tests", shuffle_partitions=8,
                            extra={"spark.ui.showConsoleProgress": "false", "spark.checkpoint.dir": ckpt})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dirs():
    root = data_root()
    return {name: os.path.join(root, name) for name in ("sf0.001", "sf0.01", "odd") if
            os.path.isdir(os.path.join(root, name))}
