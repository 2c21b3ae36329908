import os
import tempfile

import pytest

from tillstream.session import build_session


def data_dir(name: str) -> str:
    """A folder of test tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1, odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    extra = {"spark.ui.enabled": "false"}
    session = build_session("local[*]", app_name="tillstream-tests", shuffle_partitions=8,
                            extra=extra)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="tillstream-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
