import os

import pytest

from footfall.session import build_session
from tests import odd_feeds
from tests.helpers import write_feeds


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the time zone, so use one with a half-hour UTC offset and DST.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("footfall-tests", "local[4]", options)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples():
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_rows():
    return odd_feeds.build(seed=7)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, odd_rows):
    return write_feeds(tmp_path_factory.mktemp("odd"), **odd_rows)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_feeds(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["odd", "sample"])
def data_dir(request, odd_dir, samples):
    """Parametrize a test over the generated edge-case dataset and the smallest sample dataset."""
    return odd_dir if request.param == "odd" else f"{samples}/sf0.001"
