import os
from pathlib import Path

import pytest

from tests.support import FORCE_SHUFFLE_CONF, settings, write_extract
from tests.unruly_data import make_dirty_tables
from tillhouse.session import build_session
from tillhouse.storage.tables import TableStore


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Local Spark session that retries a failed task once, to mimic a cluster."""
    session = build_session(
        "tillhouse-tests",
        "local[*,2]",
        {
            "spark.driver.memory": "6g",
            # Most code paths run only once, so the JVM's optimising JIT isn't worth its overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Directory containing the sample extracts sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_extract(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def unruly_extract(spark, tmp_path_factory) -> str:
    return write_extract(tmp_path_factory.mktemp("unruly"), make_dirty_tables(seed=1))


@pytest.fixture(scope="session")
def empty_extract(spark, tmp_path_factory) -> str:
    return write_extract(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_extract", "unruly_extract", "empty_extract"])
def any_extract(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def spread_out(spark):
    """Spark session that avoids broadcast and single-task plans, even for tiny inputs."""
    with settings(spark, FORCE_SHUFFLE_CONF):
        yield spark


@pytest.fixture(params=["compact", "spread_out"])
def either_way(request, spark):
    """Run a test with both the small-table and the large-table query plans."""
    with settings(spark, FORCE_SHUFFLE_CONF if request.param == "spread_out" else {}):
        yield spark
