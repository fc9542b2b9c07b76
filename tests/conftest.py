import os
from pathlib import Path

import pytest

from tastemill.operators import joins
from tastemill.operators.user_blocks import UserBlocks
from tastemill.session import build_session
from tests import odd_tables, taste_tables
from tests.support import write_tables

SPARK_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    "spark.ui.showConsoleProgress": "false",
    # Results must not depend on the session time zone, so use one far from UTC.
    "spark.sql.session.timeZone": "Pacific/Auckland",
    # Use small Arrow batches so that even small tables cross batch boundaries.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "500",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    with pytest.MonkeyPatch.context() as patch:
        # Start outside the repo so that, as on a cluster, Python workers cannot import from it.
        patch.chdir(tmp_path_factory.mktemp("spark"))
        session = build_session("local[*]", SPARK_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.TABLES)


@pytest.fixture(scope="session")
def taste_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("taste"), **taste_tables.TABLES)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def session_setting(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, monkeypatch, session_setting):
    """Run a test twice: with the default settings and with broadcast joins disabled."""
    if request.param == "shuffle":
        monkeypatch.setattr(joins, "MAX_BROADCAST_VALUES", 0)
        session_setting("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def many_partitions(session_setting):
    """Disable AQE partition coalescing so that data spans multiple partitions and files."""
    session_setting("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def gathered(monkeypatch) -> list[str]:
    """Record the table name passed to each UserBlocks.gather call during the test."""
    table_names = []
    original_gather = UserBlocks.gather

    def gather_spy(blocks, df, name):
        table_names.append(name)
        return original_gather(blocks, df, name)

    monkeypatch.setattr(UserBlocks, "gather", gather_spy)
    return table_names
