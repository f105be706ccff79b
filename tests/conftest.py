import os
from pathlib import Path

import pytest

from tests import odd_data
from tests.builders import write_data_folder
from trailmart import start_session
from trailmart.operators.joins import BROADCAST_BYTES_SETTING
from trailmart.operators.skew import HOT_KEY_ROWS_SETTING


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "8",
        # Use a non-UTC zone with daylight saving time; results must not depend on the time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "4g",
        # Tests run many tiny jobs, for which the optimizing JIT compiler costs more than it saves.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
        "spark.buffer.pageSize": "2m",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    # Retry a failed task once, to mimic task retries on a cluster.
    session = start_session("local[*,2]", conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir(samples) -> str:
    return str(samples / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("odd"), **odd_data.generate_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def split_hot_keys(spark):
    """Treat any key with more rows than an average partition as hot, regardless of table size."""
    spark.conf.set(HOT_KEY_ROWS_SETTING, "1")
    yield
    spark.conf.unset(HOT_KEY_ROWS_SETTING)


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcast joins, as if both sides exceeded the broadcast threshold."""
    conf_keys = BROADCAST_BYTES_SETTING, "spark.sql.autoBroadcastJoinThreshold"
    for key in conf_keys:
        spark.conf.set(key, "-1")
    yield
    for key in conf_keys:
        spark.conf.unset(key)
