from __future__ import annotations

import os
import time
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from channelmart.operators.skew import HOT_GROUP_ROWS
from channelmart.session import CHECKPOINT_DIR, build_session
from tests.helpers import settings

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    # collect() returns timestamps in the system time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = build_session(
        "local[*, 2]",  # Retry failed tasks once to mimic a cluster.
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_DIR, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 snapshots."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(params=["ordinary", "hot"])
def group_route(spark: SparkSession, request: pytest.FixtureRequest) -> Iterator[None]:
    """Run a test twice: with default settings, and with skew handling forced for small groups."""
    skew_conf = {
        HOT_GROUP_ROWS: "7",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, skew_conf if request.param == "hot" else {}):
        yield
