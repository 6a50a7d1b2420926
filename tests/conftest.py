import os
from contextlib import ExitStack

import pytest

from quotegauge.session import (
    MAX_BROADCAST_BYTES,
    CHECKPOINT_DIR_KEY,
    MIN_SLICE_ROWS,
    build_session,
    overridden_settings,
)
from tests.awkward import write_edge_case_recording


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession far from UTC, since results must not depend on the time zone."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.showConsoleProgress": "false",
            CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("shared")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override session settings for one test."""
    with ExitStack() as stack:

        def override_setting(key: str, value: object) -> None:
            stack.enter_context(overridden_settings(spark, {key: str(value)}))

        yield override_setting


@pytest.fixture
def as_if_large(configure):
    """Force the large-input code paths on small inputs: many slices and no broadcast joins."""
    configure(MIN_SLICE_ROWS.key, 3)
    configure(MAX_BROADCAST_BYTES.key, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture(scope="session")
def recording() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_edge_case_recording(tmp_path_factory.mktemp("awkward"))
