import os
from pathlib import Path

import pytest

from rollbook import settings
from rollbook.session import build_session
from tests.made_up import EdgeCaseData


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # An unusual UTC offset exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large_spark(spark):
    """Return a session whose low thresholds make small inputs exercise the code paths for large, skewed data."""
    session = spark.newSession()
    session.conf.set(settings.SKEW_MIN_ROWS.name, 0)
    session.conf.set(settings.BROADCAST_MAX_KEYS.name, 3)
    session.conf.set(settings.DIRECT_JOIN_MAX_VERSIONS.name, 12)
    session.conf.set(settings.DIRECT_JOIN_MAX_PAIRS.name, 0)
    session.conf.set(settings.VIEW_PRUNING_RATIO.name, 0)
    session.conf.set(settings.MERGE_FAN_IN.name, 2)
    session.conf.set(settings.BUCKET_ROWS.name, 60)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture(params=["spark", "large_spark"])
def either_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def supplied_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return EdgeCaseData().write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["supplied", "awkward"])
def inputs(request):
    """Return a session and data folder: `spark` with the supplied tables, or `large_spark` with edge-case data."""
    session_fixture = "spark" if request.param == "supplied" else "large_spark"
    return request.getfixturevalue(session_fixture), request.getfixturevalue(
        f"{request.param}_dir"
    )
