import os

import pytest

from apronlog.operators.skew import HOT_ROWS_SETTING
from apronlog.session import build_session, session_settings
from tests.support import awkward

# Lower the skew threshold so that small datasets exercise the hot-key code paths.
LOW_SKEW_THRESHOLD_SETTINGS = {HOT_ROWS_SETTING: "2"}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.apronlog.statePartitions": "2",
        # Avoid recompiling generated code every time a service starts.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A zone with a half-hour offset and daylight saving exposes time-zone-dependent results.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("apronlog tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LOW_SKEW_THRESHOLD_SETTINGS):
        yield


@pytest.fixture
def as_if_huge(as_if_large, monkeypatch):
    """Set the size thresholds to zero so that no input is broadcast or converted to a filter."""
    monkeypatch.setattr("apronlog.operators.skew.MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr("apronlog.operators.effects.MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr("apronlog.plans.partitions.MAX_FILTERED_EXTENTS", 0)


@pytest.fixture(params=["as it is", "as if large"])
def at_any_size(request, spark):
    with session_settings(
        spark, LOW_SKEW_THRESHOLD_SETTINGS if request.param == "as if large" else {}
    ):
        yield


def _get_test_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_data():
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return awkward.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return awkward.write_tables(
        tmp_path_factory.mktemp("empty"),
        {name: [] for name in awkward.generate_tables(seed=1)},
    )


@pytest.fixture(params=["small_data", "awkward_data"])
def data_dir(request):
    """Parametrize over the standard dataset and the edge-case dataset, the latter with a low skew threshold."""
    if request.param == "awkward_data":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)
