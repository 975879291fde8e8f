import os

import pytest

from barsmith.session import BROADCAST_BYTES_SETTING, build_session
from barsmith.workspace import release_scratch
from tests.awkward_market import generate_edge_case_market
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with daylight saving to catch unintended conversions of exchange-local timestamps.
        "spark.sql.session.timeZone": "America/New_York",
    }
    with build_session("local[*]", settings) as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session
        release_scratch(session)


def get_test_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_market():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def market():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_market():
    return get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_market(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_market())


@pytest.fixture(scope="session")
def empty_market(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def tables(tmp_path_factory):
    """Return a factory that writes rows as input tables in a new folder and returns its path."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), **rows_by_table
    )


@pytest.fixture(params=["large_market", "odd_market"])
def any_market(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def setting(spark):
    """Yield a function that overrides Spark settings, and restore them after the test."""
    original_values = {}

    def set_conf(name: str, value: str) -> None:
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_tasks(setting):
    """Disable partition coalescing and broadcast joins so that small inputs are planned like large ones."""
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting(BROADCAST_BYTES_SETTING, "0")
