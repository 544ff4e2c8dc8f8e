import os
from pathlib import Path

import pytest

from loadwatch.session import UNSLICED_ROWS_KEY, session_builder, session_settings
from loadwatch.sources.tables import Storage
from tests.awkward_tables import write_edge_case_tables

# On small inputs, JIT-optimising the generated code would take longer than running it.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("loadwatch tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.showConsoleProgress", "false")
        # A large, fractional UTC offset exposes any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.driver.memory", "3g")
        .config("spark.driver.extraJavaOptions", FAST_JIT_OPTIONS)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    """Return each input directory. For edge-case data, split skewed groups as at full scale."""
    if request.param == "awkward":
        request.getfixturevalue("slicing")
    return request.getfixturevalue(f"{request.param}_tables")


@pytest.fixture
def slicing(spark):
    """Lower the skew threshold so that even small groups are split across tasks."""
    with session_settings(spark, {UNSLICED_ROWS_KEY: "1"}):
        yield


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def storage(tmp_path):
    return Storage(str(tmp_path))
