"""Shared fixtures: a single Spark session, and access to the sample tables from Spark and DuckDB."""

import os

import pytest

from hexastat.operators.tiles import Workload
from hexastat.session import create_session
from hexastat.sources.raw import open_raw_tables
from hexastat.storage.warehouse import WAREHOUSE_SETTING, Warehouse
from tests.support import make_duckdb_runner


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the subfolder of TEST_DATA_DIR to run the jobs on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Each test package that imports this fixture reconfigures the same session, so all must use the same directory.
    shared_dir = tmp_path_factory.getbasetemp() / "shared"
    shared_dir.mkdir(exist_ok=True)
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(shared_dir),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = create_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def unaided(spark):
    """Return a session with automatic broadcast joins and AQE disabled, so jobs must handle data skew themselves."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    return session


@pytest.fixture(scope="session")
def data_dir(request):
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--tables", "sf0.01")
    )


@pytest.fixture(scope="session")
def raw(spark, data_dir):
    return open_raw_tables(spark, data_dir)


@pytest.fixture(scope="session")
def duck(data_dir):
    return make_duckdb_runner(data_dir)


@pytest.fixture
def warehouse(spark, tmp_path):
    """Yield an empty warehouse that jobs publish to for the duration of the test."""
    spark.conf.set(WAREHOUSE_SETTING, str(tmp_path / "warehouse"))
    yield Warehouse.of_session(spark)
    spark.conf.unset(WAREHOUSE_SETTING)


@pytest.fixture
def small_searches(monkeypatch):
    """Fail any task that holds more than 550,000 neighbours in memory at once."""
    original_apply = Workload.apply

    def apply_with_limit(workload, rows, candidates, search, schema):
        def search_with_limit(points, candidate_batch):
            result = search(points, candidate_batch)
            if (
                neighbour_count := sum(
                    len(chunk.values) for chunk in result["nearest"].chunks
                )
            ) > 550_000:
                raise MemoryError(f"{neighbour_count} neighbours at once")
            return result

        return original_apply(workload, rows, candidates, search_with_limit, schema)

    monkeypatch.setattr(Workload, "apply", apply_with_limit)
