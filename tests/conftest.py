import os

import pytest

from salesmart.session import build_session
from salesmart.sources.folder import SourceFolder
from salesmart.sources.warehouse import Warehouse
from tests.odd_tables import generate_edge_case_rows, write_tables
from tests.support import TABLE_SETS, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_rows(seed=1))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=TABLE_SETS)
def data_dir(request, spark):
    """Yield each test dataset's directory with its Spark session settings applied."""
    with settings(spark, TABLE_SETS[request.param]):
        yield request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def odd(spark, odd_dir) -> SourceFolder:
    return SourceFolder(spark, odd_dir)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")
