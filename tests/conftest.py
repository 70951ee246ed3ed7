import os
import uuid
from functools import cache, partial

import pytest

from lendfeed.session import build_session, run_in_parallel
from lendfeed.sources.warehouse import Warehouse
from tests.support.datasets import write_edge_case_dataset, write_dataset
from tests.support.frames import TempDropFolder


def pytest_addoption(parser):
    parser.addoption(
        "--sample",
        default="sf0.01",
        help="the data set in TEST_DATA_DIR that every query is checked on",
    )
    parser.addoption(
        "--seed",
        type=int,
        default=1,
        help="chooses the made-up odd rows that every query is checked on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        # On data this small, full JIT optimization costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # The DST gap on 2025-03-09 exposes any step that converts timestamps through the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("lendfeed-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_sets(tmp_path_factory, pytestconfig, test_data_dir):
    """Return dataset paths by name: sample data, small synthetic edge-case tables, and empty tables."""
    return {
        "sample": os.path.join(test_data_dir, pytestconfig.getoption("sample")),
        "awkward": write_edge_case_dataset(
            tmp_path_factory.mktemp("awkward"), pytestconfig.getoption("seed")
        ),
        "empty": write_dataset(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(params=["sample", "awkward", "empty"])
def sf_dir(request, data_sets):
    return data_sets[request.param]


@pytest.fixture(scope="session")
def results(spark, data_sets):
    """Return a cached function that runs a query on every dataset and returns Arrow tables keyed by dataset path.

    The runs are concurrent because each spends most of its time waiting.
    """

    def run_query(query, dataset_dir):
        return dataset_dir, query(spark, dataset_dir).toArrow()

    return cache(
        lambda query: dict(
            run_in_parallel(
                spark, *[partial(run_query, query, path) for path in data_sets.values()]
            )
        )
    )


@pytest.fixture
def rows_from(results, sf_dir):
    """Return a function that gets a query's rows for the current dataset, optionally dropping columns."""
    return (
        lambda query, without=(): results(query)[sf_dir]
        .drop_columns(without)
        .to_pylist()
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def catalog_schema(spark, tmp_path):
    name = f"test_{uuid.uuid4().hex}"
    spark.sql(f"CREATE SCHEMA {name} LOCATION '{tmp_path}/catalog'")
    return name


@pytest.fixture
def named_warehouse(spark, tmp_path, catalog_schema):
    return Warehouse(spark, str(tmp_path / "warehouse"), catalog_schema)


@pytest.fixture(params=["warehouse", "named_warehouse"])
def any_warehouse(request):
    """Parametrize a test over warehouses with path-based and catalog-registered result tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def inbox(spark, tmp_path):
    return TempDropFolder(spark, tmp_path)
