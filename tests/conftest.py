import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest

from tests.awkward_market import write_edge_case_market_data
from tickerloom.cli import folder_queries
from tickerloom.session import build_session
from tickerloom.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a zone with daylight saving time to expose any time zone dependence.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tables_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def market_dir(tables_root) -> str:
    """Dataset of about 70 tickers over two years."""
    return str(tables_root / "sf0.01")


@pytest.fixture(scope="session")
def large_market_dir(tables_root) -> str:
    """Dataset of about 700 tickers, large enough to measure model accuracy."""
    return str(tables_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Dataset of a few handcrafted tickers covering every edge case."""
    return write_edge_case_market_data(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["awkward_dir", "market_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_edge_case_market_data(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture(scope="module")
def result_of(spark, request):
    """Yield a function that returns a query's result for an input directory.

    The module's tests must be parametrized by ``name``. No single query saturates the machine, so
    all queries under test in the module are submitted concurrently.
    """
    tests = [item for item in request.session.items if item.module is request.module]
    queries = folder_queries()

    def run_query(name: str, input_dir: str) -> pa.Table:
        return queries[name](spark, input_dir).toArrow()

    @cache
    def submit_queries(input_dir: str) -> dict:
        names = dict.fromkeys(test.callspec.params["name"] for test in tests)
        return {name: pool.submit(run_query, name, input_dir) for name in names}

    pool = ThreadPoolExecutor(max_workers=6)
    yield lambda name, input_dir: submit_queries(input_dir)[name].result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(
        spark, str(tmp_path / "the desk's warehouse"), f"test_{uuid.uuid4().hex}"
    )


@pytest.fixture
def configure(spark):
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
