"""Shared Spark session and data directory fixtures.

On tables this small, query planning dominates test time. Spark tests that use only the fixtures in
`SAFE_FIXTURES` patch nothing, so they are scheduled first and run concurrently, each in its own session.
"""

import inspect
import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

import tests
from crawlframe.operators.skew import CHUNK_ROWS_SETTING
from crawlframe.session import build_session
from crawlframe.sources import scratch
from crawlframe.sources.keyed import MIN_SHARDS_SETTING

cloudpickle.register_pickle_by_value(tests)
pytest.register_assert_rewrite("tests.helpers", "tests.brute_force.laws")

# The suite runs thousands of tiny jobs, none long enough to benefit from the optimizing JIT compiler.
FAST_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -XX:+UseTransparentHugePages"

SAFE_FIXTURES = {"spark", "tmp_path", "sample_dir"}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.master": "local[*, 2]",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"-XX:+IgnoreUnrecognizedVMOptions {FAST_JVM_OPTIONS}",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        MIN_SHARDS_SETTING: "4",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("crawlframe-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def tiny_chunks(spark: SparkSession) -> Iterator[None]:
    """Treat any key with more than three rows as a hot key."""
    spark.conf.set(CHUNK_ROWS_SETTING, "3")
    yield
    spark.conf.unset(CHUNK_ROWS_SETTING)


@pytest.fixture
def steps(monkeypatch) -> list[DataFrame]:
    """Record DataFrames written to scratch tables so tests can inspect a job's intermediate query plans."""
    written_dfs, write_table = [], scratch.write_table

    def record_write(df: DataFrame, *args, **kwargs) -> DataFrame:
        written_dfs.append(df)
        return write_table(df, *args, **kwargs)

    monkeypatch.setattr(scratch, "write_table", record_write)
    return written_dfs


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    """Return the path to a dataset small enough for the brute-force reference implementations."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def side_by_side(
    spark, tmp_path_factory, request
) -> Iterator[dict[pytest.Item, Future]]:
    """Run all selected tests that use this fixture in a thread pool and yield their futures by test item."""

    def build_test_kwargs(item: pytest.Function) -> dict:
        overrides = {
            "spark": spark.newSession(),
            "tmp_path": tmp_path_factory.mktemp("test"),
            **parameters(item),
        }
        names = inspect.signature(item.function).parameters
        return {
            name: (
                overrides[name] if name in overrides else request.getfixturevalue(name)
            )
            for name in names
        }

    concurrent_items = [
        item for item in request.session.items if "side_by_side" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            item: pool.submit(item.function, **build_test_kwargs(item))
            for item in concurrent_items
        }
        pool.shutdown(cancel_futures=True)


def parameters(item: pytest.Function) -> dict:
    return item.callspec.params if hasattr(item, "callspec") else {}


def pytest_collection_modifyitems(items: list[pytest.Function]) -> None:
    for item in items:
        fixtures = set(inspect.signature(item.function).parameters) - set(
            parameters(item)
        )
        if (
            "spark" in fixtures
            and fixtures <= SAFE_FIXTURES
            and Path(__file__).parent in item.path.parents
        ):
            item.fixturenames.append("side_by_side")
    items.sort(key=lambda item: "side_by_side" not in item.fixturenames)


def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    if "side_by_side" not in pyfuncitem.fixturenames:
        return None
    pyfuncitem.funcargs["side_by_side"][pyfuncitem].result()
    return True
