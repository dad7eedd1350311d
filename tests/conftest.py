"""Shared fixtures and concurrent test execution.

All tests share one Spark session, plus a second session that limits each task to a few dozen rows.

Jobs on tiny data leave most cores idle, so a module's tests run concurrently if they use only the fixtures in this
file and ``tmp_path``. pytest still reports results in the usual order, with each test's own duration. Set
``TEST_THREADS=1`` to run tests sequentially, which also keeps their output from interleaving.
"""

from __future__ import annotations

import inspect
import os
import time
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from hazardloom.plans import sizing
from hazardloom.session import get_session
from tests.odd_tables import write_edge_case_tables

SHARED_FIXTURES = {
    "spark",
    "sliced_spark",
    "small_dir",
    "medium_dir",
    "odd_dir",
    "tmp_path",
}
STARTED = pytest.StashKey[Future]()
SECONDS = pytest.StashKey[float]()
N_THREADS = int(os.environ.get("TEST_THREADS", "6"))


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Compilation dominates thousands of tiny jobs, so limit JIT compilation and enlarge the code caches.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.driver.memory": "6g",
    }
    session = get_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sliced_spark(spark: SparkSession) -> SparkSession:
    """Return a session that forces the large-data code paths: many slices and blocks, and tree aggregation."""
    session = spark.newSession()
    session.conf.set(sizing.MAX_SLICE_ROWS, "48")
    session.conf.set(sizing.MAX_MERGE_BYTES, "1000")
    return session


@pytest.fixture(params=["spark", "sliced_spark"])
def any_spark(request: pytest.FixtureRequest) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="module", autouse=True)
def side_by_side(
    request: pytest.FixtureRequest, tmp_path_factory: pytest.TempPathFactory
) -> Iterator[None]:
    def resolve_argument(name: str, parameters: dict) -> object:
        if name == "tmp_path":
            return tmp_path_factory.mktemp("test")
        if name == "any_spark":
            return request.getfixturevalue(parameters[name])
        return parameters[name] if name in parameters else request.getfixturevalue(name)

    def run_timed(item: pytest.Function, arguments: dict) -> None:
        start = time.perf_counter()
        item.function(**arguments)
        item.stash[SECONDS] = time.perf_counter() - start

    pool = ThreadPoolExecutor(N_THREADS)
    for item in request.session.items if N_THREADS > 1 else ():
        parameters = item.callspec.params if hasattr(item, "callspec") else {}
        names = set(inspect.signature(item.function).parameters)
        if (
            item.module is request.module
            and names
            and names <= SHARED_FIXTURES | set(parameters)
        ):
            item.stash[STARTED] = pool.submit(
                run_timed,
                item,
                {name: resolve_argument(name, parameters) for name in names},
            )
    yield
    pool.shutdown(cancel_futures=True)


def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Wait for a test already submitted to the thread pool and propagate any exception."""
    if STARTED not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[STARTED].result()
    return True


@pytest.hookimpl(wrapper=True)
def pytest_runtest_makereport(item: pytest.Item, call: pytest.CallInfo):
    report = yield
    if call.when == "call":
        report.duration = item.stash.get(SECONDS, report.duration)
    return report
