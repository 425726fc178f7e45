from __future__ import annotations

import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from starmart.session import build_session
from starmart.sources.raw import SCHEMAS
from starmart.storage.warehouse import Warehouse
from tests.awkward_tables import write_edge_case_tables
from tests.support import LARGE_SCALE_SETTINGS, session_settings, write_raw_table

CONCURRENT_TESTS = 5
OUTCOME_KEY = pytest.StashKey[Future]()


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    """Run a module's ``side_by_side`` tests concurrently, since one small job leaves cores idle.

    These tests may use parameters, session fixtures and ``warehouse``, but must not change any
    configuration.
    """
    if not pyfuncitem.get_closest_marker("side_by_side"):
        return None
    if OUTCOME_KEY not in pyfuncitem.stash:
        with ThreadPoolExecutor(CONCURRENT_TESTS) as pool:
            for item in pyfuncitem.session.items:
                if item.path == pyfuncitem.path and item.get_closest_marker(
                    "side_by_side"
                ):
                    arguments = _resolve_test_arguments(
                        item, pyfuncitem._request.getfixturevalue
                    )
                    item.stash[OUTCOME_KEY] = pool.submit(item.obj, **arguments)
    pyfuncitem.stash[OUTCOME_KEY].result()
    return True


def _resolve_test_arguments(item, get_fixture) -> dict:
    param_names = inspect.signature(item.obj).parameters
    per_test_args = dict(item.callspec.params) if hasattr(item, "callspec") else {}
    if "warehouse" in param_names:
        per_test_args["warehouse"] = Warehouse.sandbox(get_fixture("spark"))
    return {
        name: per_test_args[name] if name in per_test_args else get_fixture(name)
        for name in param_names
    }


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.log.level": "OFF",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def demanding_spark(spark):
    """Return a second session with large-scale query plans and an unusual non-UTC time zone."""
    session = spark.newSession()
    for name, value in {
        **LARGE_SCALE_SETTINGS,
        "spark.sql.session.timeZone": "America/St_Johns",
    }.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory containing the raw tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def folders(data_root, data_dir, awkward_dir, tmp_path_factory) -> dict[str, str]:
    """Map dataset names to raw table directories, for tests parametrized by dataset."""
    empty_dir = tmp_path_factory.mktemp("empty")
    for table in SCHEMAS:
        write_raw_table(table, [], empty_dir / f"{table}.parquet")
    large_dir = data_root / "sf0.1"
    return {
        "sample": data_dir,
        "large": str(large_dir),
        "awkward": awkward_dir,
        "empty": str(empty_dir),
    }


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.sandbox(spark)


@pytest.fixture
def large_plans(spark):
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        yield
