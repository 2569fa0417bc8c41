"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.odd_tables import generate_edge_case_tables
from tests.support import ALL_TABLES, DATA_KINDS, write_table
from wardlight.catalog import all_queries
from wardlight.operators.ordered import MIN_SLICE_ROWS_SETTING
from wardlight.session import CHECKPOINT_DIR_SETTING, build_session
from wardlight.sinks.tables import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a non-UTC session to verify that results do not depend on the session time zone."""
    session = build_session(
        "wardlight-tests",
        master="local[*]",
        settings={
            CHECKPOINT_DIR_SETTING: str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.showConsoleProgress": "false",
            "spark.buffer.pageSize": "1m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(sample_root) -> str:
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def untidy_dir(sample_root) -> str:
    """Return the sample directory with nulls and duplicates, or the smallest sample if absent."""
    return str(sample_root / ("odd" if (sample_root / "odd").is_dir() else "sf0.001"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("odd")
    for spec, rows in generate_edge_case_tables():
        write_table(output_dir, spec, rows)
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("empty")
    for spec in ALL_TABLES:
        write_table(output_dir, spec, [])
    return str(output_dir)


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_values = {}

    def override_settings(values: dict[str, str]) -> None:
        for key, value in values.items():
            original_values.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def tiny_slices(settings):
    """Lower the skew threshold so that any key with more than a few rows is a hot key."""
    settings({MIN_SLICE_ROWS_SETTING: "2"})


@pytest.fixture(params=DATA_KINDS)
def data_dir(request) -> str:
    """Parametrize over the data directories; the edge-case data also exercises hot-key handling."""
    if request.param == "odd":
        request.getfixturevalue("tiny_slices")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield Arrow result futures for a module's selected tests, keyed by ``(name, kind)``.

    Planning dominates query time on small tables, so queries run concurrently, each in its own
    session. Queries on the edge-case tables also exercise hot-key handling.
    """
    queries = all_queries()

    def run_query(name: str, kind: str, input_dir: str):
        session = spark.newSession()
        if kind == "odd":
            session.conf.set(MIN_SLICE_ROWS_SETTING, "2")
        return queries[name](session, input_dir).toArrow()

    cases = [
        (test.callspec.params["name"], test.callspec.params["kind"])
        for test in request.session.items
        if test.module is request.module and "kind" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (name, kind): pool.submit(
            run_query, name, kind, request.getfixturevalue(f"{kind}_dir")
        )
        for name, kind in cases
    }
    pool.shutdown(cancel_futures=True)
