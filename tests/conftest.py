"""Shared fixtures for the Spark session, test datasets and result assertions."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from cartwheel.session import build_session
from cartwheel.sources.warehouse import Warehouse
from cartwheel.workspace import run_concurrently
from tests.odd_data import generate_edge_case_tables, write_tables
from tests.support import assert_matches_sql, get_sample_dir


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Tests are too short to benefit from the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        # A time zone with DST exposes accidental time zone conversions of naive timestamps.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("cartwheel-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so small inputs are partitioned like large ones."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def sample_dir():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def on_all_data(spark, sample_dir, odd_dir, empty_dir):
    """Run a check against the sample, edge-case and empty data directories."""
    return lambda check: run_concurrently(
        spark, check, [sample_dir, odd_dir, empty_dir]
    )


@pytest.fixture
def assert_query_matches(spark, on_all_data):
    """Assert that a query matches its reference SQL on all three datasets."""

    def compare(query, sql: str) -> None:
        on_all_data(
            lambda data_dir: assert_matches_sql(query(spark, data_dir), sql, data_dir)
        )

    return compare


_OUTCOME = pytest.StashKey()


@pytest.fixture
def side_by_side(request):
    """Run a check concurrently for all selected cases of a parametrized test.

    Jobs on small data spend most of their time waiting, so the first case runs them all in a thread
    pool. Each case still reports its own result.
    """

    def run_cases(check) -> None:
        if _OUTCOME not in request.node.stash:
            with ThreadPoolExecutor(max_workers=4) as pool:
                for case in request.session.items:
                    if case.function is request.function:
                        case.stash[_OUTCOME] = pool.submit(
                            check, **case.callspec.params
                        )
        request.node.stash[_OUTCOME].result()

    return run_cases
