import os
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from barotick.session import build_session
from barotick.sources.lake import Lake
from tests.odd_tables import generate_edge_case_tables, write_tables

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so the tests use an unusual one.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("barotick-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def data_dirs(spark, data_root, tmp_path_factory) -> dict[str, str]:
    """Return landing directories for the smallest sample, synthetic edge cases, and empty tables."""
    return {
        "sample": str(data_root / "sf0.001"),
        "odd": write_tables(
            tmp_path_factory.mktemp("odd"), generate_edge_case_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="module")
def run_ahead(request):
    """Yield a function that runs the slow part of all selected cases of a parametrized test concurrently.

    It returns one future per case. Small Spark jobs spend most of their time waiting, so this makes the suite
    several times faster.
    """
    pool = ThreadPoolExecutor(6)

    def submit_cases(test_func: Callable, run_case: Callable) -> dict[tuple, Future]:
        cases = [
            item.callspec.params
            for item in request.session.items
            if getattr(item, "function", None) is test_func
        ]
        return {
            tuple(case[name] for name in sorted(case)): pool.submit(run_case, **case)
            for case in cases
        }

    yield submit_cases
    pool.shutdown(cancel_futures=True)
