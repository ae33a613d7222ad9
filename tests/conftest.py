from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from pitchtrace.session import get_local_session
from tests.awkward import build_edge_case_tables
from tests.builders import write_tables

# These thresholds make small tables exercise the code paths for hot keys and large lookups.
LOW_THRESHOLDS = {
    "pitchtrace.tracking.positions.CROWD_ROWS": 13,
    "pitchtrace.tracking.positions.SERIES_ROWS": 35,
    "pitchtrace.operators.hot_keys.BUNDLE_COPIES": 4,
    "pitchtrace.operators.joins.BROADCAST_ROWS": 0,
    "pitchtrace.operators.joins.SALTS": 3,
    "pitchtrace.operators.pairs.TILE_POINTS": 5,
    "pitchtrace.plans.tactics.TILE_POINTS": 5,
    "pitchtrace.operators.hot_keys.LISTED_KEYS": 200,
    "pitchtrace.operators.timeline.MIN_BLOCK_LENGTH": 8,
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = get_local_session(cores=4)
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(sample_root: Path) -> str:
    """Return the path to sample tables large enough to evaluate estimates and models."""
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward(sample_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the smallest sample tables plus the edge-case rows from ``tests.awkward``."""
    folder = tmp_path_factory.mktemp("awkward")
    return write_tables(
        folder, on_top_of=sample_root / "sf0.001", **build_edge_case_tables()
    )


@pytest.fixture
def setting(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that sets Spark config values for the duration of one test."""
    overridden_keys = []

    def set_conf(key: str, value: str) -> None:
        overridden_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture(scope="module")
def tight_limits(spark: SparkSession) -> Iterator[None]:
    arrow_batch_size_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(arrow_batch_size_key, "700")
    with pytest.MonkeyPatch.context() as patch:
        for name, value in LOW_THRESHOLDS.items():
            patch.setattr(name, value)
        yield
    spark.conf.unset(arrow_batch_size_key)


@pytest.fixture(scope="module")
def results(
    request: pytest.FixtureRequest, spark: SparkSession, folder: str
) -> Iterator[dict[Callable, Future]]:
    """Run each ``job`` in the module's selected tests on ``folder``; yield Arrow result futures.

    Query planning dominates the runtime of small jobs, so several run concurrently.
    """
    tests = [item for item in request.session.items if item.module is request.module]
    jobs = dict.fromkeys(test.callspec.params["job"] for test in tests)
    pool = ThreadPoolExecutor(4)
    yield {
        job: pool.submit(lambda job: job(spark, folder).toArrow(), job) for job in jobs
    }
    pool.shutdown(cancel_futures=True)
