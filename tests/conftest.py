"""Shared fixtures: a small local Spark session and the test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import faults
from tests.awkward import generate_edge_case_inputs
from tests.rows import write_inputs
from tillbook.operators import skew
from tillbook.session import get_session
from tillbook.sources.files import Folder
from tillbook.sources.warehouse import Warehouse

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = get_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "4g",
            "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
            "spark.log.level": "OFF",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # Results must not depend on the session time zone, so test with one that has DST.
            "spark.sql.session.timeZone": "Europe/Bucharest",
            # Queries this small finish before the optimizing JIT compiler would pay off.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def outages() -> Iterator[None]:
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "add_json", faults.add_json_unless_unreachable)
        yield


@pytest.fixture(scope="module")
def start_cases(
    spark: SparkSession, request: pytest.FixtureRequest
) -> Iterator[Callable]:
    """Run a parametrized test's selected cases concurrently, as futures keyed by test ID.

    Query planning dominates at this data size, so running serially would leave the cores idle.
    """
    pool = ThreadPoolExecutor(6)

    def submit_cases(test: Callable, check: Callable[..., None]) -> dict[str, Future]:
        cases = [item for item in request.session.items if item.function is test]
        return {case.name: pool.submit(check, **case.callspec.params) for case in cases}

    yield submit_cases
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory with six months of sample inputs for a shop."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory with a few hundred rows full of nulls, ties, duplicates and malformed values."""
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_inputs()
    )


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory in which every input table is empty."""
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_huge(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Force the large-data code paths: disable broadcast joins and treat every key as skewed."""
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(skew, "hot_row_count", lambda *_: 1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
