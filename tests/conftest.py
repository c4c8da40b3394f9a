"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from gridlake.catalog import Query
from gridlake.session import build_session
from gridlake.sources.lake import Lake
from tests.comparison import recording_writes
from tests.odd_tables import generate_edge_case_rows
from tests.rows import tuples, write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Start a local session in a time zone far from UTC, to catch results that depend on it."""
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.ui.showConsoleProgress": "false",
        # Test jobs are too short to benefit from the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m",
        "spark.driver.memory": "2g",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    """Return an empty lake in a temporary directory."""
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def answer(spark: SparkSession, tmp_path: Path) -> Callable[..., list[tuple]]:
    """Return a function that runs a query on given table rows, rounding floats to nine decimals."""

    def run_query(query: Query, **tables: list[dict]) -> list[tuple]:
        rows = tuples(query(spark, write_inputs(tmp_path, **tables)))
        return [
            tuple(round(v, 9) if isinstance(v, float) else v for v in row)
            for row in rows
        ]

    return run_query


@pytest.fixture
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame the test writes."""
    with recording_writes() as plans:
        yield plans


@pytest.fixture
def small_tasks(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the target task size so that 2 KB uses all cores and small files count as large."""
    task_bytes = 2_000 / spark.sparkContext.defaultParallelism
    monkeypatch.setattr("gridlake.operators.sizing.TASK_BYTES", task_bytes)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of sample input tables, covering three weeks and two dozen zones."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small edge-case input tables full of nulls, ties, duplicates and invalid values."""
    return write_inputs(tmp_path_factory.mktemp("odd"), **generate_edge_case_rows())


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the edge-case and sample input tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write empty input tables."""
    return write_inputs(tmp_path_factory.mktemp("empty"))
