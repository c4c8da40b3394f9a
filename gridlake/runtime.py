"""Helpers for checkpointing and caching intermediate results and running steps concurrently."""

import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from gridlake.sources.files import OwnedFolder

Result = TypeVar("Result")

_scratch_folders: ContextVar[list[OwnedFolder]] = ContextVar("scratch_folders")


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach: `spark.checkpoint.dir`.

    Only a local session may do without the setting, and then gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="gridlake-"))
    return context.getCheckpointDir()


def work_folder(spark: SparkSession) -> str:
    """Return this application's shared subfolder, which can be deleted once the application ends."""
    return f"{shared_folder(spark)}/gridlake/{spark.sparkContext.applicationId}"


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Allocate a unique path in the shared folder."""
    return _allocate_folder(spark, purpose).path


def _allocate_folder(spark: SparkSession, purpose: str) -> OwnedFolder:
    folder = OwnedFolder(spark, work_folder(spark), purpose)
    _scratch_folders.get([]).append(folder)
    return folder


@contextmanager
def releasing_scratch() -> Iterator[None]:
    """Delete the work folders created inside the block on exit.

    DataFrames that read them become invalid, so write any durable output before the block ends.
    """
    folders = []
    token = _scratch_folders.set(folders)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing `rows` to the shared folder, where they survive executor loss."""
    return _write_and_reopen(rows, new_work_folder(rows.sparkSession, "step"))


class LoopState:
    """Checkpointed state of an iterative job. Only the latest iteration is retained."""

    def __init__(self) -> None:
        self._current: OwnedFolder | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Checkpoint the next state, invalidating the DataFrame returned by the previous call."""
        folder = _allocate_folder(rows.sparkSession, "pass")
        checkpointed = _write_and_reopen(rows, folder.path)
        if self._current:
            self._current.remove()
        self._current = folder
        return checkpointed


class IterationLog:
    """Append-only log of an iterative job's results. Each iteration writes only its new rows."""

    def __init__(self) -> None:
        self._folder, self._entries = "", []

    def add(self, rows: DataFrame) -> DataFrame:
        """Append `rows` and return the stored copy. Columns must match all earlier entries."""
        self._folder = self._folder or new_work_folder(rows.sparkSession, "journal")
        self._entries.append(
            _write_and_reopen(rows, f"{self._folder}/{len(self._entries)}")
        )
        return self._entries[-1]

    def read(self) -> DataFrame:
        """Read all rows appended so far. Requires at least one entry."""
        reader = self._entries[0].sparkSession.read.schema(self._entries[0].schema)
        return reader.parquet(self._folder, recursiveFileLookup=True)


def _write_and_reopen(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _set_active_session(spark: SparkSession) -> None:
    """Set the thread's active session. Spark reads some settings from it; new threads have none."""
    spark._jsparkSession.setActiveSession(spark._jsparkSession)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse across actions. Cached blocks are recomputed on executor loss."""
    _set_active_session(rows.sparkSession)
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently so that straggler tasks do not leave the cluster idle.

    Results are returned in the order of `steps`. A failure is raised only after all steps finish.
    """

    def run_in_session(step: Callable[[], Result]) -> Result:
        _set_active_session(spark)
        return step()

    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [
            pool.submit(
                copy_context().run,
                inheritable_thread_target(spark)(run_in_session),
                step,
            )
            for step in steps
        ]
    return [future.result() for future in futures]
