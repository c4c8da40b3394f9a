"""Idempotent writes that let a long-running job resume without repeating completed steps."""

from collections.abc import Callable

from pyspark.sql import SparkSession

from gridlake.sources import files

_FINISHED = "_FINISHED"


def write_once(
    spark: SparkSession, folder: str, write_fn: Callable[[str], object]
) -> str:
    """Return the path of a completed output in `folder`, calling `write_fn` only if none exists.

    Each attempt writes to a new path, and a completion marker is added when `write_fn` returns.
    Failed attempts are deleted. Partial output from a killed run is left in place but never used.
    """
    for existing_path in files.list_children(spark, folder):
        if files.exists(spark, f"{existing_path}/{_FINISHED}"):
            return f"{folder}/{existing_path.rpartition('/')[2]}"
    attempt = files.OwnedFolder(spark, folder, "attempt")
    try:
        write_fn(attempt.path)
    except Exception:
        attempt.remove()
        raise
    files.touch(spark, f"{attempt.path}/{_FINISHED}")
    return attempt.path
