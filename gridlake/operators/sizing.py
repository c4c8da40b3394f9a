"""Repartitioning helpers that scale the task count with the input size.

Spark sizes scans and coalesces shuffle partitions by compressed size. Readings compress to a few
bytes each, so a default-sized task sorts or hashes millions of them. Small inputs and inputs not
backed by files use the session's settings.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame

from gridlake.sources import files

# On-disk bytes per task: target a few hundred thousand readings, with a cap of a few million.
TASK_BYTES = 2 * 2**20
MAX_TASK_BYTES = 12 * 2**20

# By default, Spark streams shuffles of up to this many partitions to disk and buffers wider ones.
_STREAMED_PARTITIONS = 200
_FILE_SAMPLE_SIZE = 64


def estimate_task_count(df: DataFrame, fan_out: int = 1) -> int | None:
    """Estimate the task count from input file sizes. Return `None` if one task per core is enough.

    `fan_out` is the ratio of rows held by a task to its input rows. Does not trigger a Spark job.
    """
    spark = df.sparkSession
    paths = sorted(df.inputFiles())
    if not paths:
        return None
    sampled_paths = paths[:: ceil(len(paths) / _FILE_SAMPLE_SIZE)]
    estimated_bytes = (
        fan_out
        * files.total_bytes(spark, sampled_paths)
        * len(paths)
        / len(sampled_paths)
    )
    num_tasks = max(
        min(ceil(estimated_bytes / TASK_BYTES), _STREAMED_PARTITIONS),
        ceil(estimated_bytes / MAX_TASK_BYTES),
    )
    return num_tasks if num_tasks > spark.sparkContext.defaultParallelism else None


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], fan_out: int = 1
) -> DataFrame:
    """Hash-partition by `keys`, using `estimate_task_count` for the partition count."""
    num_tasks = estimate_task_count(df, fan_out)
    return df.repartition(num_tasks, *keys) if num_tasks else df.repartition(*keys)


def repartition_if_large(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition a large input before aggregating on high-cardinality `keys`.

    Otherwise Spark runs a partial aggregation in each scan task, which holds all of that task's
    keys while barely reducing the row count.
    """
    num_tasks = estimate_task_count(df)
    return df.repartition(num_tasks, *keys) if num_tasks else df


def repartition_by_range(
    df: DataFrame, order: Sequence[str], fan_out: int = 1
) -> DataFrame:
    """Range-partition by `order`, sized by `estimate_task_count`. Tied rows share a partition."""
    num_tasks = estimate_task_count(df, fan_out)
    return (
        df.repartitionByRange(num_tasks, *order)
        if num_tasks
        else df.repartitionByRange(*order)
    )
