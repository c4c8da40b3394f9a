"""Default Spark configuration. These settings affect performance and file layout, never results."""

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULTS = {
    # Unlike INT96, this encoding has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

SINGLE_MACHINE_DEFAULTS = {
    "spark.sql.shuffle.partitions": str(os.cpu_count() or 8),
    # Readings compress to a few bytes each, so even a megabyte is worth splitting across cores.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
    # Listing a few years of date partitions on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    # On local disk, the default manager spawns several processes per streaming state file.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}

# These only take effect when a session starts.
_STARTUP_CONFIG = {
    # Recording a call site for every Column dominates the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One ETL batch generates more classes than the default codegen cache can keep for the next.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the default settings without overriding values already set on the session."""
    is_local = spark.sparkContext.master.startswith("local")
    defaults = DEFAULTS | SINGLE_MACHINE_DEFAULTS if is_local else DEFAULTS
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `settings` override the library defaults."""
    builder = SparkSession.builder.appName("gridlake").config(
        map={**_STARTUP_CONFIG, **(settings or {})}
    )
    return apply_defaults((builder.master(master) if master else builder).getOrCreate())
