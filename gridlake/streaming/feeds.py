"""Helpers for creating file streams and starting streaming queries."""

from collections.abc import Callable
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gridlake.runtime import new_work_folder, releasing_scratch
from gridlake.sources.files import file_stream, total_bytes
from gridlake.sources.inputs import read_input

_MIN_FILES_PER_BATCH = 4


def read_feed(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from `source_dir`."""
    return file_stream(spark, bytes_per_batch).schema(schema).parquet(source_dir)


def stream_input(
    spark: SparkSession,
    data_dir: str,
    table: str,
    *columns: Column | str,
    num_batches: int = 3,
    max_batch_bytes: int = 64 * 2**30,
) -> DataFrame:
    """Stream an entire input table in multiple micro-batches, e.g. for a backfill.

    Produces about `num_batches` batches, or more if they would exceed `max_batch_bytes`.
    Batches consist of whole files, so a table with too few is first copied into smaller files.
    Pass the `columns` or nested fields that the job reads to prune the rest from that copy.
    """
    df = read_input(spark, data_dir, table)
    source_dir = f"{data_dir}/{table}.parquet"
    df = df.select(*columns or df.columns)
    if len(df.inputFiles()) < max(num_batches, 2):
        source_dir = new_work_folder(spark, "feed")
        records_per_file = ceil(df.count() / (num_batches * _MIN_FILES_PER_BATCH))
        df.write.option("maxRecordsPerFile", records_per_file).parquet(source_dir)
        df = spark.read.schema(df.schema).parquet(source_dir)
    paths = df.inputFiles()
    input_bytes = total_bytes(spark, paths)
    # A batch ends before the file that would exceed its limit, so add one average file of headroom.
    bytes_per_batch = ceil(input_bytes / num_batches + input_bytes / len(paths))
    return read_feed(
        spark, source_dir, df.schema, min(bytes_per_batch, max_batch_bytes)
    )


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], object],
    checkpoint_dir: str,
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `process_batch` for each micro-batch of `stream_df`, resuming from `checkpoint_dir`.

    An interrupted batch is replayed on restart, so `process_batch` must be idempotent.
    With a `trigger_interval` such as "1 minute", the query runs until it is stopped. Without
    one, it processes all available data and terminates.
    """
    return start_with_batch_id(
        stream_df,
        lambda batch_df, _: process_batch(batch_df),
        checkpoint_dir,
        trigger_interval,
        output_mode,
    )


def start_with_batch_id(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    checkpoint_dir: str,
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Like `start`, but also pass the batch ID. A replayed batch keeps the same ID."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with releasing_scratch():
            process_batch(batch_df, batch_id)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(process_with_cleanup)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )
