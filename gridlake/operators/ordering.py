"""Distributed sorting, row numbering and running totals that avoid single-task bottlenecks."""

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gridlake.functions.energy import null_to_zero
from gridlake.operators.groups import join_group_summary
from gridlake.operators.sizing import estimate_task_count

_BANDS_PER_LOG_UNIT = 32

# Spark pads part file numbers to five digits, so more files would not sort correctly by name.
_MAX_ORDERED_FILES = 100_000


def write_sorted(df: DataFrame, order: Sequence[str], output_dir: str) -> DataFrame:
    """Write `df` to a new directory as Parquet, sorted by `order` when read in file name order.

    Return the written rows with a 1-based `row_no`. It is derived from the row counts of preceding
    files and the row's index within its file, so numbering needs no extra sort or shuffle.
    """
    spark = df.sparkSession
    num_tasks = estimate_task_count(df)
    if (
        not num_tasks
        and int(spark.conf.get("spark.sql.shuffle.partitions")) <= _MAX_ORDERED_FILES
    ):
        sorted_df = df.orderBy(*order)
    else:
        num_files = min(num_tasks or _MAX_ORDERED_FILES, _MAX_ORDERED_FILES)
        sorted_df = df.repartitionByRange(num_files, *order).sortWithinPartitions(
            *order
        )
    sorted_df.write.option("maxRecordsPerFile", 0).parquet(output_dir)
    stored_df = spark.read.schema(df.schema).parquet(output_dir)
    stored_df = stored_df.select("*", "_metadata.file_name", "_metadata.row_index")

    # There is one file per shuffle partition, which bounds the data collected and broadcast here.
    row_counts = dict(sorted(stored_df.groupBy("file_name").count().collect()))
    offsets = list(accumulate(row_counts.values(), initial=1))[:-1]
    offsets_table = pa.table(
        {
            "file_name": pa.array(row_counts, pa.string()),
            "first_row": pa.array(offsets, pa.int64()),
        }
    )
    joined_df = stored_df.join(
        F.broadcast(spark.createDataFrame(offsets_table)), "file_name"
    )
    return joined_df.select(
        (F.col("first_row") + F.col("row_index")).alias("row_no"), *df.columns
    )


def magnitude_band(value: Column) -> Column:
    """Return a logarithmic bucket index, non-decreasing in `value`. Buckets are about 3% wide."""
    return F.signum(value).cast("int") * F.floor(
        F.log1p(F.abs(value)) * _BANDS_PER_LOG_UNIT
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    bucket: Column,
    **measures: Column,
) -> DataFrame:
    """Add `<name>_before` (exclusive running sum) and `<name>_total` per key for each measure.

    `bucket` subdivides each key's rows and must be non-decreasing in `order`. Buckets are summed
    in parallel; only their subtotals, one row each, are combined in a single task.
    """
    bucketed_df = df.withColumn("_band", bucket)
    bucket_keys = [*keys, "_band"]
    preceding_rows = _preceding_rows_window(
        Window.partitionBy(*bucket_keys).orderBy(*order)
    )
    preceding_buckets = _preceding_rows_window(
        Window.partitionBy(*keys).orderBy("_band")
    )

    subtotals_df = bucketed_df.groupBy(*bucket_keys).agg(
        *(F.sum(value).alias(name) for name, value in measures.items())
    )
    offsets_df = subtotals_df.select(
        *bucket_keys,
        *(
            null_to_zero(F.sum(name).over(preceding_buckets)).alias(f"_{name}_offset")
            for name in measures
        ),
        *(
            F.sum(name).over(Window.partitionBy(*keys)).alias(f"{name}_total")
            for name in measures
        ),
    )
    running_sums = {
        f"{name}_before": F.col(f"_{name}_offset")
        + null_to_zero(F.sum(value).over(preceding_rows))
        for name, value in measures.items()
    }
    totals_df = join_group_summary(bucketed_df, offsets_df, bucket_keys).withColumns(
        running_sums
    )
    return totals_df.drop("_band", *(f"_{name}_offset" for name in measures))


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Return the exact median of `value` as `output_col` and count `n` per key, at any scale."""
    counts_df = (
        df.groupBy(*keys, value.alias("value")).count().filter("value IS NOT NULL")
    )
    cumulative_df = with_running_totals(
        counts_df, keys, ["value"], magnitude_band(F.col("value")), n=F.col("count")
    )
    # The midpoint falls within one value's rank range or on the boundary between two values.
    spans_midpoint = F.expr(
        "2 * n_before <= n_total AND n_total <= 2 * (n_before + `count`)"
    )
    middle_values = cumulative_df.filter(spans_midpoint).groupBy(*keys)
    return middle_values.agg(
        F.avg("value").alias(output_col), F.max("n_total").alias("n")
    )
