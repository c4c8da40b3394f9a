"""Time series operations that avoid processing a zone's entire history in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gridlake.functions.times import epoch_hour, hour_start
from gridlake.operators.groups import MAX_ROWS_PER_TASK, split_by_group_size
from gridlake.operators.sizing import repartition_by_keys, repartition_by_range

BLOCK_HOURS = 28 * 24

# Episode numbering holds each row in both a hash table and a sort buffer.
_EPISODE_FAN_OUT = 2


def add_time_blocks(rows: DataFrame, lookback_hours: int) -> DataFrame:
    """Assign rows to four-week blocks, each padded with copies of the preceding `lookback_hours`.

    Adds `block` and `is_copy`. A window partitioned by key and `block` can then look back that far.
    """
    hour = epoch_hour("datetime")
    own_block = F.floor(hour / BLOCK_HOURS)
    last_block = F.floor((hour + lookback_hours) / BLOCK_HOURS)
    blocks_df = rows.withColumn("block", F.explode(F.sequence(own_block, last_block)))
    return blocks_df.withColumn("is_copy", F.col("block") != own_block)


def with_lagged_values(
    rows: DataFrame, keys: Sequence[str], hours: int, **lag_exprs: Column
) -> DataFrame:
    """Add values from the same key's row exactly `hours` earlier, or null if there is none.

    `rows` must have at most one row per key and whole hour.
    """
    block_window = Window.partitionBy(*keys, "block").orderBy(epoch_hour("datetime"))
    lag_window = block_window.rangeBetween(-hours, -hours)
    lagged_cols = {
        name: F.first(expr).over(lag_window) for name, expr in lag_exprs.items()
    }
    return (
        add_time_blocks(rows, hours)
        .withColumns(lagged_cols)
        .filter("NOT is_copy")
        .drop("block", "is_copy")
    )


def find_consecutive_hours(
    rows: DataFrame, keys: Sequence[str], min_hours: int, **measures: Column
) -> DataFrame:
    """Find each key's maximal runs of at least `min_hours` consecutive hours (gaps and islands).

    `rows` must have one row per key and whole hour. The result contains the keys, `first_hour`,
    `last_hour`, `hours` and the sum of each measure. Runs are found in parallel within time blocks;
    only those touching a block boundary, at most two per block, are then merged across blocks.
    """

    def merge_adjacent_runs(segments_df: DataFrame, scope: Column) -> DataFrame:
        scoped_df = segments_df.withColumn("scope", scope)
        cumulative_window = Window.partitionBy(*keys, "scope").orderBy("start")
        # Total missing hours before a segment: equal for two segments only if no gap divides them.
        missing_hours = (
            F.col("start") + F.col("hours") - F.sum("hours").over(cumulative_window)
        )
        return (
            scoped_df.withColumn("missing", missing_hours)
            .groupBy(*keys, "scope", "missing")
            .agg(
                F.min("start").alias("start"),
                *(F.sum(c).alias(c) for c in ("hours", *measures)),
            )
        )

    start = F.col("start")
    end = F.col("start") + F.col("hours")
    block = F.floor(start / BLOCK_HOURS)
    touches_boundary = (start % BLOCK_HOURS == 0) | (end % BLOCK_HOURS == 0)
    meets_min_hours = F.col("hours") >= min_hours

    hourly_df = rows.withColumns(
        {"start": epoch_hour("datetime"), "hours": F.lit(1), **measures}
    )
    block_runs_df = merge_adjacent_runs(hourly_df, block).filter(
        touches_boundary | meets_min_hours
    )
    runs_df = merge_adjacent_runs(
        block_runs_df, F.when(~touches_boundary, block)
    ).filter(meets_min_hours)
    return runs_df.select(
        *keys,
        hour_start(start).alias("first_hour"),
        hour_start(end - 1).alias("last_hour"),
        "hours",
        *measures,
    )


def with_episodes(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    state: Column,
    task_rows: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Number each key's episodes: runs of rows with the same `state` when sorted by `order`.

    Rows tied on `order` must be exact duplicates and are deduplicated. Adds a 1-based `episode`
    and `next_at`, the value of the first order column in the key's next row.

    Keys with more than `task_rows` rows are range-partitioned and each partition is numbered
    independently. Only the first and last rows of each partition are combined to compute offsets.
    """
    small_groups_df, large_groups_df = split_by_group_size(rows, keys, task_rows)
    partitioned_df = (
        repartition_by_keys(small_groups_df, keys, _EPISODE_FAN_OUT)
        .distinct()
        .withColumn("_state", state)
    )
    numbered_df = _number_episodes(partitioned_df, keys, order).drop("_state", "_place")
    if large_groups_df is None:
        return numbered_df
    return numbered_df.union(
        _number_in_ranges(large_groups_df, keys, order, state).select(
            numbered_df.columns
        )
    )


def _number_in_ranges(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], state: Column
) -> DataFrame:
    partitioned_df = repartition_by_range(rows.distinct(), [*keys, *order])
    partitioned_df = partitioned_df.withColumns(
        {"_state": state, "_range": F.spark_partition_id()}
    )
    numbered_df = _number_episodes(partitioned_df, [*keys, "_range"], order)

    is_range_start = F.col("_place") == 1
    is_range_end = F.col("next_at").isNull()
    interior_range_id = F.when(~is_range_start & ~is_range_end, F.col("_range"))
    boundary_window = Window.partitionBy(*keys, interior_range_id).orderBy(*order)
    episode_increment = F.when(
        is_range_start, _episode_start_flag(boundary_window)
    ).otherwise(F.col("episode") - 1)
    offsets_df = numbered_df.withColumns(
        {
            "_carried": F.when(
                is_range_start, F.sum(episode_increment).over(boundary_window) - 1
            ),
            "next_at": F.coalesce("next_at", F.lead(order[0]).over(boundary_window)),
        }
    )
    offset = F.max("_carried").over(Window.partitionBy(*keys, "_range"))
    return offsets_df.withColumn("episode", F.col("episode") + offset)


def _episode_start_flag(window: WindowSpec) -> Column:
    """Return 1 for the first row in the window or a state change, and 0 otherwise."""
    current_state = F.struct("_state")
    return (~current_state.eqNullSafe(F.lag(current_state).over(window))).cast("int")


def _number_episodes(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    flagged_df = rows.withColumns(
        {
            "episode": _episode_start_flag(window),
            "next_at": F.lead(order[0]).over(window),
            "_place": F.row_number().over(window),
        }
    )
    return flagged_df.withColumn("episode", F.sum("episode").over(window))
