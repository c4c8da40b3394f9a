"""Quality checks on each source's hourly time series: stuck values, outliers and short gaps."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlake.functions.energy import unpivot_sources
from gridlake.functions.times import add_hours, epoch_hour, hour_start, utc_hour
from gridlake.operators.groups import (
    MAX_ROWS_PER_TASK,
    join_group_summary,
    split_by_group_size,
)
from gridlake.operators.latest import (
    get_latest_mix,
    filter_with_zone_and_time,
    filter_whole_hours,
)
from gridlake.operators.ordering import compute_exact_medians
from gridlake.operators.series import (
    find_consecutive_hours,
    add_time_blocks,
    with_lagged_values,
)
from gridlake.operators.sizing import repartition_by_keys
from gridlake.schemas import MIX, SOURCES
from gridlake.sources.inputs import read_input


def find_stuck_meters(mix_readings: DataFrame, min_hours: int = 6) -> DataFrame:
    """Find runs of at least `min_hours` hours in which a source reports the same positive value."""
    if min_hours < 2:
        raise ValueError("a value must last at least two hours to count as repeated")
    hourly_mix = get_latest_mix(filter_whole_hours(mix_readings))
    values = with_lagged_values(
        hourly_mix, ["zone"], 1, before=F.struct(*SOURCES)
    ).select(
        *MIX.key,
        unpivot_sources(
            value_mw=F.col, before_mw=lambda source: F.col("before")[source]
        ),
    )
    # Repeats are rare, so build runs from those rows only, then add back each run's first hour.
    repeats = values.filter("value_mw > 0 AND value_mw = before_mw")
    return find_consecutive_hours(
        repeats, ["zone", "source", "value_mw"], min_hours - 1
    ).select(
        "zone",
        "source",
        add_hours("first_hour", -1).alias("first_hour"),
        "last_hour",
        (F.col("hours") + 1).alias("hours"),
        "value_mw",
    )


def find_outliers(
    mix_readings: DataFrame,
    mad_threshold: float = 10,
    min_values: int = 5,
    task_rows: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Find outliers per zone, source and hour of day using the median absolute deviation (MAD).

    An outlier is more than `mad_threshold` MADs from its group's median. Hourly data adds one
    value per group per day, so a group normally sorts within a single task. Groups with more
    than `task_rows` readings use a distributed median instead, which is also exact.
    """
    versions = filter_with_zone_and_time(mix_readings).withColumn(
        "hour", utc_hour("datetime")
    )
    small_groups, large_groups = split_by_group_size(
        versions, ["zone", "hour"], task_rows
    )
    keys = ["zone", "hour", "source"]
    value = F.col("value_mw")
    abs_deviation = F.abs(F.col("value_mw") - F.col("median_mw"))

    def unpivot_values(df: DataFrame) -> DataFrame:
        return df.select(*MIX.key, "hour", unpivot_sources(value_mw=F.col)).filter(
            value.isNotNull()
        )

    window = Window.partitionBy(*keys)
    with_stats = (
        unpivot_values(
            repartition_by_keys(get_latest_mix(small_groups), ["zone", "hour"])
        )
        .withColumns(
            {"median_mw": F.median(value).over(window), "n": F.count("*").over(window)}
        )
        .withColumn("mad_mw", F.median(abs_deviation).over(window))
    )
    if large_groups is not None:
        values = unpivot_values(get_latest_mix(large_groups))
        with_medians = join_group_summary(
            values, compute_exact_medians(values, keys, value, "median_mw"), keys
        )
        group_mads = compute_exact_medians(
            with_medians, keys, abs_deviation, "mad_mw"
        ).drop("n")
        with_stats = with_stats.unionByName(
            join_group_summary(with_medians, group_mads, keys)
        )

    has_valid_stats = (F.col("n") >= min_values) & (F.col("mad_mw") > 0)
    outliers = with_stats.filter(
        has_valid_stats & (abs_deviation > F.col("mad_mw") * mad_threshold)
    )
    return outliers.select(*MIX.key, "source", "value_mw", "median_mw", "mad_mw")


def interpolate_gaps(mix_readings: DataFrame, max_hours: int = 6) -> DataFrame:
    """Linearly interpolate a value for each missing hour in gaps of up to `max_hours`."""
    hourly_mix = add_time_blocks(
        get_latest_mix(filter_whole_hours(mix_readings)), max_hours + 1
    )
    hourly_mix = hourly_mix.withColumn("hour", epoch_hour("datetime"))
    window = Window.partitionBy("zone", "block").orderBy("hour")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    start_columns = {}
    for source in SOURCES:
        observed_hour = F.when(F.col(source).isNotNull(), F.col("hour"))
        start_columns[f"{source}_start"] = F.max(observed_hour).over(preceding_window)
        start_columns[f"{source}_start_mw"] = F.last(source, ignorenulls=True).over(
            preceding_window
        )
    endpoints = unpivot_sources(
        end_mw=F.col,
        start=lambda source: F.col(f"{source}_start"),
        start_mw=lambda source: F.col(f"{source}_start_mw"),
    )
    gaps = (
        hourly_mix.withColumns(start_columns)
        .filter("NOT is_copy")
        .select("zone", "hour", endpoints)
        .withColumn("hole_hours", (F.col("hour") - F.col("start") - 1).cast("int"))
        .filter(F.col("end_mw").isNotNull() & F.col("hole_hours").between(1, max_hours))
    )
    return gaps.withColumn(
        "step", F.explode(F.sequence(F.lit(1), "hole_hours"))
    ).select(
        "zone",
        "source",
        hour_start(F.col("start") + F.col("step")).alias("datetime"),
        F.expr("start_mw + (end_mw - start_mw) * step / (hole_hours + 1)").alias(
            "filled_mw"
        ),
        "hole_hours",
    )


def stuck_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sources stuck at the same positive value for six or more consecutive hours."""
    return find_stuck_meters(read_input(spark, data_dir, "mix_readings"))


def generation_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report generation values that are outliers for their zone, source and hour of day."""
    return find_outliers(read_input(spark, data_dir, "mix_readings"))


def hourly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate values for gaps of up to six hours so that daily sums are not understated."""
    return interpolate_gaps(read_input(spark, data_dir, "mix_readings"))
