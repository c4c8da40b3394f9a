"""Generation and storage reports: rollups, renewable shares, hourly profiles and weather patterns."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlake.functions import energy
from gridlake.functions.energy import (
    generation,
    null_to_zero,
    unpivot_sources,
    ratio,
    row_total,
)
from gridlake.functions.statistics import correlation
from gridlake.functions.times import is_weekend, utc_date, utc_hour, utc_month
from gridlake.operators.groups import join_group_summary
from gridlake.operators.latest import (
    get_latest_mix,
    filter_with_zone_and_time,
    filter_whole_hours,
)
from gridlake.operators.series import find_consecutive_hours
from gridlake.operators.sizing import repartition_by_keys
from gridlake.runtime import materialize
from gridlake.schemas import FOSSIL_SOURCES, MIX, RENEWABLE_SOURCES, SOURCES
from gridlake.sources.inputs import read_input

STORAGE_TECHNOLOGIES = ("hydro", "battery")


def roll_up_generation(mix_readings: DataFrame) -> DataFrame:
    """Aggregate monthly MWh and share per source at the `zone`, `country` and `all` levels."""
    monthly_by_zone = (
        get_latest_mix(filter_with_zone_and_time(mix_readings))
        .groupBy("zone", utc_month("datetime").alias("month"))
        .agg(*(energy.sum_or_zero(source).alias(source) for source in SOURCES))
        .withColumn("country", energy.country("zone"))
    )
    grouping_sets = [["month", "country", "zone"], ["month", "country"], ["month"]]
    totals = monthly_by_zone.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        *(F.sum(source).alias(source) for source in SOURCES)
    )
    level = (
        F.when(F.col("zone").isNotNull(), "zone")
        .when(F.col("country").isNotNull(), "country")
        .otherwise("all")
    )
    source_metrics = unpivot_sources(
        mwh=F.col, share=lambda source: F.try_divide(source, "total")
    )
    totals = totals.withColumn("total", generation())
    return totals.select(
        level.alias("level"), "country", "zone", "month", source_metrics
    )


def compute_renewable_share(mix_readings: DataFrame) -> DataFrame:
    """Compute each zone's daily renewable share, rolling seven-day share and its one-week lag.

    The windows run over daily aggregates, so each zone's partition has at most one row per day.
    """
    daily_totals = (
        get_latest_mix(filter_with_zone_and_time(mix_readings))
        .groupBy("zone", utc_date("datetime").alias("date"))
        .agg(
            F.sum(row_total(RENEWABLE_SOURCES)).alias("renewable_mwh"),
            F.sum(generation()).alias("total_mwh"),
        )
    )
    zone_window = Window.partitionBy("zone").orderBy("day_no")
    rolling_window = zone_window.rangeBetween(-6, 0)
    lag_window = zone_window.rangeBetween(-7, -7)
    renewable = F.col("renewable_mwh")
    total = F.col("total_mwh")
    share_cols = {
        "share": ratio(renewable, total),
        "share_7d": ratio(
            F.sum(renewable).over(rolling_window), F.sum(total).over(rolling_window)
        ),
        "days_7d": F.count("*").over(rolling_window).cast("int"),
    }
    return (
        daily_totals.withColumn("day_no", F.unix_date("date"))
        .withColumns(share_cols)
        .withColumn("share_7d_week_before", F.max("share_7d").over(lag_window))
        .drop("day_no")
    )


def measure_storage(mix_readings: DataFrame) -> DataFrame:
    """Compute charge, discharge and state-of-charge swing per zone, day and storage technology.

    The state of charge starts each day at zero, so the swing is that day's minimum required capacity.
    """
    technology_structs = [
        F.struct(
            F.lit(name).alias("technology"),
            F.col(f"{name}_storage_charge").alias("charge"),
            F.col(f"{name}_storage_discharge").alias("discharge"),
        )
        for name in STORAGE_TECHNOLOGIES
    ]
    group_keys = ["zone", "date", "technology"]
    cumulative_window = Window.partitionBy(*group_keys).orderBy("datetime")
    charge = null_to_zero("charge")
    discharge = null_to_zero("discharge")
    zero = F.lit(0)
    return (
        get_latest_mix(filter_with_zone_and_time(mix_readings))
        .select(
            *MIX.key,
            utc_date("datetime").alias("date"),
            F.inline(F.array(*technology_structs)),
        )
        .filter("coalesce(charge, discharge) IS NOT NULL")
        .withColumn("level", F.sum(charge - discharge).over(cumulative_window))
        .groupBy(*group_keys)
        .agg(
            F.sum(charge).alias("charge_mwh"),
            F.sum(discharge).alias("discharge_mwh"),
            ratio(F.sum(discharge), F.sum(charge)).alias("discharge_ratio"),
            (F.greatest(F.max("level"), zero) - F.least(F.min("level"), zero)).alias(
                "swing_mwh"
            ),
        )
    )


def build_hourly_profiles(mix_readings: DataFrame) -> DataFrame:
    """Compute generation statistics per zone, source and hour of day for weekdays and weekends.

    Rows are repartitioned by the profile keys before unpivoting, so each task holds partial
    aggregates only for its own groups. Group size is bounded by the date range.
    """
    profile_keys = ["zone", "day_type", "hour_of_day"]
    hourly_mix = get_latest_mix(filter_with_zone_and_time(mix_readings)).select(
        "zone",
        *SOURCES,
        F.when(is_weekend("datetime"), "weekend")
        .otherwise("weekday")
        .alias("day_type"),
        utc_hour("datetime").alias("hour_of_day"),
    )
    return (
        repartition_by_keys(hourly_mix, profile_keys)
        .select(*profile_keys, unpivot_sources(mw=F.col))
        .filter("mw IS NOT NULL")
        .groupBy("zone", "source", "day_type", "hour_of_day")
        .agg(
            F.count("*").alias("readings"),
            F.avg("mw").alias("mean_mw"),
            F.stddev_samp("mw").alias("stddev_mw"),
            F.min("mw").alias("min_mw"),
            F.max("mw").alias("max_mw"),
        )
    )


def find_low_wind_solar_periods(
    mix_readings: DataFrame, min_hours: int = 12
) -> DataFrame:
    """Find periods of at least `min_hours` with combined wind and solar below 10% of generation."""
    total = generation()
    is_low = (
        F.col("wind").isNotNull()
        & (total > 0)
        & (energy.wind_and_solar_output() * 10 < total)
    )
    return find_consecutive_hours(
        get_latest_mix(filter_whole_hours(mix_readings)).filter(is_low),
        ["zone"],
        min_hours,
        total_mwh=total,
        fossil_mwh=row_total(FOSSIL_SOURCES),
        net_import_mwh=energy.net_import(),
    )


def correlate_wind(
    mix_readings: DataFrame, flow_readings: DataFrame, min_hours: int = 24
) -> DataFrame:
    """Compute the Pearson correlation of wind output for each pair of neighbouring zones."""
    pairs = materialize(_neighbour_pairs(flow_readings))
    wind = get_latest_mix(filter_with_zone_and_time(mix_readings)).filter(
        "wind IS NOT NULL"
    )

    def get_wind_series(endpoint: str) -> DataFrame:
        series = wind.select(
            F.col("zone").alias(endpoint),
            "datetime",
            F.col("wind").alias(f"{endpoint}_mw"),
        )
        return series.hint("merge")

    joined = pairs.join(get_wind_series("quiet"), "quiet").join(
        get_wind_series("busy"), ["busy", "datetime"]
    )
    correlations = joined.groupBy("quiet", "busy").agg(
        F.count("*").alias("shared_hours"),
        correlation("quiet_mw", "busy_mw").alias("correlation"),
    )
    return pairs.join(correlations, ["quiet", "busy"], "left").select(
        F.least("quiet", "busy").alias("zone_a"),
        F.greatest("quiet", "busy").alias("zone_b"),
        null_to_zero("shared_hours").alias("shared_hours"),
        F.when(F.col("shared_hours") >= min_hours, F.col("correlation")).alias(
            "correlation"
        ),
    )


def _neighbour_pairs(flow_readings: DataFrame) -> DataFrame:
    """Return one row per border, with the lower-degree zone as `quiet` and the other as `busy`.

    To avoid skew, only the lower-degree zone's series is replicated per border. A hub is then
    joined on zone and hour, instead of its whole series fanning out to every border in one task.
    """
    borders = flow_readings.filter("zone <> flow_zone").select(
        F.least("zone", "flow_zone").alias("a"),
        F.greatest("zone", "flow_zone").alias("b"),
    )
    endpoints = borders.distinct().withColumn("zone", F.explode(F.array("a", "b")))
    by_border = join_group_summary(
        endpoints, endpoints.groupBy("zone").count(), ["zone"]
    ).groupBy("a", "b")
    sort_key = F.struct("count", "zone")
    oriented = by_border.agg(
        F.min(sort_key)["zone"].alias("quiet"), F.max(sort_key)["zone"].alias("busy")
    )
    return oriented.select("quiet", "busy")


def generation_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly generation by source for zones, countries and the whole grid in one table."""
    return roll_up_generation(read_input(spark, data_dir, "mix_readings"))


def renewable_share_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's daily and rolling seven-day renewable share."""
    return compute_renewable_share(read_input(spark, data_dir, "mix_readings"))


def storage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily pumped hydro and battery usage per zone."""
    return measure_storage(read_input(spark, data_dir, "mix_readings"))


def hourly_generation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly weekday and weekend generation profiles per zone and source."""
    return build_hourly_profiles(read_input(spark, data_dir, "mix_readings"))


def low_wind_solar_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prolonged low wind and solar periods with their fossil output and net imports."""
    return find_low_wind_solar_periods(read_input(spark, data_dir, "mix_readings"))


def neighbour_wind_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wind correlation between neighbours, which limits balancing through trade."""
    return correlate_wind(
        read_input(spark, data_dir, "mix_readings"),
        read_input(spark, data_dir, "flow_readings"),
    )
