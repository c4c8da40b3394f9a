"""Load reports. Zones do not report load, so it is derived from generation, storage and trade."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.functions import energy
from gridlake.functions.times import utc_date
from gridlake.operators.borders import net_export, zone_trade_totals
from gridlake.operators.latest import (
    get_latest_mix,
    filter_with_zone_and_time,
    filter_whole_hours,
)
from gridlake.operators.ordering import magnitude_band, with_running_totals
from gridlake.operators.series import with_lagged_values
from gridlake.schemas import MIX
from gridlake.sources.inputs import read_input


def hourly_load(mix_readings: DataFrame) -> DataFrame:
    """Compute `load_mw` and `residual_mw` (load minus wind and solar) for hours with generation."""
    # Derive load before deduplicating, so that two values are shuffled instead of sixteen.
    load = F.when(energy.has_generation(), energy.load())
    versions = filter_whole_hours(mix_readings).withColumn("load_mw", load)
    versions = versions.withColumn(
        "residual_mw", F.col("load_mw") - energy.wind_and_solar_output()
    )
    latest = get_latest_mix(
        versions.select(*MIX.key, "ingestion_timestamp", "load_mw", "residual_mw")
    )
    return latest.filter("load_mw IS NOT NULL").drop("ingestion_timestamp")


def compute_hourly_balance(
    mix_readings: DataFrame, flow_readings: DataFrame
) -> DataFrame:
    """Compute generation, storage, trade and load per zone and timestamp.

    Trade uses per-border flows where available and falls back to the totals in the mix readings.
    """
    mix = get_latest_mix(filter_with_zone_and_time(mix_readings)).select(
        *MIX.key,
        energy.generation().alias("generation_mw"),
        energy.storage_net().alias("storage_net_mw"),
        energy.net_import().alias("by_totals"),
        energy.wind_and_solar_output().alias("weather_mw"),
    )
    trade = zone_trade_totals(flow_readings).select(
        *MIX.key, (0 - net_export()).alias("by_borders")
    )
    net_import = F.coalesce("by_borders", "by_totals")
    load = F.col("generation_mw") + F.col("storage_net_mw") + net_import
    return mix.join(trade, [*MIX.key], "full").select(
        *MIX.key,
        "generation_mw",
        "storage_net_mw",
        net_import.alias("net_import_mw"),
        F.when(F.col("by_borders").isNull(), "totals")
        .otherwise("borders")
        .alias("trade_basis"),
        load.alias("load_mw"),
        (load - F.col("weather_mw")).alias("residual_load_mw"),
    )


def find_peaks_and_ramps(mix_readings: DataFrame) -> DataFrame:
    """Find the peak load and maximum one-hour residual load ramp per zone and day."""
    load_with_lag = with_lagged_values(
        hourly_load(mix_readings), ["zone"], 1, before=F.col("residual_mw")
    )
    load = F.col("load_mw")
    ramp = F.col("residual_mw") - F.col("before")

    def get_first_peak_hour(value: Column) -> Column:
        return F.min(F.when(value.isNotNull(), F.struct(-value, "datetime")))[
            "datetime"
        ]

    return load_with_lag.groupBy("zone", utc_date("datetime").alias("date")).agg(
        F.max(load).alias("peak_load_mw"),
        get_first_peak_hour(load).alias("peak_hour"),
        F.max(ramp).alias("max_ramp_mw"),
        get_first_peak_hour(ramp).alias("ramp_hour"),
    )


def build_load_duration_curves(mix_readings: DataFrame, step_pct: int = 5) -> DataFrame:
    """Compute each zone's load at each exceedance percentage and the energy above that load."""
    load, count = F.col("load_mw"), F.col("count")
    load_counts = hourly_load(mix_readings).groupBy("zone", "load_mw").count()
    running_totals = with_running_totals(
        load_counts,
        ["zone"],
        [load.desc()],
        magnitude_band(-load),
        hours=count,
        mwh=load * count,
    )
    hours_above = F.col("hours_before")
    total_hours = F.col("hours_total")
    target_rank = F.greatest(
        F.ceil(F.col("exceeded_pct") * total_hours / 100), F.lit(1)
    )
    points = running_totals.withColumn(
        "exceeded_pct", F.explode(F.lit(list(range(0, 101, step_pct))))
    )
    return points.filter(
        (hours_above < target_rank) & (target_rank <= hours_above + count)
    ).select(
        "zone",
        "exceeded_pct",
        total_hours.alias("hours"),
        "load_mw",
        F.greatest(F.col("mwh_before") - load * hours_above, F.lit(0)).alias(
            "energy_above_mwh"
        ),
    )


def hourly_energy_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's hourly energy balance and implied load from the mix and flow readings."""
    return compute_hourly_balance(
        read_input(spark, data_dir, "mix_readings"),
        read_input(spark, data_dir, "flow_readings"),
    )


def daily_peak_and_ramp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's daily peak load and maximum ramp, with their timestamps."""
    return find_peaks_and_ramps(read_input(spark, data_dir, "mix_readings"))


def load_duration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load that each zone reaches or exceeds in 0, 5, ... 100 percent of hours."""
    return build_load_duration_curves(read_input(spark, data_dir, "mix_readings"))
