"""Consumption mix and carbon intensity per zone, with imports traced to their generation sources.

Supply is a zone's generation plus its self-reported imports, for hours with positive generation.
Storage is excluded, and negative values are clipped to zero.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.functions.energy import generation, unpivot_sources, clip_negatives
from gridlake.functions.times import utc_date
from gridlake.operators.daily import select_flows
from gridlake.operators.latest import (
    get_latest_flows,
    get_latest_mix,
    filter_with_zone_and_time,
)
from gridlake.operators.tracing import trace_supply
from gridlake.schemas import MIX, SOURCES
from gridlake.sources.inputs import read_input

# Grams of CO2 equivalent per kWh: the life-cycle medians from the IPCC's Fifth Assessment Report.
# The report does not cover oil or unknown sources, so values between gas and coal are assumed.
EMISSION_FACTORS = {
    "nuclear": 12,
    "geothermal": 38,
    "biomass": 230,
    "coal": 820,
    "wind": 11,
    "solar": 48,
    "hydro": 24,
    "gas": 490,
    "oil": 650,
    "unknown": 650,
}


def _zone_generation(mix_readings: DataFrame) -> DataFrame:
    mix = get_latest_mix(filter_with_zone_and_time(mix_readings)).select(
        *MIX.key, *SOURCES
    )
    return mix.withColumns(clip_negatives(SOURCES)).filter(generation() > 0)


def _zone_supply(generation_df: DataFrame, flow_readings: DataFrame) -> DataFrame:
    imports = get_latest_flows(
        select_flows(filter_with_zone_and_time(flow_readings), "import")
    ).filter("power_mw > 0")
    return trace_supply(
        generation_df, imports.select(*MIX.key, "flow_zone", "power_mw")
    )


def trace_consumption(
    mix_readings: DataFrame, flow_readings: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Compute each source's share of supply per zone and day, dropping shares below `min_share`."""
    daily_supply = (
        _zone_supply(_zone_generation(mix_readings), flow_readings)
        .groupBy("zone", utc_date("datetime").alias("date"))
        .agg(*(F.sum(source).alias(source) for source in SOURCES))
        .withColumn("supply", generation())
    )
    shares = unpivot_sources(share=lambda source: F.col(source) / F.col("supply"))
    return daily_supply.select("zone", "date", shares).filter(
        F.col("share") >= min_share
    )


def measure_carbon_intensity(
    mix_readings: DataFrame,
    flow_readings: DataFrame,
    emission_factors: Mapping[str, float] = EMISSION_FACTORS,
) -> DataFrame:
    """Compute the MWh and carbon intensity (g/kWh) of generation and supply per zone and day."""
    emissions_kg = sum(F.col(source) * emission_factors[source] for source in SOURCES)

    def compute_emissions(hourly_mix: DataFrame, prefix: str) -> DataFrame:
        metric_cols = generation().alias(f"{prefix}_mwh"), emissions_kg.alias(
            f"{prefix}_kg"
        )
        return hourly_mix.select(
            "zone", utc_date("datetime").alias("date"), *metric_cols
        )

    generation_df = _zone_generation(mix_readings)
    supply_emissions = compute_emissions(
        _zone_supply(generation_df, flow_readings), "supplied"
    )
    combined = compute_emissions(generation_df, "generated").unionByName(
        supply_emissions, allowMissingColumns=True
    )
    return combined.groupBy("zone", "date").agg(
        F.sum("generated_mwh").alias("generated_mwh"),
        (F.sum("generated_kg") / F.sum("generated_mwh")).alias("generated_g_per_kwh"),
        F.sum("supplied_mwh").alias("supplied_mwh"),
        (F.sum("supplied_kg") / F.sum("supplied_mwh")).alias("supplied_g_per_kwh"),
    )


def consumption_mix_tracing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's daily consumption mix, including traced imports."""
    return trace_consumption(
        read_input(spark, data_dir, "mix_readings"),
        read_input(spark, data_dir, "flow_readings"),
    )


def daily_carbon_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's daily carbon intensity, with and without imports."""
    return measure_carbon_intensity(
        read_input(spark, data_dir, "mix_readings"),
        read_input(spark, data_dir, "flow_readings"),
    )
