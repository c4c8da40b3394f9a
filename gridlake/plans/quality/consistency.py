"""Reconciliation checks between values that should match."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.functions.energy import null_to_zero, sum_or_zero
from gridlake.functions.times import utc_date
from gridlake.operators.borders import transfers, zone_trade_totals
from gridlake.operators.latest import get_latest_mix, filter_with_zone_and_time
from gridlake.schemas import DIRECTIONS, MIX
from gridlake.sources.inputs import read_input


def reconcile_totals(
    mix_readings: DataFrame, flow_readings: DataFrame, tolerance_mw: float = 1.0
) -> DataFrame:
    """Return hours and directions where the mix trade total differs from summed border flows."""
    hourly_totals = get_latest_mix(filter_with_zone_and_time(mix_readings)).join(
        zone_trade_totals(flow_readings), [*MIX.key], "full"
    )
    direction_structs = [
        F.struct(
            F.lit(direction).alias("direction"),
            F.col(f"flows_{direction}s").alias("mix_mw"),
            F.col(f"{direction}_mw").alias("border_mw"),
        )
        for direction in DIRECTIONS
    ]
    issue = (
        F.when(F.col("mix_mw").isNull(), "no_mix_total")
        .when(F.col("border_mw").isNull(), "no_border_rows")
        .otherwise("mismatch")
    )
    return (
        hourly_totals.select(*MIX.key, F.inline(F.array(*direction_structs)))
        .withColumns(
            {
                "difference_mw": null_to_zero("mix_mw") - null_to_zero("border_mw"),
                "issue": issue,
            }
        )
        .filter(F.abs("difference_mw") > tolerance_mw)
    )


def reconcile_border_flows(flow_readings: DataFrame) -> DataFrame:
    """Compare exporter- and importer-reported flows per `from_zone`, `to_zone` and day."""
    exported = F.col("export_mw")
    imported = F.col("import_mw")
    is_matched = exported.isNotNull() & imported.isNotNull()
    return (
        transfers(flow_readings)
        .groupBy("from_zone", "to_zone", utc_date("datetime").alias("date"))
        .agg(
            F.count_if(is_matched).alias("matched_hours"),
            F.count_if(imported.isNull()).alias("exporter_only_hours"),
            F.count_if(exported.isNull()).alias("importer_only_hours"),
            sum_or_zero(F.when(is_matched, exported)).alias("exported_mwh"),
            sum_or_zero(F.when(is_matched, imported)).alias("imported_mwh"),
            F.max(F.abs(exported - imported)).alias("max_gap_mw"),
        )
    )


def mix_flow_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where the trade totals in a zone's mix and flow signals differ by more than 1 MW."""
    return reconcile_totals(
        read_input(spark, data_dir, "mix_readings"),
        read_input(spark, data_dir, "flow_readings"),
    )


def border_mirror_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily discrepancies between the flows recorded by the two sides of each border."""
    return reconcile_border_flows(read_input(spark, data_dir, "flow_readings"))
