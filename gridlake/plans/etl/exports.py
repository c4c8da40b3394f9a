"""Export hourly flows for downstream consumers as sorted, row-numbered or wide tables."""

from pyspark.sql import DataFrame, SparkSession

from gridlake.operators.daily import is_in_zones, select_flows
from gridlake.operators.history import flatten_flows
from gridlake.operators.latest import get_latest_flows
from gridlake.operators.names import with_zone_names
from gridlake.operators.ordering import write_sorted
from gridlake.operators.wide import to_long, to_wide
from gridlake.plans.defaults import HOME_ZONE
from gridlake.runtime import cached, materialize, new_work_folder
from gridlake.schemas import FLOWS, GOLD_FLOW_COLUMNS
from gridlake.sources.inputs import read_input


def export_flows(readings: DataFrame, output_dir: str) -> DataFrame:
    """Write the latest flows to a new directory, globally sorted by key, and add row numbers."""
    flows = get_latest_flows(readings).select(*FLOWS.key, "power_mw")
    return write_sorted(flows, FLOWS.key, output_dir)


def extract_zone_flows(
    readings: DataFrame, lookup: DataFrame, zone: str, direction: str
) -> DataFrame:
    """Return one zone's latest flows in one direction, with zone names.

    Rows are numbered in order of time and neighbour.
    """
    latest_flows = get_latest_flows(select_flows(readings, direction, zone))
    neighbour_col, _ = GOLD_FLOW_COLUMNS[direction]
    flows = latest_flows.withColumnRenamed("flow_zone", neighbour_col).select(
        "zone", "datetime", neighbour_col, "power_mw", "ingestion_timestamp"
    )
    output_dir = new_work_folder(readings.sparkSession, "extract")
    numbered_flows = write_sorted(flows, ["datetime", neighbour_col], output_dir)
    return with_zone_names(numbered_flows, lookup, neighbour_col, "zone")


def wide_zone_flows(payloads: DataFrame, zone: str) -> DataFrame:
    """Pivot one zone's flow payloads by direction and neighbour, and materialize the result."""
    with cached(flatten_flows(payloads.filter(is_in_zones(zone)))) as flows:
        return materialize(to_wide(flows))


def flows_ordered_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the latest hourly flows in global sort order and return them with row numbers."""
    readings = read_input(spark, data_dir, "flow_readings")
    return export_flows(readings, new_work_folder(spark, "export"))


def target_zone_flows(
    spark: SparkSession, data_dir: str, zone: str = HOME_ZONE, direction: str = "import"
) -> DataFrame:
    """Return one zone's hourly imports or exports, with row numbers and both zone names."""
    readings = read_input(spark, data_dir, "flow_readings")
    return extract_zone_flows(
        readings, read_input(spark, data_dir, "zone_lookup"), zone, direction
    )


def wide_flow_table(
    spark: SparkSession, data_dir: str, zone: str = HOME_ZONE
) -> DataFrame:
    """Materialize one zone's flows as a wide table, then unpivot it to long format."""
    return to_long(wide_zone_flows(read_input(spark, data_dir, "flow_payloads"), zone))
