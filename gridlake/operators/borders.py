"""Cross-border flow aggregations. Each selects the latest version of a reading while grouping."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.functions.energy import null_to_zero, sum_or_zero
from gridlake.functions.times import utc_date
from gridlake.operators.latest import filter_with_zone_and_time

BORDER_KEY = ("zone", "flow_zone")


def _latest_mw(direction: str) -> Column:
    """Aggregate to the latest ingested value for `direction`, or null if it was never reported."""
    ingested_at = F.when(F.col("direction") == direction, F.col("ingestion_timestamp"))
    return F.max_by("power_mw", ingested_at).alias(f"{direction}_mw")


def net_export() -> Column:
    """Return `export_mw` minus `import_mw`, treating nulls as zero."""
    return null_to_zero("export_mw") - null_to_zero("import_mw")


def hourly_border_flows(readings: DataFrame) -> DataFrame:
    """Pivot readings into `import_mw` and `export_mw` per zone, neighbour and timestamp."""
    by_hour = filter_with_zone_and_time(readings).groupBy(*BORDER_KEY, "datetime")
    return by_hour.agg(_latest_mw("import"), _latest_mw("export"))


def daily_border_flows(readings: DataFrame) -> DataFrame:
    """Sum hourly flows into `imports_mwh` and `exports_mwh` per zone, neighbour and UTC day."""
    by_day = hourly_border_flows(readings).groupBy(
        *BORDER_KEY, utc_date("datetime").alias("date")
    )
    return by_day.agg(
        sum_or_zero("import_mw").alias("imports_mwh"),
        sum_or_zero("export_mw").alias("exports_mwh"),
    )


def zone_trade_totals(readings: DataFrame) -> DataFrame:
    """Sum `import_mw` and `export_mw` across borders per zone and timestamp; null if unreported."""
    by_hour = hourly_border_flows(readings).groupBy("zone", "datetime")
    return by_hour.agg(
        F.sum("import_mw").alias("import_mw"), F.sum("export_mw").alias("export_mw")
    )


def transfers(readings: DataFrame) -> DataFrame:
    """Return the flow from `from_zone` to `to_zone` per timestamp, as reported by both zones.

    `export_mw` is reported by the sender and `import_mw` by the receiver; either may be null.
    """
    zone = F.col("zone")
    neighbour = F.col("flow_zone")
    is_export = F.col("direction") == "export"
    by_transfer = filter_with_zone_and_time(readings).groupBy(
        F.when(is_export, zone).otherwise(neighbour).alias("from_zone"),
        F.when(is_export, neighbour).otherwise(zone).alias("to_zone"),
        "datetime",
    )
    return by_transfer.agg(_latest_mw("export"), _latest_mw("import"))
