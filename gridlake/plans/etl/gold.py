"""Silver to Gold: write and refresh daily imports, exports and generation shares."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.functions.times import is_in_date_ranges, is_in_dates, utc_date
from gridlake.operators import daily
from gridlake.operators.daily import Zones, is_in_zones
from gridlake.operators.groups import collect_distinct_dates
from gridlake.operators.latest import get_latest_flows, get_latest_mix
from gridlake.plans.defaults import LAST_REFRESH
from gridlake.runtime import run_concurrently
from gridlake.schemas import DATE_PARTS, DIRECTIONS, GOLD_FLOW_COLUMNS, MIX, Signal
from gridlake.sources.inputs import read_input
from gridlake.sources.lake import Lake
from gridlake.sources.tables import Dates, WriteReport


def store_flow_report(
    flows: DataFrame,
    lookup: DataFrame,
    lake: Lake,
    direction: str,
    zones: Zones = None,
    dates: Dates | None = (),
) -> WriteReport:
    """Write one direction's daily totals of the latest `flows`, overwriting the dates they cover.

    A date with flows only in the opposite direction is cleared. Pass `dates` (`None` for all) when
    some of the dates to overwrite may have no flows. All zones share a date partition, so when
    `zones` is given, the other zones' rows are preserved in the rewrite.
    """
    selected_flows = daily.select_flows(flows, direction, zones)
    report = daily.flow_report(selected_flows, lookup, direction)
    table = lake.gold_flows(direction)
    if not table.exists():
        return table.replace(report, derived_from=selected_flows)
    if dates == ():
        dates = collect_distinct_dates(
            flows.filter(is_in_zones(zones)), utc_date("datetime")
        )
    if zones is None:
        return table.replace(report, dates, derived_from=selected_flows)
    existing_rows = table.read_for_rewrite(dates)
    other_zone_rows = existing_rows.filter(~is_in_zones(zones))
    return table.rewrite(
        other_zone_rows.unionByName(report), table.dates_of(existing_rows)
    )


def store_flow_reports(
    flows: DataFrame, lookup: DataFrame, lake: Lake, dates: Dates | None = ()
) -> list[WriteReport]:
    """Write the daily import and export reports for all zones."""
    store = partial(store_flow_report, flows, lookup, lake, dates=dates)
    return run_concurrently(
        lake.spark, *(partial(store, direction) for direction in DIRECTIONS)
    )


def store_relative_mix(
    mix: DataFrame, lookup: DataFrame, lake: Lake, dates: Dates | None = ()
) -> WriteReport:
    """Write the daily source shares of the latest `mix`, overwriting its dates and `dates`."""
    shares = daily.relative_mix(mix, lookup)
    return lake.gold_relative_mix().replace(shares, dates, derived_from=mix)


def store_reports(
    hours: DataFrame, lookup: DataFrame, lake: Lake, signal: Signal, dates: Dates | None
) -> list[WriteReport]:
    """Overwrite a signal's daily reports for `dates` (`None` for all) from its latest readings."""
    if signal == MIX:
        return [store_relative_mix(hours, lookup, lake, dates)]
    return store_flow_reports(hours, lookup, lake, dates)


def rebuild_gold(
    lake: Lake, signal: Signal, dates: Dates | None = None
) -> list[WriteReport]:
    """Rebuild a signal's daily reports for `dates` (`None` for all) from Silver and zone names."""
    readings = lake.silver(signal).read(dates)
    lookup = lake.zone_names().read()
    return store_reports(readings, lookup, lake, signal, dates)


def refresh_flow_reports(
    readings: DataFrame, since: datetime, lake: Lake
) -> list[date | None]:
    """Rebuild and return the dates that have readings ingested at or after `since`.

    A revision moves an hour from one fetch's aggregate row to another's, so whole dates are
    rebuilt. The scan is pruned to their partitions, or to their row groups if the table is not
    partitioned by date.
    """
    new_readings = readings.filter(F.col("ingestion_timestamp") >= since)
    dates = collect_distinct_dates(new_readings, utc_date("datetime"))
    if set(DATE_PARTS) <= set(readings.columns):
        affected_readings = readings.filter(
            is_in_dates(F.make_date(*DATE_PARTS), dates)
        )
    else:
        affected_readings = readings.filter(is_in_date_ranges(F.col("datetime"), dates))
    store_flow_reports(
        get_latest_flows(affected_readings), lake.zone_names().read(), lake, dates
    )
    return dates


def read_flow_reports(lake: Lake) -> DataFrame:
    """Read Gold imports and exports as one DataFrame with `direction`, `flow_zone` and `mwh`."""
    imports, exports = (
        lake.gold_flows(direction)
        .read()
        .select(
            "zone",
            "date",
            F.lit(direction).alias("direction"),
            F.col(neighbour_col).alias("flow_zone"),
            "ingestion_timestamp",
            F.col(mwh_col).alias("mwh"),
            "zone_name",
            F.col(f"{neighbour_col}_name").alias("flow_zone_name"),
        )
        for direction, (neighbour_col, mwh_col) in GOLD_FLOW_COLUMNS.items()
    )
    return imports.union(exports)


def _store_and_read(
    spark: SparkSession, data_dir: str, direction: str, zones: Zones
) -> DataFrame:
    lake = Lake.fresh(spark)
    flows = get_latest_flows(read_input(spark, data_dir, "flow_readings"))
    store_flow_report(
        flows, read_input(spark, data_dir, "zone_lookup"), lake, direction, zones
    )
    return lake.gold_flows(direction).read()


def daily_imports(spark: SparkSession, data_dir: str, zones: Zones = None) -> DataFrame:
    """Write and return imported MWh per zone, neighbour, day and fetch."""
    return _store_and_read(spark, data_dir, "import", zones)


def daily_exports(spark: SparkSession, data_dir: str, zones: Zones = None) -> DataFrame:
    """Write and return exported MWh per zone, neighbour, day and fetch."""
    return _store_and_read(spark, data_dir, "export", zones)


def daily_relative_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each source's percentage of generation, per zone, day and fetch."""
    lake = Lake.fresh(spark)
    mix = get_latest_mix(read_input(spark, data_dir, "mix_readings"))
    store_relative_mix(mix, read_input(spark, data_dir, "zone_lookup"), lake)
    return lake.gold_relative_mix().read()


def daily_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the MWh by source used to compute the relative mix, per zone, day and fetch."""
    return daily.sum_daily_generation(
        get_latest_mix(read_input(spark, data_dir, "mix_readings"))
    )


def whole_day_relative_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source shares with one row per zone and day, aggregated across fetches."""
    mix = get_latest_mix(read_input(spark, data_dir, "mix_readings"))
    return daily.relative_mix(
        mix, read_input(spark, data_dir, "zone_lookup"), whole_day=True
    )


def gold_incremental_refresh(
    spark: SparkSession, data_dir: str, since: datetime = LAST_REFRESH
) -> DataFrame:
    """Write daily flows from rows ingested before `since`, then refresh dates with newer rows."""
    lake = Lake.fresh(spark)
    readings = read_input(spark, data_dir, "flow_readings")
    initial_flows = get_latest_flows(
        readings.filter(F.col("ingestion_timestamp") < since)
    )
    store_flow_reports(initial_flows, lake.zone_names().read(), lake)
    refreshed_dates = refresh_flow_reports(readings, since, lake)
    gold_flows = read_flow_reports(lake).drop("zone_name", "flow_zone_name")
    return gold_flows.withColumn(
        "refreshed", is_in_dates(F.col("date"), refreshed_dates)
    )
