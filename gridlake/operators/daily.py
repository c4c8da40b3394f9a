"""Daily Gold aggregates, computed from the latest hourly records.

Each value is the mean MW over its hour, so MWh is a plain sum, with no adjustment for missing
hours or finer granularity. By default, each day has one partial row per ingestion that supplied
some of its hours; `whole_day` returns a single row with the latest ingestion timestamp instead.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.functions.energy import generation, main_source, percentage, sum_or_zero
from gridlake.functions.times import utc_date
from gridlake.operators.names import with_zone_names
from gridlake.schemas import (
    DIRECTIONS,
    GOLD_FLOW_COLUMNS,
    GOLD_FLOWS,
    GOLD_RELATIVE_MIX,
    SOURCES,
)

Zones = Collection[str] | str | None


def is_in_zones(zones: Zones) -> Column:
    """Return whether `zone` is in `zones`. `None` matches every zone, including null."""
    if zones is None:
        return F.lit(True)
    zone_codes = [zones] if isinstance(zones, str) else list(zones)
    return F.col("zone").isNotNull() & F.col("zone").isin(zone_codes)


def select_flows(flows_df: DataFrame, direction: str, zones: Zones = None) -> DataFrame:
    """Return the flows reported by `zones` in the given direction."""
    if direction not in DIRECTIONS:
        raise ValueError(f"direction must be 'import' or 'export', not {direction!r}")
    return flows_df.filter(is_in_zones(zones) & (F.col("direction") == direction))


def _aggregate_daily(
    df: DataFrame, keys: Sequence[str], agg_exprs: Sequence[Column], whole_day: bool
) -> DataFrame:
    dated_df = df.withColumn("date", utc_date("datetime"))
    if whole_day:
        latest_ingestion = F.max("ingestion_timestamp").alias("ingestion_timestamp")
        return dated_df.groupBy("zone", "date", *keys).agg(latest_ingestion, *agg_exprs)
    return dated_df.groupBy("zone", "date", *keys, "ingestion_timestamp").agg(
        *agg_exprs
    )


def flow_report(
    flows_df: DataFrame,
    lookup_df: DataFrame,
    direction: str,
    zones: Zones = None,
    *,
    whole_day: bool = False,
) -> DataFrame:
    """Return daily imported or exported MWh per zone and neighbour, with zone names.

    Amounts are gross: flows in the opposite direction are not subtracted.
    """
    filtered_df = select_flows(flows_df, direction, zones)
    neighbour_col, amount_col = GOLD_FLOW_COLUMNS[direction]
    filtered_df = filtered_df.withColumnRenamed("flow_zone", neighbour_col)
    daily_df = _aggregate_daily(
        filtered_df,
        [neighbour_col],
        [sum_or_zero("power_mw").alias(amount_col)],
        whole_day,
    )
    return with_zone_names(daily_df, lookup_df, neighbour_col, "zone").select(
        *GOLD_FLOWS[direction].names
    )


def sum_daily_generation(mix_df: DataFrame, *, whole_day: bool = False) -> DataFrame:
    """Return daily MWh per source and in total, with the number of readings."""
    agg_exprs = [sum_or_zero(source).alias(source) for source in SOURCES]
    daily_df = _aggregate_daily(
        mix_df, [], [*agg_exprs, F.count("*").alias("readings")], whole_day
    )
    return daily_df.select(
        "zone",
        "date",
        "ingestion_timestamp",
        *SOURCES,
        generation().alias("total_mw"),
        "readings",
    )


def relative_mix(
    mix_df: DataFrame, lookup_df: DataFrame, *, whole_day: bool = False
) -> DataFrame:
    """Return each source's percentage of daily generation, or null on days with no generation.

    With `whole_day`, the result also includes `main_source`.
    """
    daily_df = with_zone_names(
        sum_daily_generation(mix_df, whole_day=whole_day), lookup_df, "zone"
    )
    daily_df = daily_df.withColumns(
        {f"{source}_pct": percentage(source, "total_mw") for source in SOURCES}
    )
    if not whole_day:
        return daily_df.select(*GOLD_RELATIVE_MIX.names)
    top_source = F.when(F.col("total_mw") != 0, main_source())
    return daily_df.select(*GOLD_RELATIVE_MIX.names, top_source.alias("main_source"))
