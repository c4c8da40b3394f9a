"""Batch ETL entry points: a full run, and a replay from Bronze that fetches nothing.

Every step is idempotent: it either skips data already stored or overwrites whole date partitions.
After an interruption, rerunning the same function completes the work without duplicates.
"""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.functions.energy import generation, unpivot_sources
from gridlake.operators.daily import Zones, is_in_zones
from gridlake.plans.etl.gate import publish_silver
from gridlake.plans.etl.gold import read_flow_reports
from gridlake.plans.etl.landing import land
from gridlake.plans.etl.silver import build_silver
from gridlake.plans.etl.zones import store_zone_names
from gridlake.runtime import run_concurrently
from gridlake.schemas import DATE_PARTS, FLOWS, MIX, SIGNALS, ZONE_LISTING, Signal
from gridlake.sources.inputs import read_input, read_payloads, read_responses
from gridlake.sources.lake import Lake
from gridlake.sources.tables import WriteReport


def run(
    lake: Lake,
    responses: DataFrame,
    zones: Zones = None,
    *,
    strict: bool = False,
    checked: bool = False,
) -> list[WriteReport]:
    """Process provider responses through to Gold and return write reports for the five tables.

    Args:
        lake: The data root.
        responses: A response log, or the result of `fetch`.
        zones: Land only the responses for these zones. The tables are always rebuilt from all
            of Bronze, because their partitions are shared across zones.
        strict: Fail on a rejected response or a malformed timestamp instead of quarantining it.
        checked: Exclude the zone-days that fail `publish_checked` from Gold.
    """
    ingest(lake, responses, zones, strict=strict)
    return replay(lake, strict=strict, checked=checked)


def ingest(
    lake: Lake,
    responses: DataFrame,
    zones: Zones = None,
    *,
    skip_landed: bool = True,
    strict: bool = False,
) -> None:
    """Land history responses in Bronze and store the listed zone names (first stage of `run`)."""
    selected_responses = responses.filter(
        is_in_zones(zones) | (F.col("signal") == ZONE_LISTING)
    )
    run_concurrently(
        lake.spark,
        partial(land, selected_responses, lake, skip_landed=skip_landed, strict=strict),
        partial(store_zone_names, selected_responses, lake),
    )


def replay(
    lake: Lake,
    archive: Mapping[Signal, DataFrame] | None = None,
    *,
    strict: bool = False,
    checked: bool = False,
) -> list[WriteReport]:
    """Rebuild the two Silver and three Gold tables from retained Bronze and the zone lookup.

    `archive` provides the payloads for signals whose Bronze is stored as a table instead of files.
    """

    def rebuild_signal(signal: Signal) -> list[WriteReport]:
        payloads = (
            archive[signal] if signal in (archive or {}) else lake.bronze(signal).read()
        )
        gold_reports = []

        def build_gold() -> None:
            gold_reports.extend(publish_silver(lake, signal, checked=checked))

        silver_report = build_silver(
            payloads, lake, signal, strict=strict, afterwards=build_gold
        )
        return [silver_report, *gold_reports]

    lake.zone_names().recover()
    mix_reports, flow_reports = run_concurrently(
        lake.spark, partial(rebuild_signal, MIX), partial(rebuild_signal, FLOWS)
    )
    return mix_reports + flow_reports


def gold_figures(lake: Lake) -> DataFrame:
    """Union the three Gold tables in long format, with `report`, `item` and `amount` columns."""
    common_cols = ("zone", "date", "ingestion_timestamp")
    flows = read_flow_reports(lake).select(
        F.concat("direction", F.lit("s")), *common_cols, "flow_zone", "mwh", "zone_name"
    )
    shares = unpivot_sources(amount=lambda source: F.col(f"{source}_pct"))
    mix = (
        lake.gold_relative_mix()
        .read()
        .select(F.lit("relative_mix"), *common_cols, shares, "zone_name")
    )
    return flows.union(mix).toDF("report", *common_cols, "item", "amount", "zone_name")


def stored_totals(lake: Lake) -> DataFrame:
    """Return row counts and MWh per table, zone and date, for reconciliation across layers."""
    null_name = F.lit(None).cast("string")
    null_amount = F.lit(None).cast("double")
    silver_date = F.make_date(*DATE_PARTS)
    gold_date = F.col("date")
    name_col = F.col("zone_name")

    def align_schema(
        df: DataFrame, table_name: Column, day: Column, mwh: Column, zone_name: Column
    ):
        columns = ("table_name", "zone", "date", "mwh", "zone_name")
        return df.select(table_name, "zone", day, mwh, zone_name).toDF(*columns)

    gold_table_name = F.format_string("gold_%ss", "direction")
    mix = lake.silver(MIX).read()
    flows = lake.silver(FLOWS).read()
    shares = lake.gold_relative_mix().read()
    tables = [
        align_schema(mix, F.lit("silver_mix"), silver_date, generation(), null_name),
        align_schema(
            flows, F.lit("silver_flows"), silver_date, F.col("power_mw"), null_name
        ),
        align_schema(
            read_flow_reports(lake), gold_table_name, gold_date, F.col("mwh"), name_col
        ),
        align_schema(
            shares, F.lit("gold_relative_mix"), gold_date, null_amount, name_col
        ),
    ]
    return (
        reduce(DataFrame.union, tables)
        .groupBy("table_name", "zone", "date", "zone_name")
        .agg(F.count("*").alias("row_count"), F.sum("mwh").alias("mwh"))
        .select("table_name", "zone", "date", "row_count", "mwh", "zone_name")
    )


def etl_full_run(spark: SparkSession, data_dir: str, zones: Zones = None) -> DataFrame:
    """Run the full ETL on the response log and return the stored Gold metrics."""
    lake = Lake.fresh(spark)
    run(lake, read_responses(spark, data_dir), zones)
    return gold_figures(lake)


def replay_from_bronze(
    spark: SparkSession, data_dir: str, replays: int = 2
) -> DataFrame:
    """Replay the payload tables into one lake and return its totals. Replays are idempotent."""
    lake = Lake.fresh(spark)
    lake.zone_names().replace(read_input(spark, data_dir, "zone_lookup"))
    archive = {signal: read_payloads(spark, data_dir, signal) for signal in SIGNALS}
    for _ in range(replays):
        replay(lake, archive)
    return stored_totals(lake)
