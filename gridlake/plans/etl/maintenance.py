"""Lake maintenance: reload a zone, compact Silver and find Bronze payloads to archive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.functions.energy import generation
from gridlake.functions.times import utc_date
from gridlake.operators import history
from gridlake.operators.daily import is_in_zones
from gridlake.operators.groups import collect_distinct_dates, join_group_summary
from gridlake.operators.latest import keep_latest
from gridlake.plans.defaults import HOME_ZONE
from gridlake.plans.etl.silver import ValidatedEntries, append_readings, load_readings
from gridlake.runtime import materialize, releasing_scratch, run_concurrently
from gridlake.schemas import DATE_PARTS, FLOWS, MIX, Signal
from gridlake.sources.inputs import read_input
from gridlake.sources.lake import Lake
from gridlake.sources.tables import Dates


@releasing_scratch()
def reload_zone(payloads: DataFrame, lake: Lake, signal: Signal, zone: str) -> Dates:
    """Overwrite `zone`'s Silver rows on the dates its payloads cover, regardless of ingestion time.

    Returns those dates. Other zones' rows in the same partitions are preserved, and entries
    without a `datetime` are excluded.
    """
    table = lake.silver_with_lineage(signal)
    entries = ValidatedEntries(payloads.filter(is_in_zones(zone)), signal)
    reloaded_rows = history.deduplicate_versions(
        entries.versions.filter("datetime IS NOT NULL"), signal
    )
    reloaded_rows = materialize(reloaded_rows.withColumn("action", F.lit("reloaded")))
    dates = table.dates_of(reloaded_rows)
    other_zone_rows = table.read_for_rewrite(dates).filter(~is_in_zones(zone))
    run_concurrently(
        lake.spark,
        partial(table.rewrite, other_zone_rows.unionByName(reloaded_rows)),
        partial(entries.quarantine, lake, any_sound=bool(dates)),
    )
    return dates


def compact(lake: Lake, signal: Signal, dates: Dates | None = None) -> DataFrame:
    """Remove duplicate and superseded rows appended to Silver, for `dates` (`None` for all).

    Returns `rows_before`, `copies_removed` and `superseded_removed` per `date`. The counts are
    computed from the keys alone, and only dates with rows to remove are then read in full.
    """
    table = lake.silver_with_lineage(signal)
    date_col = utc_date("datetime").alias("date")
    version_counts = (
        table.read_for_rewrite(dates)
        .groupBy(*signal.key, "ingestion_timestamp")
        .count()
    )
    key_counts = version_counts.groupBy(*signal.key).agg(
        F.sum("count").alias("stored"), F.count("*").alias("versions")
    )
    audit = materialize(
        key_counts.groupBy(date_col).agg(
            F.sum("stored").alias("rows_before"),
            F.sum(F.col("stored") - F.col("versions")).alias("copies_removed"),
            F.sum(F.col("versions") - 1).alias("superseded_removed"),
        )
    )
    if dates_to_compact := collect_distinct_dates(
        audit.filter("copies_removed + superseded_removed > 0"), audit.date
    ):
        table.rewrite(
            keep_latest(table.read(dates_to_compact), signal.key, history.FETCH_ORDER)
        )
    return audit


def payload_lineage(mix_payloads: DataFrame) -> DataFrame:
    """Count each payload's entries that are current in Silver, superseded or rejected.

    A payload with no current entries is `archivable`: a replay without it produces the same Silver.
    """
    # Spark does not prune the fields of an exploded array, so project them before exploding.
    timestamp_cols = (
        F.col("history")[name].alias(name) for name in ("datetime", "updatedAt")
    )
    entries = history.explode_history(
        mix_payloads.withColumn("history", F.arrays_zip(*timestamp_cols))
    )
    is_valid = F.col("reason").isNull()
    valid_entries = entries.filter(is_valid).select(*MIX.key, *history.FETCH_ORDER)
    latest_entries = keep_latest(valid_entries, MIX.key, history.FETCH_ORDER)
    entry_states = entries.select(
        "arrival.payload_id",
        "zone",
        F.when(is_valid, "sound").otherwise("rejected").alias("state"),
    ).union(latest_entries.select("arrival.payload_id", "zone", F.lit("winning")))
    latest_count, valid_count, rejected_count = (
        F.count_if(F.col("state") == state)
        for state in ("winning", "sound", "rejected")
    )
    return entry_states.groupBy("payload_id", "zone").agg(
        latest_count.alias("winning"),
        (valid_count - latest_count).alias("superseded"),
        rejected_count.alias("rejected"),
        (latest_count == 0).alias("archivable"),
    )


def zone_reload(spark: SparkSession, data_dir: str, zone: str = HOME_ZONE) -> DataFrame:
    """Reload one zone's stored mix readings from its payloads and return totals per zone-day."""
    lake = Lake.fresh(spark)
    load_readings(read_input(spark, data_dir, "mix_readings"), lake, MIX)
    reload_zone(read_input(spark, data_dir, "mix_payloads"), lake, MIX, zone)
    silver_mix = lake.silver_with_lineage(MIX).read()
    return silver_mix.groupBy("zone", F.make_date(*DATE_PARTS).alias("date")).agg(
        F.count("*").alias("row_count"),
        F.sum(generation()).alias("generation_mwh"),
        F.max("ingestion_timestamp").alias("last_ingestion"),
        F.max(F.col("action").eqNullSafe("reloaded")).alias("reloaded"),
    )


def silver_flows_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append flow readings to Silver, compact them and return a row count audit per date."""
    lake = Lake.fresh(spark)
    append_readings(read_input(spark, data_dir, "flow_readings"), lake, FLOWS)
    audit = compact(lake, FLOWS)
    by_date = lake.silver(FLOWS).read().groupBy(F.make_date(*DATE_PARTS).alias("date"))
    totals_after = by_date.agg(
        F.count("*").alias("rows_after"), F.sum("power_mw").alias("mwh_after")
    )
    return join_group_summary(audit, totals_after, ["date"])


def bronze_payload_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each mix payload's contribution to Silver and whether it can be archived."""
    return payload_lineage(read_input(spark, data_dir, "mix_payloads"))
