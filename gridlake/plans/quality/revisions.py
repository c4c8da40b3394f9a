"""Revision analysis: as-of snapshots, change history, stale overwrites and estimate errors."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.functions.energy import (
    generation,
    is_metered,
    unpivot_sources,
    sum_or_zero,
)
from gridlake.functions.times import add_hours, utc_date
from gridlake.operators.groups import join_group_summary
from gridlake.operators.latest import get_latest_flows, filter_with_zone_and_time
from gridlake.operators.series import with_episodes
from gridlake.plans.defaults import AUDITED_AT
from gridlake.schemas import FLOWS, MIX, SOURCES
from gridlake.sources.inputs import read_input


def get_generation_as_of(mix_readings: DataFrame, instant: datetime) -> DataFrame:
    """Return hourly generation as of `instant`, flagging hours that have changed since."""
    ingested_at = F.col("ingestion_timestamp")
    reading = F.struct(ingested_at, "isEstimated", *SOURCES)
    by_hour = filter_with_zone_and_time(mix_readings).groupBy(*MIX.key)
    versions = by_hour.agg(
        F.max_by(reading, F.when(ingested_at <= instant, ingested_at)).alias("known"),
        F.max_by(F.struct(*SOURCES), ingested_at).alias("today"),
    )
    snapshot = versions.filter("known IS NOT NULL").select(*MIX.key, "known.*", "today")
    return snapshot.withColumn(
        "revised_later", F.struct(*SOURCES) != F.col("today")
    ).drop("today")


def list_revisions(mix_readings: DataFrame) -> DataFrame:
    """Return every version of each hour's generation with its validity interval (SCD Type 2).

    A fetch starts a new version only if `isEstimated` or any of the ten sources has changed.
    """
    order_by = ["ingestion_timestamp"]
    fetches = filter_with_zone_and_time(mix_readings).select(
        *MIX.key, *order_by, "isEstimated", *SOURCES
    )
    versioned = with_episodes(
        fetches, MIX.key, order_by, F.struct("isEstimated", *SOURCES)
    )
    return versioned.groupBy(
        *MIX.key, F.col("episode").cast("int").alias("version")
    ).agg(
        F.min("ingestion_timestamp").alias("valid_from"),
        F.max_by("next_at", "ingestion_timestamp").alias("valid_to"),
        F.count("*").alias("fetches"),
        F.max("isEstimated").alias("isEstimated"),
        F.max(generation()).alias("total_mw"),
    )


def find_stale_overwrites(mix_readings: DataFrame) -> DataFrame:
    """Find hours whose latest fetch has an older `updatedAt` than an earlier fetch."""
    ingested_at = F.col("ingestion_timestamp")
    freshest = F.struct(
        F.col("updatedAt").alias("freshest_updated_at"),
        ingested_at.alias("freshest_ingestion"),
        generation().alias("freshest_total_mw"),
    )
    versions = (
        filter_with_zone_and_time(mix_readings)
        .groupBy(*MIX.key)
        .agg(
            F.max_by("updatedAt", ingested_at).alias("kept_updated_at"),
            F.max(ingested_at).alias("kept_ingestion"),
            F.max_by(generation(), ingested_at).alias("kept_total_mw"),
            F.max(freshest).alias("freshest"),
        )
    )
    flattened = versions.select("*", "freshest.*").drop("freshest")
    return flattened.filter("kept_updated_at < freshest_updated_at")


def measure_withdrawn_flows(flow_readings: DataFrame) -> DataFrame:
    """Sum the daily MWh of flows that are missing from the latest fetch of their hour."""
    readings = filter_with_zone_and_time(flow_readings)
    hour_key = ["zone", "datetime"]
    latest_fetches = readings.groupBy(*hour_key).agg(
        F.max("ingestion_timestamp").alias("newest_fetch")
    )
    is_withdrawn = F.col("ingestion_timestamp") < F.col("newest_fetch")
    return (
        join_group_summary(
            get_latest_flows(readings), latest_fetches.hint("merge"), hour_key
        )
        .groupBy("zone", utc_date("datetime").alias("date"), "direction")
        .agg(
            F.count_if(is_withdrawn).alias("withdrawn_rows"),
            F.sum(F.when(is_withdrawn, F.col("power_mw"))).alias("withdrawn_mwh"),
            F.sum("power_mw").alias("total_mwh"),
        )
        .filter("withdrawn_rows > 0")
    )


def measure_restatements(flow_readings: DataFrame, wait_hours: int) -> DataFrame:
    """Return daily trade totals that changed after a cutoff of `wait_hours` past the end of day.

    `reported_mwh` is the total as of the cutoff. Of the flows in `current_mwh`, `late_flows`
    counts those that arrived after the cutoff and `revised_flows` those whose value has changed.
    """
    ingested_at = F.col("ingestion_timestamp")
    day = utc_date("datetime")
    on_time_ingested_at = F.when(
        utc_date(add_hours(ingested_at, -wait_hours)) <= day, ingested_at
    )
    by_key = filter_with_zone_and_time(flow_readings).groupBy(*FLOWS.key)
    flows = by_key.agg(
        F.max_by("power_mw", on_time_ingested_at).alias("reported_mw"),
        F.max_by("power_mw", ingested_at).alias("current_mw"),
    )
    daily_totals = flows.groupBy("zone", day.alias("date"), "direction").agg(
        sum_or_zero("reported_mw").alias("reported_mwh"),
        F.sum("current_mw").alias("current_mwh"),
        F.count_if(F.col("reported_mw").isNull()).alias("late_flows"),
        F.count_if(F.col("reported_mw") != F.col("current_mw")).alias("revised_flows"),
    )
    return daily_totals.filter("late_flows + revised_flows > 0")


def pair_estimates(mix_readings: DataFrame, **values: Column) -> DataFrame:
    """Pair the first estimate with the final metered value for each hour that was ever estimated.

    Returns the estimate's `estimationMethod`, plus `estimated_<name>` and `metered_<name>` for
    each value. The metered columns are null while the hour's latest fetch is still an estimate.
    """
    ingested_at = F.col("ingestion_timestamp")
    estimated_at = F.when(F.col("isEstimated"), ingested_at)
    pairs = (
        filter_with_zone_and_time(mix_readings)
        .groupBy(*MIX.key)
        .agg(
            F.min(estimated_at).alias("estimated_at"),
            F.min_by("estimationMethod", estimated_at).alias("estimationMethod"),
            *(
                F.min_by(v, estimated_at).alias(f"estimated_{name}")
                for name, v in values.items()
            ),
            *(
                F.max_by(F.when(is_metered(), v), ingested_at).alias(f"metered_{name}")
                for name, v in values.items()
            ),
        )
    )
    return pairs.filter("estimated_at IS NOT NULL").drop("estimated_at")


def score_estimates(mix_readings: DataFrame) -> DataFrame:
    """Compute bias, mean absolute error and root mean squared error per zone, method and source."""
    pairs = pair_estimates(mix_readings, mw=F.struct(*SOURCES))
    error = unpivot_sources(
        error=lambda name: F.col("estimated_mw")[name] - F.col("metered_mw")[name]
    )
    errors = pairs.select("zone", "estimationMethod", error).filter("error IS NOT NULL")
    return errors.groupBy("zone", "estimationMethod", "source").agg(
        F.count("*").alias("pairs"),
        F.avg("error").alias("bias_mw"),
        F.avg(F.abs("error")).alias("mae_mw"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse_mw"),
    )


def mix_as_of(
    spark: SparkSession, data_dir: str, instant: datetime = AUDITED_AT
) -> DataFrame:
    """Return a point-in-time snapshot of hourly generation for auditing a past report."""
    return get_generation_as_of(read_input(spark, data_dir, "mix_readings"), instant)


def mix_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revision history of each hour's generation, collapsing unchanged fetches."""
    return list_revisions(read_input(spark, data_dir, "mix_readings"))


def stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hours where keeping the latest fetch overwrote newer provider data with stale data."""
    return find_stale_overwrites(read_input(spark, data_dir, "mix_readings"))


def withdrawn_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each zone's daily trade volume from flows that the provider silently removed."""
    return measure_withdrawn_flows(read_input(spark, data_dir, "flow_readings"))


def trade_restatements(
    spark: SparkSession, data_dir: str, wait_hours: int = 24
) -> DataFrame:
    """Report daily imports and exports that would need restating if published a day later."""
    return measure_restatements(
        read_input(spark, data_dir, "flow_readings"), wait_hours
    )


def estimate_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the accuracy of the provider's estimation methods against later metered values."""
    return score_estimates(read_input(spark, data_dir, "mix_readings"))
