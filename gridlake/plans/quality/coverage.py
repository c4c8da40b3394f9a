"""Silver completeness checks: missing hours, late-arriving data and unknown zone codes.

The hours present for each zone and day are encoded as a 24-bit mask. The masks are partially
aggregated before the shuffle, so a zone's history is one small row per day when it is sorted.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlake.functions.energy import is_metered, null_to_zero
from gridlake.functions.times import (
    epoch_hour,
    hour_start,
    seconds_between,
    utc_date,
    utc_hour,
)
from gridlake.operators.latest import (
    get_latest_mix,
    filter_with_zone_and_time,
    filter_whole_hours,
)
from gridlake.schemas import FLOWS, MIX
from gridlake.sources.inputs import read_input

LATE_AFTER_MINUTES = 24 * 60


def _hour_bitmask(hour_of_day: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1), hour_of_day)


def find_gaps(readings: DataFrame) -> DataFrame:
    """Return each range of missing whole hours between a zone's consecutive readings."""
    daily_masks = (
        filter_whole_hours(readings)
        .groupBy("zone", F.floor(epoch_hour("datetime") / 24).alias("day"))
        .agg(
            F.bit_or(_hour_bitmask(utc_hour("datetime"))).alias("mask"),
            F.max(epoch_hour("datetime")).alias("last_hour"),
        )
    )
    present_hours = F.filter(
        F.lit(list(range(24))),
        lambda h: _hour_bitmask(h).bitwiseAND(F.col("mask")) != 0,
    )
    daily_hours = daily_masks.select(
        "zone",
        F.transform(present_hours, lambda hour: F.col("day") * 24 + hour).alias(
            "hours"
        ),
        F.lag("last_hour")
        .over(Window.partitionBy("zone").orderBy("day"))
        .alias("carried"),
    )
    hour_pairs = F.arrays_zip(
        F.concat(F.array("carried"), "hours").alias("before"),
        F.col("hours").alias("after"),
    )
    before, after = F.col("before"), F.col("after")
    gaps = daily_hours.select("zone", F.inline(hour_pairs)).filter(after - before > 1)
    return gaps.select(
        "zone",
        hour_start(before + 1).alias("gap_start"),
        hour_start(after - 1).alias("gap_end"),
        (after - before - 1).alias("missing_hours"),
    )


def measure_coverage(mix_readings: DataFrame, flow_readings: DataFrame) -> DataFrame:
    """Count the hours with data per zone and day, from the zone's first date to its last."""
    day = utc_date("datetime").alias("date")
    hour_bit = _hour_bitmask(utc_hour("datetime"))
    mix = get_latest_mix(filter_whole_hours(mix_readings)).select(
        "zone",
        day,
        hour_bit.alias("mix"),
        F.when(F.col("isEstimated"), hour_bit).alias("estimated"),
    )
    flows = filter_whole_hours(flow_readings).select(
        "zone", day, hour_bit.alias("flows")
    )
    daily_masks = (
        mix.unionByName(flows, allowMissingColumns=True)
        .groupBy("zone", "date")
        .agg(*(F.bit_or(mask).alias(mask) for mask in ("mix", "flows", "estimated")))
    )

    # Fill in missing dates by expanding each row up to the zone's next date with data.
    next_day = F.lead("date").over(Window.partitionBy("zone").orderBy("date"))
    date_ranges = daily_masks.withColumn(
        "empty_days", null_to_zero(F.date_diff(next_day, "date") - 1)
    )
    date_spine = date_ranges.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), "empty_days"))
    )

    def count_hours(mask: Column | str) -> Column:
        return null_to_zero(F.when(F.col("offset") == 0, F.bit_count(mask)))

    both_hours = count_hours(F.col("mix").bitwiseAND(F.col("flows")))
    return date_spine.select(
        "zone",
        F.date_add("date", "offset").alias("date"),
        count_hours("mix").alias("mix_hours"),
        count_hours("flows").alias("flow_hours"),
        both_hours.alias("both_hours"),
        count_hours("estimated").alias("estimated_hours"),
        (both_hours == 24).alias("complete"),
    )


def measure_delays(mix_readings: DataFrame) -> DataFrame:
    """Aggregate the latency of each hour's first and first metered reading per zone and day."""
    delay_minutes = seconds_between("datetime", "ingestion_timestamp") / 60
    hourly_delays = (
        filter_with_zone_and_time(mix_readings)
        .groupBy(*MIX.key)
        .agg(
            F.min(delay_minutes).alias("first"),
            F.min(F.when(is_metered(), delay_minutes)).alias("metered"),
        )
    )
    return hourly_delays.groupBy("zone", utc_date("datetime").alias("date")).agg(
        F.count("*").alias("hours"),
        F.count_if(F.col("first") > LATE_AFTER_MINUTES).alias("late_hours"),
        F.count_if(F.col("metered").isNull()).alias("never_metered"),
        F.avg("first").alias("mean_delay_minutes"),
        F.max("first").alias("max_delay_minutes"),
        F.avg("metered").alias("mean_metered_minutes"),
    )


def find_unknown_codes(
    mix_readings: DataFrame, flow_readings: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Find zone codes missing from the lookup and suggest a match by trimming and uppercasing."""

    def unpivot_codes(readings: DataFrame, **role_columns: str) -> DataFrame:
        codes = F.map_from_arrays(
            F.lit(list(role_columns)), F.array(*role_columns.values())
        )
        return readings.select(
            F.explode(codes).alias("role", "code"), "ingestion_timestamp"
        )

    code_usage = (
        unpivot_codes(mix_readings, mix_zone="zone")
        .union(unpivot_codes(flow_readings, flows_zone="zone", neighbour="flow_zone"))
        .filter("code IS NOT NULL")
        .groupBy("role", "code")
        .agg(
            F.count("*").alias("row_count"),
            F.min("ingestion_timestamp").alias("first_seen"),
            F.max("ingestion_timestamp").alias("last_seen"),
        )
    )
    # An anti join would be pushed below the aggregation and process every row of a skewed zone.
    joined = code_usage.join(
        lookup.select("zone"), F.col("code") == F.col("zone"), "left"
    )
    unmatched = joined.filter("zone IS NULL").drop("zone")
    normalized_code = F.translate(F.trim("code"), ascii_lowercase, ascii_uppercase)
    suggestions = lookup.select(F.col("zone").alias("suggested_zone"))
    return unmatched.join(
        suggestions, normalized_code == F.col("suggested_zone"), "left"
    )


def missing_hour_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing hour ranges to backfill for each zone's mix and flows signals."""
    mix, flows = (
        find_gaps(read_input(spark, data_dir, table)).select(
            F.lit(signal).alias("signal"), "*"
        )
        for signal, table in ((MIX.name, "mix_readings"), (FLOWS.name, "flow_readings"))
    )
    return mix.union(flows)


def daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of hours covered per zone and day, including days without data."""
    return measure_coverage(
        read_input(spark, data_dir, "mix_readings"),
        read_input(spark, data_dir, "flow_readings"),
    )


def ingestion_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ingestion latency of generation readings per zone and day."""
    return measure_delays(read_input(spark, data_dir, "mix_readings"))


def unknown_zone_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report Silver zone codes that would have no name in Gold, with suggested corrections."""
    return find_unknown_codes(
        read_input(spark, data_dir, "mix_readings"),
        read_input(spark, data_dir, "flow_readings"),
        read_input(spark, data_dir, "zone_lookup"),
    )
