"""Low-cost approximate flow statistics, computed with mergeable sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.functions.times import utc_date
from gridlake.operators.borders import BORDER_KEY
from gridlake.operators.latest import get_latest_flows, filter_with_zone_and_time
from gridlake.schemas import FLOWS
from gridlake.sources.inputs import read_input

QUANTILES = {"p50_mw": 0.5, "p95_mw": 0.95, "p99_mw": 0.99}


def estimate_quantiles(flow_readings: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate flow quantiles per zone and direction, and grid-wide per direction (null zone).

    Each estimate is an observed value with a relative rank error of at most about `1 / accuracy`.
    """
    grouping_sets = [["zone", "direction"], ["direction"]]
    approx_quantiles = F.percentile_approx(
        "power_mw", list(QUANTILES.values()), accuracy
    )
    return (
        get_latest_flows(filter_with_zone_and_time(flow_readings))
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            F.count("*").alias("readings"),
            F.max("power_mw").alias("max_mw"),
            *(
                approx_quantiles[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ),
        )
    )


def estimate_distinct_keys(
    flow_readings: DataFrame, log2_buckets: int = 14
) -> DataFrame:
    """Count rows and estimate distinct keys and borders at the `day`, `month` and `all` levels.

    HyperLogLog sketches are built once per day and merged for the longer periods. The default
    sketch size has a standard error under one percent. Row counts are exact.
    """
    daily_sketches = (
        filter_with_zone_and_time(flow_readings)
        .groupBy(utc_date("datetime").alias("day"))
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg(F.xxhash64(*FLOWS.key), log2_buckets).alias("keys"),
            F.hll_sketch_agg(F.xxhash64(*BORDER_KEY), log2_buckets).alias("borders"),
        )
    )
    periods = F.map_from_arrays(
        F.lit(["day", "month", "all"]),
        F.array("day", F.trunc("day", "month"), F.lit(None)),
    )
    return (
        daily_sketches.select("*", F.explode(periods).alias("level", "period_start"))
        .groupBy("level", "period_start")
        .agg(
            F.sum("rows").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("keys")).alias("approx_keys"),
            F.hll_sketch_estimate(F.hll_union_agg("borders")).alias("approx_borders"),
        )
    )


def flow_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate p50, p95 and p99 of hourly flows, per zone and for the whole grid."""
    return estimate_quantiles(read_input(spark, data_dir, "flow_readings"))


def distinct_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row and distinct key counts in the appended flows to find compaction candidates."""
    return estimate_distinct_keys(read_input(spark, data_dir, "flow_readings"))
