"""Detect and repair date partitions where a table's Parquet mirror is out of sync.

A lake with two formats writes the main table first and the Parquet mirror second. No transaction
spans both writes, so an interrupted run leaves them inconsistent. The main table is the source of
truth.
"""

from datetime import date, datetime
from functools import partial
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.functions.energy import generation, null_to_zero, sum_or_zero
from gridlake.functions.times import utc_date
from gridlake.operators.groups import collect_distinct_dates, join_group_summary
from gridlake.operators.sizing import repartition_by_keys, estimate_task_count
from gridlake.plans.defaults import LAST_REFRESH
from gridlake.plans.etl.silver import to_silver, load_readings
from gridlake.runtime import materialize, run_concurrently
from gridlake.schemas import DATE_PARTS, MIX, SIGNALS, Signal
from gridlake.sources.inputs import read_readings
from gridlake.sources.lake import Lake
from gridlake.sources.tables import Table

# Maximum number of zone-day hashes to broadcast.
_BROADCAST_ZONE_DAYS = 1_000_000


def silver_replicas(lake: Lake, signal: Signal) -> list[Table]:
    """Return a signal's main Silver table and its Parquet mirror."""
    if not lake.mirror_format:
        raise ValueError("The lake keeps its tables in one format only.")
    return lake.silver_with_lineage(signal).copies()


def compare_replicas(lake: Lake, signal: Signal) -> DataFrame:
    """Compare the mirror with the main table and count keys by match status for each `date`.

    The counts are `missing_rows`, `changed_rows`, `equal_rows` and `extra_rows` (mirror only).
    Both tables are fully scanned, but full rows are shuffled only for zone-days whose checksums
    differ. For the rest, only the keys are counted.
    """
    zone_day_hash = F.xxhash64("zone", utc_date("datetime"))
    main, mirror = (
        table.read().drop(*DATE_PARTS) for table in silver_replicas(lake, signal)
    )
    both = main.withColumn("is_main", F.lit(True)).union(
        mirror.withColumn("is_main", F.lit(False))
    )
    mismatches = materialize(
        _find_checksum_mismatches(both, zone_day_hash.alias("zone_day"))
    )
    if mismatches.count() <= _BROADCAST_ZONE_DAYS:
        mismatches = F.broadcast(mismatches)
    join_condition = zone_day_hash == F.col("zone_day")

    compared_keys = _key_states(
        _repartition_by_series_day(
            both.join(mismatches, join_condition, "left_semi"), signal
        ),
        signal,
    )
    matching_keys = _repartition_by_series_day(
        main.join(mismatches, join_condition, "left_anti").select(*signal.key), signal
    )
    key_states = compared_keys.unionByName(
        matching_keys.distinct().withColumn("state", F.lit("equal"))
    )
    counts = (
        F.count_if(F.col("state") == name).alias(f"{name}_rows")
        for name in ("missing", "changed", "equal", "extra")
    )
    return key_states.groupBy("date").agg(*counts)


def _find_checksum_mismatches(both: DataFrame, group_key: Column) -> DataFrame:
    """Return the groups whose row count or sum of 128-bit row hashes differs between replicas."""
    column_names = both.drop("is_main").columns
    # xxhash64 skips nulls, so hash null flags too. JSON encoding captures nulls inside `arrival`.
    values = [
        F.to_json(name) if name == "arrival" else F.col(name) for name in column_names
    ]
    null_flags = [F.isnull(name) for name in column_names]
    hashes = {
        f"hash_{seed}": F.xxhash64(F.lit(seed), *null_flags, *values)
        for seed in range(2)
    }
    # Sum the hashes as 32-bit halves to avoid overflow.
    hash_halves = [
        F.shiftright(h, bits).bitwiseAND(2**32 - 1) for h in hashes for bits in (0, 32)
    ]
    sign = F.when(F.col("is_main"), 1).otherwise(-1)
    has_mismatch = F.greatest(
        *(F.sum(sign * term) != 0 for term in (F.lit(1), *hash_halves))
    )
    groups = (
        both.withColumns(hashes).groupBy(group_key).agg(has_mismatch.alias("differs"))
    )
    return groups.filter("differs").drop("differs")


def _repartition_by_series_day(df: DataFrame, signal: Signal) -> DataFrame:
    """Add `date` and repartition by date and series so that the shuffle data compresses well."""
    series_keys = [name for name in signal.key if name != "datetime"]
    return repartition_by_keys(
        df.withColumn("date", utc_date("datetime")), ["date", *series_keys]
    )


def _key_states(both: DataFrame, signal: Signal) -> DataFrame:
    """Determine each key's `state` by comparing all columns of its rows across the replicas."""
    row_counts = both.groupBy(both.drop("is_main").columns).agg(
        F.count_if("is_main").alias("in_main"),
        F.count_if(~F.col("is_main")).alias("in_mirror"),
    )
    state = (
        F.when(F.sum("in_mirror") == 0, "missing")
        .when(F.sum("in_main") == 0, "extra")
        .when(F.bool_or(F.col("in_main") != F.col("in_mirror")), "changed")
        .otherwise("equal")
    )
    return row_counts.groupBy("date", *signal.key).agg(state.alias("state"))


def repair_mirror(lake: Lake, signal: Signal) -> DataFrame:
    """Copy out-of-sync dates from the main table. Return the comparison with a `repaired` flag."""
    main, mirror = silver_replicas(lake, signal)
    lake.silver_with_lineage(signal).recover()
    has_mismatch = F.expr("missing_rows + changed_rows + extra_rows > 0")
    comparison = materialize(
        compare_replicas(lake, signal).withColumn("repaired", has_mismatch)
    )
    dates = collect_distinct_dates(comparison.filter("repaired"), F.col("date"))
    _copy_dates(main, mirror, dates)
    return comparison


def _copy_dates(source: Table, target: Table, dates: list[date | None]) -> None:
    """Copy dates in batches to keep each task's sort small. Source files are already clustered."""
    parallelism = source.spark.sparkContext.defaultParallelism
    num_batches = min(
        len(dates),
        ceil((estimate_task_count(source.read(dates)) or parallelism) / parallelism),
    )
    for batch in (dates[offset::num_batches] for offset in range(num_batches)):
        target.replace(source.read(batch), batch, clustered=True)


def silver_mirror_sync(
    spark: SparkSession,
    data_dir: str,
    main_format: str = "orc",
    since: datetime = LAST_REFRESH,
) -> DataFrame:
    """Simulate a Silver mirror that missed readings ingested from `since` onward, then repair it.

    Set `main_format` to `delta` if the session has the Delta connector. ORC needs no connector.
    """
    lake = Lake.fresh(spark, main_format)

    def simulate_failure_and_repair(signal: Signal) -> DataFrame:
        readings = read_readings(spark, data_dir, signal)
        load_readings(
            readings.filter(F.col("ingestion_timestamp") < since), lake, signal
        )
        main, mirror = silver_replicas(lake, signal)
        main.replace(to_silver(readings, signal), derived_from=readings, clustered=True)
        comparison = repair_mirror(lake, signal).drop("extra_rows")

        mwh = generation() if signal == MIX else F.col("power_mw")
        by_date = mirror.read().groupBy(utc_date("datetime").alias("date"))
        totals_after = by_date.agg(
            F.count("*").alias("mirror_rows"), sum_or_zero(mwh).alias("mirror_mwh")
        )
        report = join_group_summary(comparison, totals_after, ["date"]).select(
            F.lit(signal.name).alias("signal"), "*"
        )
        return report.withColumns(
            {name: null_to_zero(name) for name in ("mirror_rows", "mirror_mwh")}
        )

    mix, flows = run_concurrently(
        spark, *(partial(simulate_failure_and_repair, signal) for signal in SIGNALS)
    )
    return mix.union(flows)
