"""Deduplicate records by keeping the latest version of each key.

Rows not yet partitioned by key are reduced before the shuffle to one per key and task. Large
tables of readings have too many distinct keys for that and are shuffled first; each task then holds
one row per key, however many versions it reads. Null keys compare equal, and tied rows must be
exact duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlake.functions.times import is_whole_hour
from gridlake.operators.sizing import repartition_if_large
from gridlake.schemas import FLOWS, MIX


def keep_latest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the latest row for each key, ranked by `order` descending.

    Spark optimizes the rank filter into a window group limit, which it applies before the shuffle.
    """
    latest_first = Window.partitionBy(*keys).orderBy(*map(F.desc, order))
    ranked_df = df.withColumn("_rank", F.row_number().over(latest_first))
    return ranked_df.filter("_rank = 1").drop("_rank")


def summarize_versions(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    untouched: Column | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Like `keep_latest`, but also add `aggregates` computed over all versions of each key.

    Keys for which the aggregate `untouched` is true keep all their rows. A single task sorts all
    versions of a key, so reduce heavily skewed keys beforehand.
    """
    latest_first = Window.partitionBy(*keys).orderBy(*map(F.desc, order))
    full_window = latest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    should_keep = F.row_number().over(latest_first) == 1
    if untouched is not None:
        should_keep |= untouched.over(full_window)
    summary_cols = {name: expr.over(full_window) for name, expr in aggregates.items()}
    return (
        df.withColumns({**summary_cols, "_stays": should_keep})
        .filter("_stays")
        .drop("_stays")
    )


def get_latest_mix(readings_df: DataFrame) -> DataFrame:
    """Return the most recently ingested generation reading per zone and timestamp."""
    return _get_latest_ingested(readings_df, MIX.key)


def get_latest_flows(readings_df: DataFrame) -> DataFrame:
    """Return the most recently ingested flow per zone, timestamp, direction and neighbour."""
    return _get_latest_ingested(readings_df, FLOWS.key)


def _get_latest_ingested(readings_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate with `max_by` per column, avoiding a sort if only numeric values are used."""
    value_cols = [name for name in readings_df.columns if name not in keys]
    agg_exprs = [
        F.expr(f"max_by(`{name}`, ingestion_timestamp) AS `{name}`")
        for name in value_cols
    ]
    return repartition_if_large(readings_df, keys).groupBy(*keys).agg(*agg_exprs)


def filter_with_zone_and_time(readings_df: DataFrame) -> DataFrame:
    """Keep readings with a non-null zone and timestamp."""
    return readings_df.filter("zone IS NOT NULL AND datetime IS NOT NULL")


def filter_whole_hours(readings_df: DataFrame) -> DataFrame:
    """Keep readings with a non-null zone and a timestamp exactly on the hour."""
    return filter_with_zone_and_time(readings_df).filter(is_whole_hour("datetime"))
