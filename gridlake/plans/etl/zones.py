"""Maintain the zone name lookup table, so replays can run without calling the provider."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.operators.latest import keep_latest
from gridlake.operators.names import (
    LISTING_ORDER,
    extract_zone_names,
    get_latest_zone_names,
)
from gridlake.runtime import materialize
from gridlake.sources.inputs import read_input
from gridlake.sources.lake import Lake
from gridlake.sources.tables import WriteReport


def store_zone_names(responses: DataFrame, lake: Lake) -> WriteReport:
    """Store each zone's name from its latest listing, even if that name is null."""
    table = lake.zone_names()
    listings = extract_zone_names(responses)
    existing = table.read_for_rewrite()
    if not table.exists():
        return table.replace(get_latest_zone_names(listings), derived_from=listings)
    return table.rewrite(get_latest_zone_names(existing.unionByName(listings)))


def upsert_zone_names(responses: DataFrame, lake: Lake) -> DataFrame:
    """Upsert zones into the lookup, never overwriting a name with null, and return the result.

    `action` is `inserted`, `renamed` or `kept`, and `previous_name` is the name before the merge.
    """
    table = lake.zone_names()
    listings = extract_zone_names(responses).withColumn(
        "has_name", F.col("zoneName").isNotNull()
    )
    incoming = keep_latest(listings, ["zone"], ["has_name", *LISTING_ORDER])

    entry = F.struct("zoneName", *LISTING_ORDER)
    joined = table.read_for_rewrite().select("zone", entry.alias("old"))
    joined = joined.join(incoming.select("zone", entry.alias("new")), "zone", "full")
    old, new = F.col("old"), F.col("new")
    resolved = F.when(old.isNull() | new["zoneName"].isNotNull(), new).otherwise(old)
    action = (
        F.when(old.isNull(), "inserted")
        .when(resolved["zoneName"].eqNullSafe(old["zoneName"]), "kept")
        .otherwise("renamed")
    )
    merged = materialize(
        joined.select(
            "zone",
            F.inline(F.array(resolved)),
            old["zoneName"].alias("previous_name"),
            action.alias("action"),
        )
    )
    table.rewrite(merged)
    return merged.drop(*LISTING_ORDER)


def zone_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the name lookup from the logged zone listings and return the stored rows."""
    lake = Lake.fresh(spark)
    store_zone_names(read_input(spark, data_dir, "api_responses"), lake)
    return lake.zone_names().read().select("zone", "zoneName")


def zone_lookup_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the logged listings into the existing lookup and return each zone's merge action."""
    lake = Lake.fresh(spark)
    lake.zone_names().replace(read_input(spark, data_dir, "zone_lookup"))
    return upsert_zone_names(read_input(spark, data_dir, "api_responses"), lake)
