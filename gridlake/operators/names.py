"""Extract zone names from the provider's listings and join them to reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.functions.documents import JSON_OBJECT_TYPE, as_string, extract_json_value
from gridlake.operators.latest import keep_latest
from gridlake.operators.triage import accepted
from gridlake.schemas import ZONE_LISTING

LISTING_ORDER = ("fetched_at", "response_id")


def extract_zone_names(responses_df: DataFrame) -> DataFrame:
    """Return one row per zone code in each accepted listing. Non-string names become null."""
    entries_df = accepted(responses_df, ZONE_LISTING).select(
        F.explode(extract_json_value(F.col("parsed"), kind=JSON_OBJECT_TYPE)).alias(
            "zone", "details"
        ),
        *LISTING_ORDER,
    )
    zone_name = as_string(F.try_variant_get("details", "$.zoneName", "variant"))
    return entries_df.select("zone", zone_name.alias("zoneName"), *LISTING_ORDER)


def get_latest_zone_names(zone_names_df: DataFrame) -> DataFrame:
    """Return each zone's record from the latest listing that includes it."""
    return keep_latest(zone_names_df, ["zone"], LISTING_ORDER)


def with_zone_names(
    df: DataFrame, lookup_df: DataFrame, *code_columns: str
) -> DataFrame:
    """Add `<column>_name` for each zone code column, or null if the lookup has no match.

    The lookup grows with the grid, so there is no broadcast hint. Spark broadcasts it while it is
    below the session's threshold, and otherwise shuffles and splits skewed zones across tasks.
    """
    for column in code_columns:
        names_df = lookup_df.select(
            F.col("zone").alias("_code"), F.col("zoneName").alias(f"{column}_name")
        )
        df = df.join(names_df, F.col(column) == F.col("_code"), "left").drop("_code")
    return df
