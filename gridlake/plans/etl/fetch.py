"""Fetch data for multiple zones in parallel and persist the responses."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.errors import DataQualityError
from gridlake.operators.groups import has_rows
from gridlake.operators.names import extract_zone_names
from gridlake.sources import files
from gridlake.sources.inputs import read_input
from gridlake.sources.lake import Lake
from gridlake.sources.provider import (
    PROVIDER_RESPONSE,
    Provider,
    RecordedProvider,
    plan_requests,
    zone_frame,
)


def fetch(
    lake: Lake,
    provider: Provider,
    zones: DataFrame | None = None,
    *,
    run_id: str | None = None,
    stamp: datetime | None = None,
) -> DataFrame:
    """Fetch the zone listing and the mix and flow history of `zones`; return the stored responses.

    Fetching is nondeterministic, so the task that makes a request also writes its response, with
    no shuffle in between. Downstream steps read only the stored responses.

    Args:
        zones: A DataFrame with a `zone` column. Defaults to every zone the provider lists.
        run_id: Identifies the stored responses. A completed run is not fetched again.
        stamp: Ingestion timestamp for the whole run, overriding the per-request timestamps.
    """
    run_id = run_id or uuid.uuid4().hex
    response_table = lake.table(f"responses/{run_id}", PROVIDER_RESPONSE)
    completion_marker = f"{response_table.path}/_FETCHED"
    if not files.exists(lake.spark, completion_marker):
        if zones is None:
            zones = _listed_zones(lake, provider, f"{run_id}-listing")
        requests = plan_requests(zones)
        responses = provider.answer(requests)
        if stamp is not None:
            responses = responses.withColumn("fetched_at", F.lit(stamp))
        response_table.replace(responses, derived_from=requests)
        files.touch(lake.spark, completion_marker)
    return response_table.read()


def _listed_zones(lake: Lake, provider: Provider, run_id: str) -> DataFrame:
    attempt_id = f"{run_id}-{uuid.uuid4().hex}"
    zones = extract_zone_names(
        fetch(lake, provider, zone_frame(lake.spark, []), run_id=attempt_id)
    )
    if not has_rows(zones):
        raise DataQualityError(
            f"The provider listed no zones; its answer is kept as {attempt_id}"
        )
    return zones


def fetch_zone_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the response log for all of its zones and return a response summary per request."""
    response_log = read_input(spark, data_dir, "api_responses")
    responses = fetch(
        Lake.fresh(spark), RecordedProvider(response_log), zones=response_log
    )
    checksum = F.sha2("body", 256).alias("body_sha256")
    return responses.select(
        "signal", "zone", "path", "granularity", "source_url", "status", checksum
    )
