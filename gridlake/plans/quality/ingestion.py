"""Ingestion monitoring: checksums, daily request metrics and failure recovery."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlake.functions.energy import sum_or_zero
from gridlake.functions.times import seconds_between, utc_date
from gridlake.operators.groups import join_group_summary
from gridlake.operators.series import with_episodes
from gridlake.operators.triage import (
    HTTP_OK,
    has_failed,
    is_accepted,
    is_rate_limited,
    validate_responses,
)
from gridlake.runtime import materialize
from gridlake.sources.inputs import read_input, read_responses
from gridlake.sources.lake import Lake


def store_manifest(responses: DataFrame, lake: Lake) -> DataFrame:
    """Write the size, checksum and first response ID of every successful response body.

    Bodies are read once and then represented by their SHA-256 hash, so they are never shuffled.
    """
    successful = responses.filter(
        (F.col("status") == HTTP_OK) & F.col("body").isNotNull()
    )
    hashed = materialize(
        successful.select(
            "response_id",
            "signal",
            "source_url",
            utc_date("fetched_at").alias("ingestion_date"),
            F.octet_length("body").cast("long").alias("body_bytes"),
            F.sha2("body", 256).alias("sha256"),
            "fetched_at",
        )
    )
    content_key = ["signal", "sha256"]
    first_id = F.min(F.struct("fetched_at", "response_id"))["response_id"]
    first_responses = hashed.groupBy(*content_key).agg(
        first_id.alias("first_response_id")
    )
    manifest = join_group_summary(
        hashed.drop("fetched_at"), first_responses, content_key
    ).withColumn("is_repeat", F.col("response_id") != F.col("first_response_id"))
    table = lake.table(
        "reports/ingestion_manifest", manifest.schema, ("ingestion_date",)
    )
    table.replace(manifest, derived_from=hashed)
    return table.read()


def measure_requests(responses: DataFrame) -> DataFrame:
    """Compute outcome counts, record counts and exact duration percentiles per day and signal.

    Responses are pre-aggregated to one row per duration. The request timeout bounds the number
    of distinct durations per day, so the percentile cost is independent of request volume.
    """
    counts = {
        "requests": F.count("*"),
        "failed": F.count_if(has_failed()),
        "rate_limited": F.count_if(is_rate_limited()),
        "accepted": F.count_if(is_accepted()),
        "rejected": F.count_if(~has_failed() & ~is_accepted()),
        "history_records": sum_or_zero("history_records"),
    }
    by_duration = (
        validate_responses(responses)
        .groupBy(F.col("ingestion_date").alias("date"), "signal", "duration_ms")
        .agg(
            F.count("duration_ms").alias("timed"),
            *(expr.alias(name) for name, expr in counts.items()),
        )
    )
    window = Window.partitionBy("date", "signal")
    cumulative_counts = by_duration.withColumns(
        {
            "place": F.sum("timed").over(window.orderBy("duration_ms")),
            "all": F.sum("timed").over(window),
        }
    )

    def percentile(percent: int) -> Column:
        reaches_percentile = F.col("place") * 100 >= F.col("all") * percent
        return F.min(F.when(reaches_percentile, F.col("duration_ms")))

    return cumulative_counts.groupBy("date", "signal").agg(
        *(F.sum(name).alias(name) for name in counts),
        percentile(50).alias("median_ms"),
        percentile(95).alias("p95_ms"),
    )


def find_failure_runs(responses: DataFrame) -> DataFrame:
    """Find runs of consecutive failed requests per signal and zone, with their recovery times."""
    keys = ["signal", "zone"]
    order_by = ["fetched_at", "response_id"]
    attempts = with_episodes(
        responses.select(*keys, *order_by, "status"), keys, order_by, has_failed()
    )
    runs = (
        attempts.filter(has_failed())
        .groupBy(*keys, "episode")
        .agg(
            F.min(F.struct(*order_by)).alias("first"),
            F.count("*").alias("failures"),
            F.count_if(is_rate_limited()).alias("rate_limited"),
            F.max_by("next_at", F.struct(*order_by)).alias("recovered_at"),
        )
    )
    return runs.select(
        F.col("first.response_id").alias("first_response_id"),
        *keys,
        F.col("first.fetched_at").alias("failed_at"),
        "failures",
        "rate_limited",
        "recovered_at",
        seconds_between("first.fetched_at", "recovered_at").alias("outage_seconds"),
    )


def ingestion_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a manifest of logged response bodies, flagging duplicate content."""
    return store_manifest(
        read_input(spark, data_dir, "api_responses"), Lake.fresh(spark)
    )


def ingestion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily request, failure, record and duration metrics per signal."""
    return measure_requests(read_responses(spark, data_dir))


def fetch_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report runs of failed requests in the response log and the duration of each outage."""
    return find_failure_runs(read_input(spark, data_dir, "api_responses"))
