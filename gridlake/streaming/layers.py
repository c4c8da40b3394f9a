"""Streaming ETL: responses into Bronze, and Bronze into Silver and Gold.

The stored tables are these jobs' only state. Each micro-batch reads and writes only the affected
dates, so its cost does not grow with the length of the history.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridlake.functions.energy import sum_or_zero
from gridlake.functions.times import is_in_dates, parse_instant, utc_date
from gridlake.operators.groups import collect_distinct_dates
from gridlake.plans.etl.gate import publish_silver
from gridlake.plans.etl.gold import read_flow_reports
from gridlake.plans.etl.landing import history_responses, land
from gridlake.plans.etl.run import gold_figures, ingest
from gridlake.plans.etl.silver import merge_into_silver
from gridlake.runtime import run_concurrently
from gridlake.schemas import FLOWS, MEASURES, MIX, REQUESTED_ZONE_FIELD, Signal
from gridlake.sources.inputs import read_input, read_responses
from gridlake.sources.lake import Lake
from gridlake.streaming.feeds import start, stream_input


def start_landing(
    responses: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Land each streamed mix or flows response exactly once, or store it as a reject."""
    is_first_batch = True

    def land_batch(batch_df: DataFrame) -> None:
        # Only the first batch after a start can be a replay of fully or partially landed data.
        nonlocal is_first_batch
        land(batch_df, lake, skip_landed=is_first_batch)
        is_first_batch = False

    return start(
        history_responses(responses), land_batch, lake.stream_progress("landing"), every
    )


def start_merge_stream(
    payloads_df: DataFrame,
    lake: Lake,
    signal: Signal,
    every: str | None = None,
    *,
    gold: bool = True,
    checked: bool = False,
) -> StreamingQuery:
    """Merge a payload stream into Silver and, if `gold` is set, rebuild the affected daily reports.

    `lake.bronze(signal).read_stream()` is a suitable source. If `checked` is set, a zone-day is
    published to the reports only once it is complete and valid.
    """

    def merge_batch(batch_df: DataFrame) -> None:
        dates = merge_into_silver(batch_df, lake, signal)
        if gold:
            publish_silver(lake, signal, dates, checked=checked)

    return start(
        payloads_df, merge_batch, lake.stream_progress(f"merge_{signal.name}"), every
    )


def process_new_files(
    lake: Lake, bytes_per_batch: int | None = None, *, checked: bool = False
) -> None:
    """Incrementally load the Bronze files landed since the last call into Silver and Gold.

    This produces the same metrics as a full replay, but processes only the new files and the
    affected dates. Other dates keep the zone names they were written with.
    """

    def merge_new_files(signal: Signal) -> None:
        bronze = lake.bronze(signal)
        if bronze.exists():
            payloads_df = bronze.read_stream(bytes_per_batch)
            start_merge_stream(
                payloads_df, lake, signal, checked=checked
            ).awaitTermination()

    lake.zone_names().recover()
    run_concurrently(
        lake.spark, partial(merge_new_files, MIX), partial(merge_new_files, FLOWS)
    )


def count_landings(lake: Lake) -> DataFrame:
    """Count documents, rejects and history records by signal, requested zone and ingestion date."""
    fields = (REQUESTED_ZONE_FIELD, "ingestion_timestamp", "history")
    mix_df, flows_df = (
        lake.bronze(signal)
        .read_documents()
        .select(
            F.lit(signal.name).alias("signal"),
            F.json_tuple("document", *fields).alias(*fields),
        )
        for signal in (MIX, FLOWS)
    )
    landed_df = mix_df.union(flows_df).select(
        "signal",
        F.col(REQUESTED_ZONE_FIELD).alias("zone"),
        utc_date(parse_instant(F.col("ingestion_timestamp"))).alias("ingestion_date"),
        F.json_array_length("history").alias("records"),
    )
    group_keys = ["signal", "zone", "ingestion_date"]
    rejects_df = lake.rejects().read().select(*group_keys, "reason")
    return (
        landed_df.unionByName(rejects_df, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            F.count("records").alias("landed"),
            F.count("reason").alias("rejected"),
            sum_or_zero("records").alias("history_records"),
        )
    )


def etl_incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all but the last day of the response log, then load that day incrementally.

    Returns the stored Gold metrics, which match those of a full run.
    """
    lake = Lake.fresh(spark)
    log_df = read_responses(spark, data_dir)
    day = utc_date("fetched_at")
    is_last_day = is_in_dates(day, sorted(collect_distinct_dates(log_df, day))[-1:])
    for responses in (log_df.filter(~is_last_day), log_df.filter(is_last_day)):
        ingest(lake, responses)
        process_new_files(lake)
    return gold_figures(lake).drop("zone_name")


def stream_bronze_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the response log into Bronze and return the landing counts."""
    lake = Lake.fresh(spark)
    start_landing(
        stream_input(spark, data_dir, "api_responses"), lake
    ).awaitTermination()
    return count_landings(lake)


def stream_silver_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the mix payloads into Silver and return the stored hourly readings."""
    lake = Lake.fresh(spark)
    payloads_df = stream_input(spark, data_dir, "mix_payloads")
    start_merge_stream(payloads_df, lake, MIX, gold=False).awaitTermination()
    silver_df = lake.silver(MIX).read()
    return silver_df.select(
        *MIX.key, "updatedAt", "ingestion_timestamp", "isEstimated", *MEASURES
    )


def stream_daily_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the flow payloads through to Gold and return the stored imports and exports."""
    lake = Lake.fresh(spark)
    lake.zone_names().replace(read_input(spark, data_dir, "zone_lookup"))
    start_merge_stream(
        stream_input(spark, data_dir, "flow_payloads"), lake, FLOWS
    ).awaitTermination()
    return read_flow_reports(lake)
