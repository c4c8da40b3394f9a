"""Live generation views, built from a stream of hourly readings with duplicates and corrections."""

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridlake.functions.energy import generation, is_metered, unpivot_sources
from gridlake.functions.times import SECONDS_PER_HOUR, seconds_between, utc_date
from gridlake.operators.daily import sum_daily_generation
from gridlake.operators.latest import get_latest_mix, filter_with_zone_and_time
from gridlake.operators.names import with_zone_names
from gridlake.runtime import cached, materialize, run_concurrently
from gridlake.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    LONG,
    SOURCES,
    STRING,
    TIMESTAMP,
    struct,
)
from gridlake.sources.inputs import read_input
from gridlake.sources.lake import Lake
from gridlake.sources.tables import Table
from gridlake.streaming.feeds import start, stream_input

_READING = ("zone", "datetime", "ingestion_timestamp", *SOURCES)
_RECEIVED = struct(
    zone=STRING,
    datetime=TIMESTAMP,
    ingestion_timestamp=TIMESTAMP,
    **dict.fromkeys(SOURCES, DOUBLE),
    date=DATE,
)
_SHARES = struct(
    zone=STRING, date=DATE, source=STRING, mwh=DOUBLE, share=DOUBLE, hours=LONG
)
_STATUS = struct(
    zone=STRING,
    zone_name=STRING,
    latest_hour=TIMESTAMP,
    ingestion_timestamp=TIMESTAMP,
    isEstimated=BOOLEAN,
    total_mw=DOUBLE,
    latest_metered_hour=TIMESTAMP,
    hours_behind=DOUBLE,
)


def source_shares(lake: Lake) -> Table:
    """Return the table of each source's MWh and generation share per zone and day."""
    return lake.table("live/source_shares", _SHARES, ("date",))


def start_source_shares(
    mix_readings: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Start the streaming query that updates `source_shares`.

    A correction can arrive at any time and replace a value that is already aggregated. Readings
    are therefore appended to a table rather than kept in streaming state, and each batch's dates
    are recomputed. A replayed batch only appends duplicates, which are dropped before aggregation.
    """
    readings_table = lake.table("live/received_readings", _RECEIVED, ("date",))

    def update_daily_shares(batch_df: DataFrame) -> None:
        with cached(get_latest_mix(batch_df)) as incoming_df:
            shares_df = _compute_source_shares(
                readings_table.read(readings_table.dates_of(incoming_df)).unionByName(
                    incoming_df
                )
            )
            run_concurrently(
                lake.spark,
                partial(readings_table.append, incoming_df),
                partial(
                    source_shares(lake).replace, shares_df, derived_from=incoming_df
                ),
            )

    readings_df = (
        filter_with_zone_and_time(mix_readings)
        .withColumn("date", utc_date("datetime"))
        .select(_RECEIVED.names)
    )
    return start(
        readings_df, update_daily_shares, lake.stream_progress("source_shares"), every
    )


def _compute_source_shares(readings_df: DataFrame) -> DataFrame:
    daily_df = sum_daily_generation(get_latest_mix(readings_df), whole_day=True)
    source_metrics = unpivot_sources(
        mwh=F.col, share=lambda source: F.try_divide(source, "total_mw")
    )
    return daily_df.select(
        "zone", "date", source_metrics, F.col("readings").alias("hours")
    )


def zone_status(lake: Lake) -> Table:
    """Return the table of each zone's latest reading and its lag behind the latest of any zone."""
    return lake.table("live/zone_status", _STATUS)


def start_zone_status(
    mix_readings: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Start the streaming query that updates `zone_status`. Its state is one row per zone."""
    reading = F.struct(
        F.col("datetime").alias("latest_hour"),
        "ingestion_timestamp",
        "isEstimated",
        generation().alias("total_mw"),
    )
    latest_df = (
        filter_with_zone_and_time(mix_readings)
        .groupBy("zone")
        .agg(
            F.max(reading).alias("newest"),
            F.max(F.when(is_metered(), F.col("datetime"))).alias("latest_metered_hour"),
        )
        .select("zone", "newest.*", "latest_metered_hour")
    )

    def write_status(batch_df: DataFrame) -> None:
        observation = Observation()
        status_df = materialize(
            batch_df.observe(
                observation, F.max(F.unix_micros("latest_hour")).alias("front")
            )
        )
        max_event_time = F.timestamp_micros(
            F.lit(observation.get["front"]).cast("long")
        )
        lag_hours = seconds_between("latest_hour", max_event_time) / SECONDS_PER_HOUR
        enriched_df = with_zone_names(status_df, lake.zone_names().read(), "zone")
        zone_status(lake).replace(
            enriched_df.withColumn("hours_behind", lag_hours), derived_from=status_df
        )

    # Use complete output mode because a new reading in one zone can change every other zone's lag.
    return start(
        latest_df, write_status, lake.stream_progress("zone_status"), every, "complete"
    )


def stream_daily_source_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed mix readings per zone, day and source, and return the resulting table."""
    lake = Lake.fresh(spark)
    readings_df = stream_input(spark, data_dir, "mix_readings", *_READING)
    start_source_shares(readings_df, lake).awaitTermination()
    return source_shares(lake).read()


def stream_zone_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the mix readings through the zone status job and return the resulting table."""
    lake = Lake.fresh(spark)
    lake.zone_names().replace(read_input(spark, data_dir, "zone_lookup"))
    readings_df = stream_input(
        spark, data_dir, "mix_readings", *_READING, "isEstimated"
    )
    start_zone_status(readings_df, lake).awaitTermination()
    return zone_status(lake).read()
