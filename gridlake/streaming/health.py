"""Provider monitoring: failure rates over a one-hour sliding window, and cross-zone incidents."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridlake.functions.times import is_in_dates, seconds_between, time_slot, utc_date
from gridlake.operators.groups import (
    collect_distinct_dates,
    join_group_summary,
    anti_join,
)
from gridlake.operators.triage import has_failed, is_rate_limited
from gridlake.runtime import cached, run_concurrently
from gridlake.schemas import DATE, DOUBLE, INT, LONG, STRING, TIMESTAMP, extend, struct
from gridlake.sources.lake import Lake
from gridlake.sources.tables import Table
from gridlake.streaming.feeds import start, start_with_batch_id, stream_input

INCIDENT_GAP_SECONDS = 600

_ATTEMPT = ("response_id", "signal", "zone", "fetched_at", "duration_ms", "status")
_HEALTH = struct(
    window_start=TIMESTAMP,
    signal=STRING,
    requests=LONG,
    failed=LONG,
    rate_limited=LONG,
    failure_rate=DOUBLE,
    mean_duration_ms=DOUBLE,
    date=DATE,
)
_HEALTH_WITH_SUMS = extend(_HEALTH, timed=LONG, duration_ms=LONG, batch=LONG)
_WINDOW = ("window_start", "signal", "date")
_SUMS = ("requests", "failed", "rate_limited", "timed", "duration_ms")
_FAILURE = struct(
    response_id=LONG,
    signal=STRING,
    zone=STRING,
    fetched_at=TIMESTAMP,
    status=INT,
    date=DATE,
)
_INCIDENT = struct(
    signal=STRING,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    failures=LONG,
    timeouts=LONG,
    zones=LONG,
)


def fetch_health(lake: Lake) -> Table:
    """Return the table of failure rate and latency per signal (1-hour window, 15-minute slide)."""
    return lake.table("live/provider_health", _HEALTH, ("date",))


def start_fetch_health(
    responses: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Start a stateless stream that updates `fetch_health`, accepting arbitrarily late responses.

    Each micro-batch adds its sums to the stored windows of the affected dates. Each window records
    the last batch ID applied, so a batch replayed after a restart is not double-counted. This ties
    the table to the job's checkpoint directory: to start over, reset both.
    """
    table = replace(fetch_health(lake), schema=_HEALTH_WITH_SUMS)
    totals = [
        *(F.sum(name).alias(name) for name in _SUMS),
        F.max("batch").alias("batch"),
    ]
    rates = {
        "failure_rate": F.col("failed") / F.col("requests"),
        "mean_duration_ms": F.try_divide("duration_ms", "timed"),
    }

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            _sum_windows(batch_df).withColumn("batch", F.lit(batch_id))
        ) as sums_df:
            stored_df = table.read_for_rewrite(table.dates_of(sums_df)).select(
                sums_df.columns
            )
            new_df = anti_join(sums_df, stored_df, [*_WINDOW, "batch"])
            table.rewrite(
                stored_df.union(new_df)
                .groupBy(*_WINDOW)
                .agg(*totals)
                .withColumns(rates)
            )

    return start_with_batch_id(
        responses, merge_batch, lake.stream_progress("provider_health"), every
    )


def _sum_windows(responses: DataFrame) -> DataFrame:
    return (
        responses.groupBy(F.window("fetched_at", "60 minutes", "15 minutes"), "signal")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(has_failed()).alias("failed"),
            F.count_if(is_rate_limited()).alias("rate_limited"),
            F.count("duration_ms").alias("timed"),
            F.sum("duration_ms").alias("duration_ms"),
        )
        .withColumns(
            {"window_start": F.col("window.start"), "date": utc_date("window.start")}
        )
        .select(*_WINDOW, *_SUMS)
    )


def incidents(lake: Lake) -> Table:
    """Return the table of incidents: sequences of a signal's failures at most ten minutes apart."""
    return lake.table("live/incidents", _INCIDENT)


def start_incidents(
    responses: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Start a stream that updates `incidents`. A late-arriving failure can merge two incidents.

    Failures are stored in a date-partitioned table. Each micro-batch recomputes the incidents on
    dates within the incident gap of its failures, reading only the dates those incidents span.
    """
    failures_table = lake.table("live/received_failures", _FAILURE, ("date",))
    incidents_table = incidents(lake)
    incident_dates = F.sequence(utc_date("started_at"), utc_date("ended_at"))
    gap = F.expr(f"INTERVAL {INCIDENT_GAP_SECONDS} SECONDS")
    date_bounds = F.array(
        utc_date(F.col("fetched_at") - gap), utc_date(F.col("fetched_at") + gap)
    )

    def update_incidents(batch_df: DataFrame) -> None:
        affected_dates = collect_distinct_dates(batch_df, F.explode(date_bounds))
        stored_df = incidents_table.read_for_rewrite()
        is_affected = F.exists(
            incident_dates, lambda day: is_in_dates(day, affected_dates)
        )
        dates = affected_dates + collect_distinct_dates(
            stored_df.filter(is_affected), F.explode(incident_dates)
        )
        updated_df = group_failures(
            failures_table.read(dates).union(batch_df).distinct()
        ).filter(is_affected)
        run_concurrently(
            lake.spark,
            partial(failures_table.append, batch_df),
            partial(
                incidents_table.rewrite,
                stored_df.filter(~is_affected).union(updated_df),
            ),
        )

    failures_df = responses.filter(has_failed()).withColumn(
        "date", utc_date("fetched_at")
    )
    return start(
        failures_df.select(_FAILURE.names),
        update_incidents,
        lake.stream_progress("incidents"),
        every,
    )


def group_failures(failures_df: DataFrame) -> DataFrame:
    """Sessionize failed responses into incidents.

    A session window would sort all of a signal's failures in one task. Instead, failures are
    pre-aggregated into time buckets and only the buckets are sessionized. A bucket is no longer
    than the incident gap, so it never contains two incidents.
    """
    bucket_keys = ["signal", "slot"]
    bucketed_df = failures_df.withColumn(
        "slot", time_slot("fetched_at", INCIDENT_GAP_SECONDS)
    )
    bounds_df = bucketed_df.groupBy(*bucket_keys).agg(
        F.min("fetched_at").alias("from"), F.max("fetched_at").alias("to")
    )
    window = Window.partitionBy("signal").orderBy("slot")
    is_within_gap = (
        seconds_between(F.lag("to").over(window), "from") <= INCIDENT_GAP_SECONDS
    )
    starts_df = bounds_df.withColumn(
        "opened_at", F.when(~is_within_gap.eqNullSafe(True), F.col("from"))
    )
    sessions_df = starts_df.select(
        *bucket_keys, F.max("opened_at").over(window).alias("started_at")
    )
    return (
        join_group_summary(bucketed_df, sessions_df, bucket_keys)
        .groupBy("signal", "started_at")
        .agg(
            F.max("fetched_at").alias("ended_at"),
            F.count("*").alias("failures"),
            F.count_if(F.col("status").isNull()).alias("timeouts"),
            F.count_distinct("zone").alias("zones"),
        )
    )


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the response log and return the stored sliding-window health metrics."""
    lake = Lake.fresh(spark)
    attempts_df = stream_input(spark, data_dir, "api_responses", *_ATTEMPT)
    start_fetch_health(attempts_df, lake).awaitTermination()
    return fetch_health(lake).read().drop("date")


def stream_outage_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the response log, sessionize its failures and return the stored incidents."""
    lake = Lake.fresh(spark)
    attempts_df = stream_input(spark, data_dir, "api_responses", *_ATTEMPT)
    start_incidents(attempts_df, lake).awaitTermination()
    return incidents(lake).read()
