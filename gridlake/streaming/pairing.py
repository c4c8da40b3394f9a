"""Match each run's mix and flows payloads to detect runs that landed only one of them.

A stream-stream outer join requires a watermark and would miss late-arriving matches. Instead,
payload headers are stored in a table and each micro-batch recomputes the pairs for nearby dates.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridlake.functions.times import is_in_dates, parse_instant, utc_date
from gridlake.operators.groups import collect_distinct_dates
from gridlake.runtime import cached, run_concurrently
from gridlake.schemas import (
    BOOLEAN,
    DATE,
    FLOWS,
    INT,
    LONG,
    MIX,
    STRING,
    Signal,
    struct,
)
from gridlake.sources.lake import Lake
from gridlake.sources.tables import Table
from gridlake.streaming.feeds import start, stream_input

TOLERANCE_MS = 1_000

_HEADER = struct(
    signal=STRING, payload_id=LONG, zone=STRING, records=INT, at_ms=LONG, date=DATE
)
_RUN = struct(
    mix_payload_id=LONG,
    flow_payload_id=LONG,
    zone=STRING,
    mix_records=INT,
    flow_records=INT,
    state=STRING,
    is_copy=BOOLEAN,
    date=DATE,
)


def _runs_table(lake: Lake) -> Table:
    return lake.table("live/runs", _RUN, ("date",))


def read_runs(lake: Lake) -> DataFrame:
    """Return all matched payload pairs and all unmatched payloads."""
    return _runs_table(lake).read().filter("NOT is_copy").drop("is_copy", "date")


def start_pairing(
    mix_payloads: DataFrame,
    flow_payloads: DataFrame,
    lake: Lake,
    every: str | None = None,
) -> StreamingQuery:
    """Keep `read_runs` up to date, matching payloads on zone and timestamps at most 1s apart."""
    headers_table = lake.table("live/received_payloads", _HEADER, ("date",))

    def pair_batch(batch_df: DataFrame) -> None:
        bounds_df = batch_df.select(F.explode(_match_time_bounds()).alias("at_ms"))
        affected_dates = collect_distinct_dates(bounds_df, _date_of("at_ms"))
        dates_to_read = {
            day + timedelta(days=offset)
            for day in affected_dates
            for offset in (-1, 0, 1)
        }
        with cached(
            headers_table.read(dates_to_read).unionByName(batch_df).distinct()
        ) as candidates_df:
            runs_df = _pair(candidates_df).filter(
                is_in_dates(F.col("date"), affected_dates)
            )
            run_concurrently(
                lake.spark,
                partial(headers_table.append, batch_df),
                partial(_runs_table(lake).replace, runs_df, derived_from=batch_df),
            )

    headers_df = _headers(mix_payloads, MIX).union(_headers(flow_payloads, FLOWS))
    return start(headers_df, pair_batch, lake.stream_progress("pairing"), every)


def _headers(payloads_df: DataFrame, signal: Signal) -> DataFrame:
    return payloads_df.select(
        F.lit(signal.name).alias("signal"),
        "payload_id",
        "zone",
        F.array_size("history.datetime").alias("records"),
        F.unix_millis(parse_instant(F.col("ingestion_timestamp"))).alias("at_ms"),
    ).withColumn("date", _date_of("at_ms"))


def _date_of(millis_col: str) -> Column:
    return utc_date(F.timestamp_millis(millis_col))


def _match_time_bounds() -> Column:
    """Return the earliest and latest timestamps a matching payload can have."""
    return F.array(F.col("at_ms") - TOLERANCE_MS, F.col("at_ms") + TOLERANCE_MS)


def _pair(headers_df: DataFrame) -> DataFrame:
    def to_time_bucket(at_ms: Column) -> Column:
        return F.floor(at_ms / (2 * TOLERANCE_MS))

    def build_join_inputs(signal: Signal, prefix: str) -> tuple[DataFrame, DataFrame]:
        """Return a signal's headers keyed by their own bucket, and by both candidate buckets."""
        df = headers_df.filter(F.col("signal") == signal.name)
        columns = [f"{prefix}_{name}" for name in (*df.columns, "slot")]
        bucket = to_time_bucket(F.col("at_ms"))
        candidate_buckets = F.explode(F.transform(_match_time_bounds(), to_time_bucket))
        return df.select("*", bucket).toDF(*columns), df.select(
            "*", candidate_buckets
        ).toDF(*columns)

    # A two-second bucket in the join key avoids comparing every pair of runs in a busy zone.
    is_same_bucket = F.expr("mix_zone = flow_zone AND mix_slot = flow_slot")
    join_condition = is_same_bucket & (
        F.expr("abs(mix_at_ms - flow_at_ms)") <= TOLERANCE_MS
    )
    (mix_df, mix_exploded_df), (flows_df, flows_exploded_df) = build_join_inputs(
        MIX, "mix"
    ), build_join_inputs(FLOWS, "flow")
    state = (
        F.when(F.col("mix_payload_id").isNull(), "flows_only")
        .when(F.col("flow_payload_id").isNull(), "mix_only")
        .otherwise("paired")
    )
    runs_df = (
        mix_df.join(flows_exploded_df, join_condition, "left")
        .unionByName(
            flows_df.join(mix_exploded_df, join_condition, "anti"),
            allowMissingColumns=True,
        )
        .withColumns({"zone": F.coalesce("mix_zone", "flow_zone"), "state": state})
    )

    # A pair that spans midnight is stored in both date partitions. Every payload then has a row in
    # its own partition, so overwriting that partition always replaces its stale unmatched row.
    dates = F.array_distinct(F.array_compact(F.array("mix_date", "flow_date")))
    runs_by_date_df = runs_df.select("*", F.posexplode(dates).alias("place", "date"))
    return runs_by_date_df.withColumn("is_copy", F.col("place") > 0)


def stream_run_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream and match both payload tables, and return the stored pairs and unmatched payloads."""
    lake = Lake.fresh(spark)
    timestamps = F.col("history.datetime").alias("datetime")
    columns = (
        "payload_id",
        "zone",
        "ingestion_timestamp",
        F.arrays_zip(timestamps).alias("history"),
    )
    mix_payloads = stream_input(spark, data_dir, "mix_payloads", *columns)
    flow_payloads = stream_input(spark, data_dir, "flow_payloads", *columns)
    start_pairing(mix_payloads, flow_payloads, lake).awaitTermination()
    return read_runs(lake)
