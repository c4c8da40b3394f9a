"""Resample MW or kW payloads of any granularity to an hourly table whose values sum to MWh."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlake.functions.times import (
    date_partition_columns,
    epoch_hour,
    hour_start,
    utc_date,
)
from gridlake.operators import history
from gridlake.operators.conform import field_or_null
from gridlake.operators.groups import collect_distinct_dates
from gridlake.operators.sizing import repartition_by_range
from gridlake.runtime import materialize, releasing_scratch, run_concurrently
from gridlake.schemas import (
    BYTE,
    DATE_PARTS,
    DIRECTIONS,
    DOUBLE,
    INT,
    LONG,
    MEASURE_PATHS,
    MIX,
    QUARANTINE,
    SIGNALS,
    STRING,
    TIMESTAMP,
    Signal,
    struct,
)
from gridlake.sources.inputs import read_payloads
from gridlake.sources.lake import Lake
from gridlake.sources.tables import Table

UNITS_PER_MW = {"MW": 1, "kW": 1_000}

# Size multiplier for partitioning: exploding to one row per series grows the data several times.
_FAN_OUT = 4

_SERIES = ("zone", "datetime", "measure", "flow_zone")
_HOURLY = struct(
    zone=STRING,
    datetime=TIMESTAMP,
    measure=STRING,
    flow_zone=STRING,
    power_mw=DOUBLE,
    samples=INT,
    payload_id=LONG,
    source_unit=STRING,
    year=INT,
    month=BYTE,
    day=BYTE,
)


def hourly_table(lake: Lake, signal: Signal) -> Table:
    """Return the signal's table of mean MW per zone, clock hour and series."""
    return lake.table(f"silver/{signal.dataset}_hourly", _HOURLY, DATE_PARTS, _SERIES)


def rejected_entries_table(lake: Lake, signal: Signal) -> Table:
    """Return the quarantine table of entries that could not be resampled, with the reason."""
    return lake.table(
        f"quarantine/{signal.dataset}_hourly", QUARANTINE, ("ingestion_date",)
    )


def validate_entries(payloads: DataFrame) -> DataFrame:
    """Explode payloads into entries with their `unit` and, if invalid, a rejection `reason`."""
    reason = F.coalesce(
        F.when(F.col("zone").isNull(), "no_zone"),
        F.when(_units_per_mw().isNull(), "unknown_unit"),
        "reason",
        F.when(
            F.col("datetime").isNull() & F.col("arrival.position").isNotNull(),
            "no_datetime",
        ),
    )
    return history.explode_history(payloads, "unit").withColumn("reason", reason)


def resample(entries: DataFrame, signal: Signal) -> DataFrame:
    """Compute mean MW per zone, clock hour and series from the output of `validate_entries`.

    Each hour uses only the latest fetch with entries in it, so fetches are never mixed. Duplicate
    timestamps within that fetch keep the last listed entry. `samples` counts the remaining
    entries, and a series missing from one of them counts as zero for that entry. The result is
    clustered by date: entries are shuffled once, before being exploded to one row per series.
    """
    partition_cols = [*DATE_PARTS, "zone", "hour"]
    hour_window = Window.partitionBy(*partition_cols)
    fetch_window = hour_window.orderBy(
        *map(F.desc, ("ingestion_timestamp", "arrival.file", "payload_id"))
    )
    next_time = F.lead("datetime").over(
        hour_window.orderBy("datetime", "arrival.position")
    )
    valid_entries = entries.filter("reason IS NULL AND datetime IS NOT NULL")
    valid_entries = valid_entries.withColumns(
        {"hour": epoch_hour("datetime"), **date_partition_columns("datetime")}
    )
    samples = (
        repartition_by_range(valid_entries, partition_cols, _FAN_OUT)
        .withColumn("payload_id", F.col("arrival.payload_id"))
        .withColumn("fetch_rank", F.rank().over(fetch_window))
        .filter("fetch_rank = 1")
        .withColumn("listed_again", next_time.eqNullSafe(F.col("datetime")))
        .filter("NOT listed_again")
        .withColumn("samples", F.count("*").over(hour_window))
    )
    values = samples.withColumn("datetime", hour_start(F.col("hour")))
    values = values.select("*", F.inline(_series(entries, signal)))
    mean_mw = F.sum(F.col("value") / _units_per_mw()) / F.col("samples")
    return (
        values.filter("value IS NOT NULL")
        .groupBy(*DATE_PARTS, *_SERIES, "hour", "samples", "payload_id", "unit")
        .agg(mean_mw.alias("power_mw"))
        .withColumnRenamed("unit", "source_unit")
        .select(_HOURLY.names)
    )


@releasing_scratch()
def store_resampled(payloads: Mapping[Signal, DataFrame], lake: Lake) -> None:
    """Overwrite the dates `payloads` cover in each `hourly_table`; quarantine invalid entries."""

    def write_hourly(signal: Signal, entries: DataFrame) -> None:
        table = hourly_table(lake, signal)
        valid_entries = entries.filter("reason IS NULL")
        # A later fetch with no values can leave an existing date partition empty.
        dates = (
            collect_distinct_dates(valid_entries, utc_date("datetime"))
            if table.exists()
            else ()
        )
        hourly_means = resample(entries, signal)
        table.replace(
            hourly_means, dates, derived_from=payloads[signal], clustered=True
        )

    def write_quarantine(signal: Signal, entries: DataFrame) -> None:
        invalid_entries = materialize(history.get_malformed_entries(entries))
        rejected_entries_table(lake, signal).append_new(
            invalid_entries, history.FETCH_ORDER
        )

    validated = [(signal, validate_entries(df)) for signal, df in payloads.items()]
    tasks = (
        partial(write, *args)
        for args in validated
        for write in (write_hourly, write_quarantine)
    )
    run_concurrently(lake.spark, *tasks)


def hourly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both payload tables as hourly means in MW and return the stored rows."""
    lake = Lake.fresh(spark)
    store_resampled(
        {signal: read_payloads(spark, data_dir, signal) for signal in SIGNALS}, lake
    )
    mix, flows = (
        hourly_table(lake, signal)
        .read()
        .select(F.lit(signal.name).alias("signal"), "*")
        for signal in SIGNALS
    )
    return mix.union(flows).drop(*DATE_PARTS)


def _units_per_mw() -> Column:
    return F.coalesce(
        *(
            F.when(F.col("unit") == unit, factor)
            for unit, factor in UNITS_PER_MW.items()
        )
    )


def _series(entries: DataFrame, signal: Signal) -> Column:
    """Return an entry's values as an array of (`measure`, `flow_zone`, `value`) structs."""

    def build_struct(measure: str, flow_zone: Column, value: Column) -> Column:
        key_cols = F.lit(measure).alias("measure"), flow_zone.cast("string").alias(
            "flow_zone"
        )
        return F.struct(*key_cols, value.alias("value"))

    def extract_flows(direction: str) -> Column:
        borders = F.map_entries(history.borders(entries, direction))
        return F.transform(
            borders, lambda flow: build_struct(direction, flow["key"], flow["value"])
        )

    if signal != MIX:
        return F.flatten(F.array_compact(F.array(*map(extract_flows, DIRECTIONS))))
    return F.array(
        *(
            build_struct(
                name, F.lit(None), field_or_null(entries, DOUBLE, "entry", "mix", *path)
            )
            for name, path in MEASURE_PATHS.items()
        )
    )
