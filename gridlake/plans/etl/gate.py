"""Data quality gate that publishes valid zone-days to Gold and quarantines the rest."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.functions.energy import has_generation
from gridlake.functions.times import (
    count_distinct_hours,
    is_whole_hour,
    utc_date,
    utc_hour,
)
from gridlake.operators.groups import join_group_summary, anti_join
from gridlake.operators.latest import keep_latest
from gridlake.operators.names import with_zone_names
from gridlake.operators.triage import require_empty
from gridlake.plans.etl.gold import read_flow_reports, rebuild_gold, store_reports
from gridlake.runtime import materialize, releasing_scratch, run_concurrently
from gridlake.schemas import (
    DATE,
    DATE_PARTS,
    FLOWS,
    MIX,
    SIGNALS,
    STRING,
    Signal,
    struct,
)
from gridlake.sources.inputs import read_input, read_readings
from gridlake.sources.lake import Lake
from gridlake.sources.tables import Dates, Table, WriteReport

_GROUP_KEYS = ["zone", "date"]


def gate_results_table(lake: Lake, signal: Signal) -> Table:
    """Return the table of validation results per zone-day.

    `broken` is a comma-separated list of failed rules, empty if the zone-day passed.
    """
    schema = struct(zone=STRING, broken=STRING, date=DATE)
    return lake.table(
        f"quality/{signal.dataset}_verdicts", schema, ("date",), ("zone",)
    )


def quarantined_readings_table(lake: Lake, signal: Signal) -> Table:
    """Return the table of readings from quarantined zone-days, with failed rules in `broken`."""
    reading_fields = {
        f.name: f.dataType for f in signal.silver if f.name not in DATE_PARTS
    }
    schema = struct(**reading_fields, broken=STRING, date=DATE)
    return lake.table(
        f"quarantine/{signal.dataset}_held", schema, ("date",), signal.key
    )


def validate_zone_days(latest_readings: DataFrame, signal: Signal) -> DataFrame:
    """Validate the latest hourly readings per zone-day, including groups with null keys."""
    is_hour_aligned = is_whole_hour("datetime")
    is_hourly = F.expr("temporalGranularity <=> 'hourly'")
    rules = {
        "missing_hours": count_distinct_hours(
            F.when(is_hour_aligned, utc_hour("datetime"))
        )
        < 24,
        "no_key": F.col("zone").isNull() | F.col("date").isNull(),
        "no_values": F.bool_or(~has_generation()) if signal == MIX else F.lit(False),
        "not_hourly": F.bool_or(~is_hour_aligned | ~is_hourly),
    }
    failed_rules = F.concat_ws(
        ",", *(F.when(failed, name) for name, failed in rules.items())
    )
    by_zone_day = latest_readings.withColumn("date", utc_date("datetime")).groupBy(
        *_GROUP_KEYS
    )
    return by_zone_day.agg(failed_rules.alias("broken"))


@releasing_scratch()
def publish_checked(
    readings: Mapping[Signal, DataFrame],
    lookup: DataFrame,
    lake: Lake,
    dates: Dates | None = (),
    *,
    strict: bool = False,
) -> list[WriteReport]:
    """Validate every zone-day, build Gold from those that pass and quarantine the rest.

    `readings` may contain superseded versions and must include all zones for the dates it covers.
    Those dates and `dates` (`None` for all) are overwritten in every output table, so a rerun
    publishes days that now pass and removes days that now fail. With `strict`, a failed zone-day
    raises `DataQualityError` after the validation results are written, and nothing is published.
    Returns the write reports for the Gold tables.
    """

    def validate(signal: Signal) -> tuple[Signal, DataFrame, Dates | None]:
        latest_rows = materialize(
            keep_latest(readings[signal], signal.key, ["ingestion_timestamp"])
        )
        results = validate_zone_days(latest_rows, signal)
        covered_dates = (
            gate_results_table(lake, signal)
            .replace(results, dates, derived_from=latest_rows)
            .dates
        )
        if strict:
            require_empty(
                _failures(lake, signal, covered_dates),
                f"A day of {signal.name} is held",
            )
        target_dates = None if dates is None else covered_dates.union(dates)
        return (
            signal,
            latest_rows.withColumn("date", utc_date("datetime")),
            target_dates,
        )

    def publish(
        signal: Signal, latest_rows: DataFrame, target_dates: Dates | None
    ) -> list[WriteReport]:
        failures = materialize(_failures(lake, signal, target_dates))
        invalid_rows = join_group_summary(latest_rows, failures, _GROUP_KEYS).filter(
            "broken IS NOT NULL"
        )
        valid_rows = anti_join(latest_rows, failures, _GROUP_KEYS)
        _, reports = run_concurrently(
            lake.spark,
            partial(
                quarantined_readings_table(lake, signal).replace,
                invalid_rows,
                target_dates,
                derived_from=failures,
            ),
            partial(store_reports, valid_rows, lookup, lake, signal, target_dates),
        )
        return reports

    validated = run_concurrently(
        lake.spark, *(partial(validate, signal) for signal in readings)
    )
    published = run_concurrently(
        lake.spark, *(partial(publish, *args) for args in validated)
    )
    return [report for reports in published for report in reports]


def publish_silver(
    lake: Lake, signal: Signal, dates: Dates | None = None, *, checked: bool
) -> list[WriteReport]:
    """Rebuild Gold from Silver for `dates` (`None` for all), applying the gate if `checked`."""
    if not checked:
        return rebuild_gold(lake, signal, dates)
    readings = lake.silver(signal).read(dates)
    lookup = lake.zone_names().read()
    return publish_checked({signal: readings}, lookup, lake, dates)


def describe_gate(lake: Lake, lookup: DataFrame) -> DataFrame:
    """Return each zone-day's stored validation result with its quarantine and Gold row counts."""
    gold_by_signal = {
        MIX: lake.gold_relative_mix().read(),
        FLOWS: read_flow_reports(lake),
    }
    tagged_dfs = [
        df.select(F.lit(signal.name), *_GROUP_KEYS, F.lit(source_label), failed_rules)
        for signal in SIGNALS
        for source_label, df, failed_rules in (
            ("verdict", gate_results_table(lake, signal).read(), F.col("broken")),
            ("held", quarantined_readings_table(lake, signal).read(), F.lit(None)),
            ("gold", gold_by_signal[signal], F.lit(None)),
        )
    ]
    combined = reduce(DataFrame.union, tagged_dfs).toDF(
        "signal", *_GROUP_KEYS, "place", "broken"
    )
    counts = (
        F.count_if(F.col("place") == name).alias(f"{name}_rows")
        for name in ("held", "gold")
    )
    summary = combined.groupBy("signal", *_GROUP_KEYS).agg(
        F.max("broken").alias("broken"), *counts
    )
    return with_zone_names(summary, lookup, "zone")


def gold_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the valid mix and flow zone-days, and report what was quarantined and why."""
    lake = Lake.fresh(spark)
    lookup = read_input(spark, data_dir, "zone_lookup")
    publish_checked(
        {s: read_readings(spark, data_dir, s) for s in SIGNALS}, lookup, lake
    )
    return describe_gate(lake, lookup)


def _failures(lake: Lake, signal: Signal, dates: Dates | None) -> DataFrame:
    return gate_results_table(lake, signal).read(dates).filter("broken <> ''")
