"""Structural validation and schema drift detection for provider payloads."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.functions import documents as json
from gridlake.functions.times import is_whole_hour, parse_instant
from gridlake.operators.triage import validate_responses
from gridlake.plans.etl.landing import history_responses
from gridlake.schemas import (
    DIRECTIONS,
    FLOWS,
    MIX,
    MIX_VALUES,
    SIGNALS,
    SOURCES,
    Signal,
)
from gridlake.sources.inputs import read_input, read_responses
from gridlake.sources.lake import Lake
from gridlake.sources.provider import GRANULARITY

EXPECTED_UNIT = "MW"


def find_violations(payloads: DataFrame, signal: Signal) -> DataFrame:
    """Return one row per payload and violated rule, with the violation count.

    All rules are evaluated within the payload's row, so no shuffle is needed.
    """
    timestamps = F.array_compact(F.transform("history.datetime", parse_instant))
    rules = _payload_rules() | _entry_rules(signal, F.col("instants"))
    counts = F.create_map(
        *(part for name, expr in rules.items() for part in (F.lit(name), expr))
    )
    rule_results = payloads.withColumn("instants", timestamps).select(
        F.lit(signal.name).alias("signal"),
        "payload_id",
        "zone",
        F.explode(counts).alias("rule", "violations"),
    )
    return rule_results.filter("violations > 0")


def _payload_rules() -> dict[str, Column]:
    violation_conditions = {
        "no_zone": F.coalesce("zone", F.lit("")) == "",
        "bad_unit": ~F.col("unit").eqNullSafe(EXPECTED_UNIT),
        "bad_granularity": ~F.col("temporalGranularity").eqNullSafe(GRANULARITY),
        "no_history": F.coalesce(F.array_size("history"), F.lit(0)) == 0,
    }
    return {
        name: condition.cast("long") for name, condition in violation_conditions.items()
    }


def _entry_rules(signal: Signal, timestamps: Column) -> dict[str, Column]:
    """Count the entries violating each rule. `timestamps` holds the history's valid datetimes."""

    def has_no_values(entry: Column) -> Column:
        if signal == MIX:
            return _min_value(entry, signal).isNull()
        return F.coalesce(*(entry[direction] for direction in DIRECTIONS)).isNull()

    def count_entries(predicate: Callable[[Column], Column]) -> Column:
        return F.array_size(F.filter("history", predicate))

    return {
        "bad_datetime": F.array_size("history") - F.array_size(timestamps),
        "bad_updated_at": count_entries(
            lambda entry: parse_instant(entry["updatedAt"]).isNull()
        ),
        "off_hour": F.array_size(F.filter(timestamps, lambda ts: ~is_whole_hour(ts))),
        "repeated_hour": F.array_size(timestamps)
        - F.array_size(F.array_distinct(timestamps)),
        "no_values": count_entries(has_no_values),
        "negative_value": count_entries(lambda entry: _min_value(entry, signal) < 0),
    }


def _min_value(entry: Column, signal: Signal) -> Column:
    if signal == MIX:
        return F.least(*(entry["mix"][source] for source in SOURCES))
    return F.least(
        *(F.array_min(F.map_values(entry[direction])) for direction in DIRECTIONS)
    )


def profile_fields(responses: DataFrame) -> DataFrame:
    """Profile the field names and JSON types at the payload, entry and mix levels.

    A field that is not `declared`, or that has more than one type, indicates schema drift.
    """
    response_columns = ("signal", "response_id", "fetched_at")
    parsed = F.col("parsed")
    objects = (
        validate_responses(history_responses(responses))
        .withColumn(
            "payload", json.extract_json_value(parsed, kind=json.JSON_OBJECT_TYPE)
        )
        .withColumn(
            "entries",
            json.extract_json_value(
                parsed, ".history", f"array<{json.JSON_OBJECT_TYPE}>"
            ),
        )
        .select(
            *response_columns, F.explode(_objects_by_level()).alias("level", "objects")
        )
        .select(*response_columns, "level", F.explode("objects").alias("object"))
    )
    fields = objects.select(
        *response_columns, "level", F.explode("object").alias("field", "value")
    )
    field_type = json.json_type(F.col("value")).alias("json_type")
    per_response = fields.groupBy(
        *response_columns, "level", "field", field_type
    ).count()
    field_stats = per_response.groupBy("signal", "level", "field", "json_type").agg(
        F.sum("count").alias("occurrences"),
        F.count("*").alias("responses"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )
    field_path = F.concat_ws("/", "signal", "level", "field")
    return field_stats.withColumn("declared", field_path.isin(_declared_places()))


def _objects_by_level() -> Column:
    levels = {
        "payload": F.array("payload"),
        "entry": F.col("entries"),
        "mix": F.transform(
            "entries", lambda e: F.try_variant_get(e["mix"], "$", json.JSON_OBJECT_TYPE)
        ),
    }
    return F.map_from_arrays(F.lit(list(levels)), F.array(*levels.values()))


def _declared_places() -> list[str]:
    """Return the `signal/level/field` path of every declared field a response may contain."""
    levels = {f"{MIX.name}/mix": MIX_VALUES.names}
    for signal in SIGNALS:
        levels[f"{signal.name}/payload"] = set(signal.payload.names) - {"payload_id"}
        levels[f"{signal.name}/entry"] = signal.entry.names
    return sorted(
        f"{level}/{name}" for level, names in levels.items() for name in names
    )


def payload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate both payload tables, then write and return the rule violations per payload."""
    mix = find_violations(read_input(spark, data_dir, "mix_payloads"), MIX)
    violations = mix.union(
        find_violations(read_input(spark, data_dir, "flow_payloads"), FLOWS)
    )
    report = Lake.fresh(spark).table("reports/payload_violations", violations.schema)
    report.replace(violations.hint("rebalance"), derived_from=violations)
    return report.read()


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each response field and type, when it was seen and whether the field is declared."""
    return profile_fields(read_responses(spark, data_dir))
