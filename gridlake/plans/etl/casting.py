"""Cast loosely typed JSON to a declared schema and count cast failures."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from gridlake.functions import documents as json
from gridlake.functions.times import parse_instant
from gridlake.operators.triage import accepted, require_empty
from gridlake.schemas import (
    BOOLEAN,
    DOUBLE,
    MEASURE_PATHS,
    MIX,
    STRING,
    TIMESTAMP,
    Signal,
)
from gridlake.sources.inputs import read_responses

_TEXT_PARSERS = {DOUBLE: json.parse_number, TIMESTAMP: parse_instant}
_VALUE_CONVERTERS = {BOOLEAN: json.as_boolean, STRING: json.as_string}


@dataclass(frozen=True)
class TargetColumn:
    """A typed column to extract from each history entry.

    Attributes:
        paths: Candidate JSON paths in the entry. The first value that casts successfully is used.
        counted: Whether a cast failure counts toward `bad_values`.
    """

    name: str
    kind: DataType
    paths: tuple[tuple[str, ...], ...]
    counted: bool = True

    def value(self, entry: Column) -> Column:
        """Return the typed value, or null if no path has a value that can be cast."""
        return F.coalesce(*(self._value_at(entry, path) for path in self.paths))

    def is_present(self, entry: Column) -> Column:
        """Return whether any path has a value other than JSON null."""
        return F.coalesce(
            *(_extract_field(entry, path, "string") for path in self.paths)
        ).isNotNull()

    def _value_at(self, entry: Column, path: tuple[str, ...]) -> Column:
        if self.kind in _VALUE_CONVERTERS:
            return _VALUE_CONVERTERS[self.kind](_extract_field(entry, path, "variant"))
        text = _extract_field(entry, path, "string")
        return (
            _TEXT_PARSERS[self.kind](text)
            if self.kind in _TEXT_PARSERS
            else text.try_cast(self.kind)
        )


MIX_COLUMNS = (
    TargetColumn("datetime", TIMESTAMP, (("datetime",),)),
    TargetColumn("updatedAt", TIMESTAMP, (("updatedAt",),)),
    TargetColumn(
        "isEstimated",
        BOOLEAN,
        (("isEstimated",), ("mix", "isEstimated")),
        counted=False,
    ),
    *(
        TargetColumn(name, DOUBLE, (("mix", *path),))
        for name, path in MEASURE_PATHS.items()
    ),
)


def _extract_field(entry: Column, path: tuple[str, ...], target_type: str) -> Column:
    return F.try_variant_get(
        entry, "$" + "".join(f'["{name}"]' for name in path), target_type
    )


def cast_entries(
    responses: DataFrame,
    signal: Signal = MIX,
    columns: Sequence[TargetColumn] = MIX_COLUMNS,
    *,
    strict: bool = False,
) -> DataFrame:
    """Explode accepted responses into one row per entry, with `columns` and `bad_values`.

    Missing values become null and undeclared fields are dropped. `bad_values` counts non-null
    values that could not be cast. If `strict` is set, any bad value raises `DataQualityError`.
    """
    parsed, entry = F.col("parsed"), F.col("entry")
    entries = accepted(responses, signal.name).select(
        "response_id",
        json.as_string(json.extract_json_value(parsed, ".zone")).alias("zone"),
        json.extract_json_value(parsed, ".history", "array<variant>").alias("history"),
    )
    typed_entries = entries.select(
        "response_id", F.posexplode("history").alias("position", "entry"), "zone"
    ).withColumns({column.name: column.value(entry) for column in columns})
    cast_failure_flags = [
        (F.col(f"`{column.name}`").isNull() & column.is_present(entry)).cast("int")
        for column in columns
        if column.counted
    ]
    result = typed_entries.withColumn(
        "bad_values", sum(cast_failure_flags, F.lit(0))
    ).drop("entry")
    if strict:
        invalid_entries = result.filter("bad_values > 0").select(
            "response_id", "position"
        )
        require_empty(invalid_entries, "An entry has a value that cannot be cast")
    return result


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the entries of all accepted mix responses to Silver types and count cast failures."""
    return cast_entries(read_responses(spark, data_dir))
