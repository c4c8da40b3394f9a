"""Strict, typed JSON parsing and extraction.

Spark's JSON functions are lenient: they ignore text after the first value, and cast `true` or
`"NaN"` to numbers. These wrappers accept only what the JSON grammar allows.
"""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, AtomicType, DataType, MapType, StructType

from gridlake.schemas import BOOLEAN, DOUBLE, STRING, extend, struct

JSON_OBJECT_TYPE = "map<string,variant>"

_NUMBER_PATTERN = r"\A-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?\z"

# Whitespace between tokens is always adjacent to punctuation. Checking for that is much cheaper
# than tokenizing the text.
_WHITESPACE_PRECHECK_PATTERN = r"\s(?:[\[\]{},:]|(?<=[\[\]{},:]\s))"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_MINIFY_PATTERN = rf'\G((?:[^"\s]++|{_STRING_PATTERN})*+)\s*+'
_TOKEN_PATTERN = rf'{_STRING_PATTERN}|[\[\]{{}},]|[^"\[\]{{}},]++'

# Casting to this type checks whether a value is an object without reading its contents.
_EMPTY_STRUCT_TYPE = "struct<>"

_CORRUPT_RECORD_COLUMN = "_misfit"
_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Keep the last value of a duplicate JSON key instead of failing the whole document.

    Spark exposes this only as a session-level setting.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def pushdown_barrier(value: Column) -> Column:
    """Wrap `value` in a single-row generator to block predicate pushdown.

    Spark inlines an expression into every filter pushed below it. Filters on a generator's output
    cannot be pushed down, which avoids repeating an expensive parse.
    """
    return F.explode(F.array(value))


def parse_wrapped_json(text: Column) -> Column:
    """Parse `text` as the first element of a variant array; null unless exactly one JSON value.

    The text's hash is appended as a sentinel. It parses as the second element only if nothing but
    whitespace follows the first value.
    """
    sentinel = F.xxhash64(text)
    wrapped_text = F.concat(
        F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    validated = F.filter(
        F.array(F.try_parse_json(wrapped_text)),
        lambda parsed: F.try_variant_get(parsed, "$[1]", "long") == sentinel,
    )
    return F.get(validated, 0)


def extract_json_value(
    wrapped: Column, path: str = "", kind: str = "variant"
) -> Column:
    """Extract the root of a `parse_wrapped_json` result, or the value at a `path` like `.history`.

    Return null if the value cannot be cast to `kind`.
    """
    return F.try_variant_get(wrapped, f"$[0]{path}", kind)


def field_names(wrapped: Column) -> Column:
    """Return the keys of a `parse_wrapped_json` value, or null if it is not an object."""
    return F.map_keys(
        extract_json_value(wrapped, kind=f"map<string,{_EMPTY_STRUCT_TYPE}>")
    )


def array_length(wrapped: Column, path: str) -> Column:
    """Return the array length at `path` in a `parse_wrapped_json` value; null if not an array."""
    return F.array_size(
        extract_json_value(wrapped, path, f"array<{_EMPTY_STRUCT_TYPE}>")
    )


def as_string(value: Column) -> Column:
    """Extract a string from a variant, or return null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_boolean(value: Column) -> Column:
    """Extract a boolean from a variant, or return null for any other type."""
    return F.when(F.schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def parse_number(text: Column) -> Column:
    """Parse `text` as a finite JSON number, or return null if it is not one."""
    number = text.try_cast("double")
    return F.when(text.rlike(_NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)


def json_type(value: Column) -> Column:
    """Return the JSON type name of a variant."""
    scalar_types = F.expr(
        "map('VOID', 'null', 'BOOLEAN', 'boolean', 'STRING', 'string')"
    )
    return (
        F.when(value.try_cast(_EMPTY_STRUCT_TYPE).isNotNull(), "object")
        .when(value.try_cast(f"array<{_EMPTY_STRUCT_TYPE}>").isNotNull(), "array")
        .otherwise(
            F.coalesce(scalar_types[F.schema_of_variant(value)], F.lit("number"))
        )
    )


def set_json_fields(
    text: Column, wrapped: Column, fields: Mapping[str, Column]
) -> Column:
    """Minify the non-empty JSON object `text` and add or overwrite the top-level `fields`.

    `wrapped` must be `parse_wrapped_json(text)`, and `text` must have at least one key that is not
    in `fields`. Whitespace between tokens and the overwritten fields are removed; all other tokens
    are preserved.
    """
    names = F.lit(list(fields))
    stripped = F.regexp_replace(text, _MINIFY_PATTERN, "$1")
    minified = F.when(text.rlike(_WHITESPACE_PRECHECK_PATTERN), stripped).otherwise(
        text
    )

    def build_prefix(obj: Column) -> Column:
        retained = F.filter(
            _split_members(obj),
            lambda member: ~F.array_contains(names, _member_name(member)),
        )
        filtered_prefix = F.concat(F.lit("{"), F.array_join(retained, ","))
        has_conflict = F.arrays_overlap(field_names(wrapped), names)
        return F.when(has_conflict, filtered_prefix).otherwise(
            F.left(obj, F.length(obj) - 1)
        )

    new_fields = F.struct(*(value.alias(name) for name, value in fields.items()))
    suffix = F.substr(F.to_json(new_fields, {"ignoreNullFields": "false"}), F.lit(2))
    return F.concat(F.transform(F.array(minified), build_prefix)[0], F.lit(","), suffix)


def _split_members(minified: Column) -> Column:
    """Split a minified JSON object into its top-level `"name":value` strings."""

    def scan_token(acc: Column, token: Column) -> Column:
        depth_delta = (
            F.when(token.isin("{", "["), 1).when(token.isin("}", "]"), -1).otherwise(0)
        )
        depth = acc["depth"] + depth_delta
        position = acc["place"] + F.length(token)
        ends_member = (depth == 0) | (depth == 1) & (token == ",")
        bounds = F.when(ends_member, F.array_append(acc["cuts"], position)).otherwise(
            acc["cuts"]
        )
        return F.struct(
            depth.alias("depth"), position.alias("place"), bounds.alias("cuts")
        )

    def slice_members(acc: Column) -> Column:
        bounds = acc["cuts"]
        ends = F.slice(bounds, 2, F.size(bounds))
        return F.transform(
            ends, lambda end, i: minified.substr(bounds[i] + 1, end - bounds[i] - 1)
        )

    initial = F.expr(
        "CAST(struct(0, 0, array(1)) AS struct<depth:int,place:int,cuts:array<int>>)"
    )
    return F.aggregate(
        F.regexp_extract_all(minified, F.lit(_TOKEN_PATTERN), 0),
        initial,
        scan_token,
        slice_members,
    )


def _member_name(member: Column) -> Column:
    """Return the unescaped key of a JSON object member."""
    return F.try_parse_json(F.regexp_extract(member, _STRING_PATTERN, 0)).cast("string")


def parse_typed_json(
    text: Column, schema: StructType, source: Column, id_field: str
) -> Column:
    """Parse the JSON object `text` into `schema`. Corrupt JSON raises an error naming `source`.

    Numeric and boolean strings are coerced, string fields accept any value as text, and other
    type mismatches become null. Documents that match the schema use Spark's fast typed parser;
    only the rest fall back to the slower variant parser.

    The fast parser ignores trailing content. Text that ends with the object's own `id_field` has
    none, so it skips the second parse that checks for it.
    """
    fast_parsed = F.from_json(
        text, extend(schema, **{_CORRUPT_RECORD_COLUMN: STRING}), _STRICT_JSON_OPTIONS
    )
    is_single_value = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1

    def cast_or_raise(fallback: Column) -> Column:
        error = F.raise_error(F.concat(F.lit("Corrupt JSON document in "), source))
        return F.when(fallback.isNull(), error).otherwise(
            _cast_from_strings(fallback, schema)
        )

    def accept_or_reparse(parsed: Column) -> Column:
        id_suffix = F.format_string(f'"{id_field}":%d}}', parsed[id_field])
        is_fully_parsed = (
            text.endswith(id_suffix) | text.endswith("}") & is_single_value
        )
        is_valid = parsed[_CORRUPT_RECORD_COLUMN].isNull() & is_fully_parsed
        fallback = extract_json_value(
            parse_wrapped_json(text), kind=_to_string_schema(schema).toDDL()
        )
        return F.when(
            is_valid & ~_has_duplicate_key_or_infinity(parsed, schema).eqNullSafe(True),
            parsed.dropFields(_CORRUPT_RECORD_COLUMN),
        ).otherwise(F.transform(F.array(fallback), cast_or_raise)[0])

    return F.transform(F.array(fast_parsed), accept_or_reparse)[0]


def _to_string_schema(kind: DataType) -> DataType:
    """Recursively replace the double and boolean types in `kind` with string."""
    if isinstance(kind, StructType):
        return struct(
            **{field.name: _to_string_schema(field.dataType) for field in kind}
        )
    if isinstance(kind, ArrayType):
        return ArrayType(_to_string_schema(kind.elementType))
    if isinstance(kind, MapType):
        return MapType(kind.keyType, _to_string_schema(kind.valueType))
    return STRING if kind in (DOUBLE, BOOLEAN) else kind


def _cast_from_strings(value: Column, kind: DataType) -> Column:
    """Cast a value of type `_to_string_schema(kind)` to `kind`."""
    if isinstance(kind, StructType):
        fields = [
            _cast_from_strings(value[f.name], f.dataType).alias(f.name) for f in kind
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(kind, ArrayType):
        return F.transform(
            value, lambda item: _cast_from_strings(item, kind.elementType)
        )
    if isinstance(kind, MapType):
        return F.transform_values(
            value, lambda _, item: _cast_from_strings(item, kind.valueType)
        )
    if kind == BOOLEAN:
        return F.when(value.isin("true", "false"), value == "true")
    return parse_number(value) if kind == DOUBLE else value


def _has_duplicate_key_or_infinity(value: Column, kind: DataType) -> Column:
    """Check `value` for duplicate map keys or infinite numbers, which the typed parser accepts."""
    if isinstance(kind, StructType):
        numbers = [value[f.name] for f in kind if f.dataType == DOUBLE]
        nested_fields = [f for f in kind if not isinstance(f.dataType, AtomicType)]
        checks = (
            _has_duplicate_key_or_infinity(value[f.name], f.dataType)
            for f in nested_fields
        )
        return reduce(or_, checks, _has_infinity(F.array(*numbers)))
    if isinstance(kind, ArrayType):
        return F.exists(
            value, lambda item: _has_duplicate_key_or_infinity(item, kind.elementType)
        )
    has_duplicate_key = F.size(F.array_distinct(F.map_keys(value))) < F.size(value)
    return has_duplicate_key | _has_infinity(F.map_values(value))


def _has_infinity(numbers: Column) -> Column:
    return F.arrays_overlap(numbers, F.expr("array(double('inf'), double('-inf'))"))
