"""Flatten nested payloads into hourly rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructType

from gridlake.functions.documents import pushdown_barrier
from gridlake.functions.times import date_partition_columns, parse_instant, utc_date
from gridlake.operators.conform import conform_to_schema, field_or_null, get_field_type
from gridlake.operators.latest import keep_latest
from gridlake.operators.sizing import repartition_if_large
from gridlake.schemas import (
    DIRECTIONS,
    DOUBLE,
    FLAGS,
    FLOWS,
    LONG,
    MEASURE_PATHS,
    MIX,
    STRING,
    Signal,
)

# Versions are ordered by ingestion time, then Bronze position, not by the provider's `updatedAt`.
FETCH_ORDER = ("ingestion_timestamp", "arrival")

_COMMON_COLUMNS = ("zone", "datetime", "updatedAt", "temporalGranularity", *FETCH_ORDER)


def explode_history(payloads_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per history entry, with parsed timestamps and the raw `entry`.

    A null or empty history yields one null entry. `reason` identifies the first malformed
    timestamp and is null for valid entries. The ingestion timestamp is read from the payload,
    falling back to the entry. Fields missing from the schema are read as null. `passthrough_cols`
    lists additional string fields to copy from the payload to each entry.
    """
    payload_id = field_or_null(payloads_df, LONG, "payload_id")
    header_cols = ("zone", "temporalGranularity", "ingestion_timestamp")
    fields = {
        name: field_or_null(payloads_df, STRING, name)
        for name in (*header_cols, *passthrough_cols)
    }
    content_hash = F.xxhash64(
        *(fields[name] for name in header_cols), F.to_json("history")
    )
    entries_df = payloads_df.select(
        *(value.alias(name) for name, value in fields.items()),
        # Payloads without an ID are ordered by source file, then by content hash.
        F.when(
            payload_id.isNull(), field_or_null(payloads_df, STRING, "source_file")
        ).alias("file"),
        F.coalesce(payload_id, content_hash).alias("payload_id"),
        "history",
    )
    entries_df = entries_df.select(
        "*", F.posexplode_outer("history").alias("position", "entry")
    )

    raw_timestamps = {
        name: field_or_null(entries_df, STRING, "entry", name)
        for name in ("datetime", "updatedAt", "ingestion_timestamp")
    }
    raw_timestamps["ingestion_timestamp"] = F.coalesce(
        "ingestion_timestamp", raw_timestamps["ingestion_timestamp"]
    )
    parsed_timestamps = F.struct(
        *(parse_instant(raw).alias(name) for name, raw in raw_timestamps.items())
    )
    error_reasons = [
        F.when(raw.isNotNull() & F.col(f"times.{name}").isNull(), f"malformed_{name}")
        for name, raw in raw_timestamps.items()
    ]
    return entries_df.withColumn("times", pushdown_barrier(parsed_timestamps)).select(
        "zone",
        "temporalGranularity",
        *passthrough_cols,
        "times.*",
        F.struct("file", "payload_id", "position").alias("arrival"),
        F.coalesce(*error_reasons).alias("reason"),
        "entry",
    )


def get_malformed_entries(entries_df: DataFrame) -> DataFrame:
    """Return the entries rejected from Silver, formatted for the quarantine table."""
    return entries_df.filter("reason IS NOT NULL").select(
        "zone",
        *FETCH_ORDER,
        "reason",
        F.to_json("entry").alias("entry"),
        utc_date("ingestion_timestamp").alias("ingestion_date"),
    )


def extract_mix_versions(entries_df: DataFrame) -> DataFrame:
    """Flatten valid mix entries. Flags are read from the entry, falling back to its `mix`."""
    flags = [
        F.coalesce(
            field_or_null(entries_df, data_type, "entry", name),
            field_or_null(entries_df, data_type, "entry", "mix", name),
        ).alias(name)
        for name, data_type in FLAGS.items()
    ]
    measures = [
        field_or_null(entries_df, DOUBLE, "entry", "mix", *path).alias(name)
        for name, path in MEASURE_PATHS.items()
    ]
    return entries_df.filter("reason IS NULL").select(
        *_COMMON_COLUMNS, *flags, *measures
    )


def extract_flow_versions(entries_df: DataFrame) -> DataFrame:
    """Return one row per non-null flow in each valid entry, for any set of neighbours.

    Nulls are dropped before deduplication, so a flow omitted by a newer fetch keeps its value.
    """
    direction_structs = [
        F.struct(
            F.lit(direction).alias("direction"),
            borders(entries_df, direction).alias("borders"),
        )
        for direction in DIRECTIONS
    ]
    return (
        entries_df.filter("reason IS NULL")
        .select(*_COMMON_COLUMNS, F.inline(F.array(*direction_structs)))
        .select(
            *_COMMON_COLUMNS,
            "direction",
            F.explode("borders").alias("flow_zone", "power_mw"),
        )
        .filter("power_mw IS NOT NULL")
    )


def borders(entries_df: DataFrame, direction: str) -> Column:
    """Return a map of neighbour to MW. Also accepts the struct produced by schema inference."""
    map_type = MapType(STRING, DOUBLE)
    if isinstance(get_field_type(entries_df, "entry", direction), StructType):
        return F.from_json(F.to_json(F.col("entry")[direction]), map_type)
    return field_or_null(entries_df, map_type, "entry", direction)


def versions(entries_df: DataFrame, signal: Signal) -> DataFrame:
    """Flatten a signal's entries into rows, including superseded versions."""
    return (
        extract_mix_versions(entries_df)
        if signal == MIX
        else extract_flow_versions(entries_df)
    )


def deduplicate_versions(df: DataFrame, signal: Signal) -> DataFrame:
    """Keep the latest version of each key and add the Silver partition columns."""
    partitioned_df = repartition_if_large(df, ["zone", "datetime"])
    return keep_latest(partitioned_df, signal.key, FETCH_ORDER).withColumns(
        date_partition_columns("datetime")
    )


def flatten(
    payloads_df: DataFrame, signal: Signal, *, ordered: bool = False
) -> DataFrame:
    """Flatten payloads into Silver rows. `ordered` sorts by key, at the cost of another shuffle."""
    silver_df = conform_to_schema(
        deduplicate_versions(versions(explode_history(payloads_df), signal), signal),
        signal.silver,
    )
    return silver_df.orderBy(*signal.key) if ordered else silver_df


def flatten_mix(payloads_df: DataFrame, *, ordered: bool = False) -> DataFrame:
    """Flatten mix payloads into one wide row per zone and hour."""
    return flatten(payloads_df, MIX, ordered=ordered)


def flatten_flows(payloads_df: DataFrame, *, ordered: bool = False) -> DataFrame:
    """Flatten flow payloads into one row per zone, hour, direction and neighbour."""
    return flatten(payloads_df, FLOWS, ordered=ordered)
