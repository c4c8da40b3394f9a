"""Test helpers for building input rows and collecting results."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridlake.sources.inputs import INPUT_SCHEMAS

ORIGIN = datetime(2025, 1, 1, tzinfo=UTC)
DAY = ORIGIN.date()
NEXT_DAY = DAY + timedelta(days=1)


def at(hours: float | None) -> datetime | None:
    """Return the timestamp `hours` hours after the start of `DAY`."""
    return None if hours is None else ORIGIN + timedelta(hours=hours)


def timestamp_text(hours: float | str | None) -> str | None:
    """Return `at(hours)` in the provider's format. Strings and `None` are returned unchanged."""
    if hours is None or isinstance(hours, str):
        return hours
    return at(hours).isoformat(timespec="milliseconds").replace("+00:00", "Z")


def mix_reading(zone: str | None, hour: float | None, fetched: float, **values) -> dict:
    return {
        "zone": zone,
        "datetime": at(hour),
        "ingestion_timestamp": at(fetched),
        **values,
    }


def flow_reading(
    zone: str | None,
    hour: float | None,
    fetched: float,
    direction: str,
    other: str,
    mw: float,
) -> dict:
    return mix_reading(
        zone, hour, fetched, direction=direction, flow_zone=other, power_mw=mw
    )


def entry(hour: float | str | None, **fields) -> dict:
    """Build a history entry, such as `entry(3, mix={"wind": 5})`."""
    return {
        "datetime": timestamp_text(hour),
        "updatedAt": timestamp_text(hour),
        **fields,
    }


def flow_entry(
    hour: float | str | None, imports: dict | None, exports: dict | None = None
) -> dict:
    return entry(hour, **{"import": imports, "export": exports})


def body(zone: str | None, history: list | None) -> dict:
    return {
        "zone": zone,
        "temporalGranularity": "hourly",
        "unit": "MW",
        "history": history,
    }


def payload(
    payload_id: int | None, zone: str | None, fetched: float, history: list | None
) -> dict:
    lineage = {
        "ingestion_timestamp": timestamp_text(fetched),
        "source_url": "https://provider.test/",
    }
    return {"payload_id": payload_id, **body(zone, history), **lineage}


def response(
    response_id: int,
    signal: str,
    zone: str | None,
    fetched: float,
    content: dict | str | None,
    status: int | None = 200,
) -> dict:
    """Build an API response log row. Dict content is serialized to JSON; strings are kept as is."""
    return {
        "response_id": response_id,
        "signal": signal,
        "zone": zone,
        "source_url": f"https://provider.test/{signal}",
        "fetched_at": at(fetched),
        "status": status,
        "body": json.dumps(content) if isinstance(content, dict) else content,
    }


def _table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def frame(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from `rows`. Missing fields default to null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_table(schema, rows), schema)


def write_rows(path: Path, schema: StructType, rows: Iterable[dict]) -> None:
    """Write `rows` to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_table(schema, rows), path)


def write_inputs(data_dir: Path, **rows_by_table: list[dict]) -> str:
    """Write all input tables and return the directory. Tables not in `rows_by_table` are empty."""
    for table, schema in INPUT_SCHEMAS.items():
        write_rows(data_dir / f"{table}.parquet", schema, rows_by_table.get(table, []))
    return str(data_dir)


def records(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, preserving row order and converting timestamps to UTC."""
    table = df.toArrow()
    utc_fields = [
        (
            field.name,
            (
                pa.timestamp("us", "UTC")
                if pa.types.is_timestamp(field.type)
                else field.type
            ),
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(utc_fields)).to_pylist()


def tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples of the given columns (all by default), sorted with nulls first."""
    rows = [
        tuple(row.values()) for row in records(df.select(*columns) if columns else df)
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def data_files(data_dir: str) -> dict[str, bytes]:
    """Return the contents of every non-hidden file under `data_dir`, keyed by relative path."""
    paths = (path for path in Path(data_dir).rglob("[!._]*") if path.is_file())
    return {path.relative_to(data_dir).as_posix(): path.read_bytes() for path in paths}
