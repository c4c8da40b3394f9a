"""Helpers for comparing results against reference SQL and inspecting query plans."""

import math
import re
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run `sql` in DuckDB, with a view for each table in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final plan if `df` has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def fixed_shuffle_partitions(plan: str) -> list[int]:
    """Return the partition count of each shuffle that AQE cannot coalesce, last shuffle first."""
    return [int(count) for count in re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan)]


@contextmanager
def recording_writes() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written inside the block, from any thread."""
    plans = []
    original_init = DataFrameWriter.__init__

    def record_plan(writer: DataFrameWriter, df: DataFrame) -> None:
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    with patch.object(DataFrameWriter, "__init__", record_plan):
        yield plans


def assert_scalable(df_or_plan: DataFrame | str) -> None:
    """Assert there is no cross or nested loop join, single partition or row-wise Python UDF."""
    forbidden_ops = (
        "CartesianProduct",
        "NestedLoopJoin",
        "SinglePartition",
        "BatchEvalPython",
    )
    plan = df_or_plan if isinstance(df_or_plan, str) else get_physical_plan(df_or_plan)
    violations = [
        line.lstrip()
        for line in plan.splitlines()
        if any(op in line for op in forbidden_ops)
    ]
    assert not violations, violations


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables are equal, ignoring row order and with a float tolerance of 1e-9."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _normalize_table(table: pa.Table) -> pa.Table:
    """Make all columns nullable and cast timestamps to timezone-naive UTC."""
    return table.cast(
        pa.schema(
            (
                field.name,
                pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
            )
            for field in table.schema
        )
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by(
        [(field.name, "ascending") for field in fields_floats_last]
    )
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
