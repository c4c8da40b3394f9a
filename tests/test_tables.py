"""Tests for partitioned tables: appends, overwrites and recovery from an interrupted rewrite."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gridlake.errors import UnsupportedFormatError
from gridlake.schemas import DATE, INT, struct
from gridlake.sources.lake import Lake
from gridlake.sources.tables import Table
from tests.rows import DAY, NEXT_DAY, data_files, frame, tuples

SCHEMA = struct(value=INT, date=DATE)


@pytest.fixture
def table(lake):
    return lake.table("numbers", SCHEMA, ("date",), ("value",))


def test_missing_table_reads_as_empty_dataframe_with_schema(table):
    assert table.read().dtypes == [("value", "int"), ("date", "date")]
    assert tuples(table.read()) == []


def test_append_reports_size_and_skips_empty_batches(spark, table):
    assert table.append(frame(spark, SCHEMA, [])).rows == 0
    assert not table.exists()
    batch_df = frame(spark, SCHEMA, [(1, DAY), (2, None)])
    reports = [table.append(batch_df), table.append(batch_df)]
    assert [(report.rows, report.columns) for report in reports] == [(2, 2), (2, 2)]
    assert tuples(table.read()) == [(1, DAY), (1, DAY), (2, None), (2, None)]
    assert tuples(table.read([None, NEXT_DAY])) == [(2, None), (2, None)]


def test_append_new_skips_existing_keys(spark, table):
    table.append_new(frame(spark, SCHEMA, [(1, DAY), (None, DAY)]), ["value"])
    report = table.append_new(
        frame(spark, SCHEMA, [(1, DAY), (None, DAY), (2, DAY)]), ["value"]
    )
    assert report.rows == 1
    assert tuples(table.read(), "value") == [(None,), (1,), (2,)]


def test_replace_writes_one_sorted_file_per_partition_and_preserves_others(
    spark, table
):
    table.replace(frame(spark, SCHEMA, [(0, DAY), (7, NEXT_DAY)]))
    table.replace(frame(spark, SCHEMA, [(3, DAY), (1, DAY), (2, DAY)]).repartition(3))
    (name,) = data_files(f"{table.path}/date={DAY}")
    assert pq.read_table(f"{table.path}/date={DAY}/{name}")["value"].to_pylist() == [
        1,
        2,
        3,
    ]
    assert tuples(table.read([NEXT_DAY])) == [(7, NEXT_DAY)]


def test_next_write_recovers_rewrite_interrupted_after_deleting_files(
    spark, table, monkeypatch
):
    table.append(frame(spark, SCHEMA, [(1, DAY), (2, NEXT_DAY)]))

    def fail_after_deleting_old_files(*_):
        for name in data_files(table.path):
            Path(table.path, name).unlink()
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Table, "_write_files", fail_after_deleting_old_files)
        table.rewrite(table.read_for_rewrite().withColumn("value", F.col("value") * 10))

    table.append(frame(spark, SCHEMA, [(3, DAY)]))
    assert tuples(table.read_for_rewrite()) == [(3, DAY), (10, DAY), (20, NEXT_DAY)]


def test_replace_clears_specified_partitions_with_no_new_rows(spark, table):
    table.replace(frame(spark, SCHEMA, [(1, DAY), (2, NEXT_DAY), (3, None)]))
    assert table.replace(frame(spark, SCHEMA, [(4, DAY)]), [DAY, None]).dates == {DAY}
    assert tuples(table.read()) == [(2, NEXT_DAY), (4, DAY)]
    table.replace(frame(spark, SCHEMA, []), dates=None)
    assert tuples(table.read()) == []


@pytest.mark.parametrize("table_format", ["orc", "delta"])
def test_writes_are_replicated_to_mirror_format(spark, tmp_path, table_format):
    try:
        lake = Lake(spark, str(tmp_path), mirror_format=table_format)
    except UnsupportedFormatError:
        assert table_format == "delta"
        pytest.skip("the session has no Delta connector")
    table = lake.table("numbers", SCHEMA, ("date",))
    table.append(frame(spark, SCHEMA, [(1, DAY), (2, NEXT_DAY), (5, None)]))
    assert table.replace(frame(spark, SCHEMA, [(3, DAY)]), [None]).rows == 1
    mirror_df = spark.read.format(table_format).load(f"{table.location}_{table_format}")
    assert tuples(mirror_df) == tuples(table.read()) == [(2, NEXT_DAY), (3, DAY)]


def test_format_without_connector_fails_fast(spark, tmp_path):
    with pytest.raises(UnsupportedFormatError, match="no connector"):
        Lake(spark, str(tmp_path), mirror_format="absent_format")
