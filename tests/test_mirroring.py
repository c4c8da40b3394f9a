"""Tests for repairing a Parquet mirror from its primary table."""

from datetime import timedelta
from unittest.mock import patch

import pytest

from gridlake.errors import UnsupportedFormatError
from gridlake.functions.times import date_partition_columns
from gridlake.plans.etl import mirroring
from gridlake.plans.etl.mirroring import (
    repair_mirror,
    silver_replicas,
    silver_mirror_sync,
)
from gridlake.plans.etl.silver import to_silver, load_readings
from gridlake.schemas import MIX, MIX_READING
from gridlake.sources.lake import Lake
from tests.rows import DAY, NEXT_DAY, data_files, frame, mix_reading, tuples


def test_repair_rewrites_only_mismatched_partitions_and_is_idempotent(spark, tmp_path):
    lake = Lake(spark, str(tmp_path), "orc")
    primary, mirror = silver_replicas(lake, MIX)
    wind_by_table = {
        primary: {0: 1.0, 1: None, 2: 3.0, 24: None, None: 5.0},
        mirror: {0: 1.0, 1: 0.0, 3: 4.0, 24: None, 48: 6.0},
    }
    for table, wind_by_hour in wind_by_table.items():
        readings = [
            mix_reading("FR", hour, 99, wind=mw) for hour, mw in wind_by_hour.items()
        ]
        table.replace(to_silver(frame(spark, MIX_READING, readings), MIX))
    in_sync_files = data_files(f"{mirror.path}/year=2025/month=1/day=2")

    assert tuples(repair_mirror(lake, MIX)) == [
        (None, 1, 0, 0, 0, True),
        (DAY, 1, 1, 1, 1, True),
        (NEXT_DAY, 0, 0, 1, 0, False),
        (DAY + timedelta(days=2), 0, 0, 0, 1, True),
    ]
    assert tuples(mirror.read()) == tuples(primary.read())
    assert data_files(f"{mirror.path}/year=2025/month=1/day=2") == in_sync_files
    assert set(tuples(repair_mirror(lake, MIX), "repaired")) == {(False,)}


def test_load_shuffles_once_and_repair_copies_without_shuffle(
    spark, tmp_path, small_tasks, written_plans
):
    lake = Lake(spark, str(tmp_path), "orc")
    primary, mirror = silver_replicas(lake, MIX)
    readings_df = frame(
        spark, MIX_READING, [mix_reading("FR", hour, 99) for hour in (0, 24, None)]
    )
    load_readings(readings_df.filter("datetime IS NULL"), Lake(spark, lake.root), MIX)
    assert written_plans[-1].count("Exchange") == 1

    primary.replace(to_silver(readings_df, MIX))
    repair_mirror(lake, MIX)
    assert [plan.count("Exchange") for plan in written_plans[-2:]] == [0, 0]
    assert tuples(mirror.read()) == tuples(primary.read())


def test_only_mismatched_zone_days_are_compared_row_by_row(spark, tmp_path):
    lake = Lake(spark, str(tmp_path), "orc")
    shared_rows = [
        mix_reading(zone, 0, 9, wind=1.0) for zone in ("DE", "DE", "ES", None)
    ]
    extra_rows_per_replica = [
        [mix_reading("FR", 0, 9, wind=1.0)],
        [mix_reading("FR", 0, 9, solar=1.0), shared_rows[2], shared_rows[2]],
    ]
    for table, rows in zip(silver_replicas(lake, MIX), extra_rows_per_replica):
        table.append(
            frame(spark, MIX_READING, shared_rows + rows).withColumns(
                date_partition_columns("datetime")
            )
        )
    with patch.object(
        mirroring, "_key_states", wraps=mirroring._key_states
    ) as key_states_spy:
        assert tuples(mirroring.compare_replicas(lake, MIX)) == [(DAY, 0, 2, 2, 0)]
    assert set(tuples(key_states_spy.call_args.args[0], "zone")) == {("ES",), ("FR",)}


@pytest.mark.parametrize("main_format", ["absent_format", "csv"])
def test_unsupported_format_raises_without_fallback(spark, empty_dir, main_format):
    with pytest.raises(UnsupportedFormatError, match=main_format):
        silver_mirror_sync(spark, empty_dir, main_format)
