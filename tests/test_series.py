"""Tests that operators which partition a long series match a single-pass computation."""

from itertools import groupby
from pathlib import Path
from random import Random
from statistics import median

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gridlake.operators import ordering
import gridlake.operators.series
from gridlake.operators.series import (
    BLOCK_HOURS,
    find_consecutive_hours,
    with_lagged_values,
    with_episodes,
)
from gridlake.plans.quality.meters import find_outliers
from gridlake.sources.inputs import read_input
from tests.rows import ORIGIN, at, frame, tuples

# The first hour of a block, as an offset from ORIGIN.
BLOCK_BOUNDARY_HOUR = -int(ORIGIN.timestamp()) // 3600 % BLOCK_HOURS

HOURS_BY_CASE = {
    "spans whole blocks": range(
        BLOCK_BOUNDARY_HOUR - 2, BLOCK_BOUNDARY_HOUR + 2 * BLOCK_HOURS + 2
    ),
    "short on both sides": range(BLOCK_BOUNDARY_HOUR - 2, BLOCK_BOUNDARY_HOUR + 2),
    "broken at the edge": [
        *range(BLOCK_BOUNDARY_HOUR - 4, BLOCK_BOUNDARY_HOUR),
        *range(BLOCK_BOUNDARY_HOUR + 1, BLOCK_BOUNDARY_HOUR + 5),
    ],
    "a block apart": [
        *range(BLOCK_BOUNDARY_HOUR - 3, BLOCK_BOUNDARY_HOUR),
        *range(
            BLOCK_BOUNDARY_HOUR + BLOCK_HOURS, BLOCK_BOUNDARY_HOUR + BLOCK_HOURS + 3
        ),
    ],
    "scattered": sorted(
        Random(1).sample(range(BLOCK_BOUNDARY_HOUR - 60, BLOCK_BOUNDARY_HOUR + 60), 100)
    ),
}


@pytest.fixture
def hours(spark):
    rows = [
        (zone, at(hour), hour)
        for zone, series in HOURS_BY_CASE.items()
        for hour in series
    ]
    return frame(spark, "zone string, datetime timestamp, value long", rows)


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so that even small inputs span multiple partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("lag", [1, 24])
def test_lagged_values_cross_block_boundaries(hours, lag):
    expected = [
        (zone, at(hour), hour, hour - lag if hour - lag in series else None)
        for zone, series in HOURS_BY_CASE.items()
        for hour in series
    ]
    assert tuples(
        with_lagged_values(hours, ["zone"], lag, before=F.col("value"))
    ) == sorted(expected)


def test_consecutive_hours_are_merged_across_block_boundaries(hours):
    expected = []
    for zone, series in HOURS_BY_CASE.items():
        for _, group in groupby(enumerate(series), lambda pair: pair[1] - pair[0]):
            run = [hour for _, hour in group]
            if len(run) >= 4:
                expected.append((zone, at(run[0]), at(run[-1]), len(run), sum(run)))
    assert tuples(
        find_consecutive_hours(hours, ["zone"], 4, total=F.col("value"))
    ) == sorted(expected)


@pytest.mark.usefixtures("uncoalesced")
@pytest.mark.parametrize("task_rows", [1_000, 10])
def test_episodes_are_numbered_across_range_partitions(spark, task_rows):
    rng = Random(2)
    states = {
        "hot": rng.choices([None, 1, 1, 1, 2], k=150),
        "constant": [1] * 100,
        "alternating": [1, 2] * 25,
        "single": [None],
    }
    rows = [
        (key, *pair) for key, values in states.items() for pair in enumerate(values)
    ]
    rng.shuffle(rows)
    expected = [
        (
            key,
            step,
            state,
            len(list(groupby(states[key][: step + 1]))),
            step + 1 if step + 1 < len(states[key]) else None,
        )
        for key, step, state in rows
    ]
    steps_df = frame(spark, "key string, step int, state int", rows + rows[:50])
    episodes_df = with_episodes(steps_df, ["key"], ["step"], F.col("state"), task_rows)
    assert tuples(episodes_df) == sorted(expected)


def test_only_skewed_keys_are_range_partitioned(spark, monkeypatch):
    partitioned_keys = []
    number_in_ranges = gridlake.operators.series._number_in_ranges

    def spy_number_in_ranges(df, *args):
        partitioned_keys.extend(set(tuples(df, "key")))
        return number_in_ranges(df, *args)

    monkeypatch.setattr(
        gridlake.operators.series, "_number_in_ranges", spy_number_in_ranges
    )
    rows = [
        (key, step) for key, size in ((None, 4), ("small", 3)) for step in range(size)
    ]
    steps_df = frame(spark, "key string, step int", rows)
    assert (
        with_episodes(steps_df, ["key"], ["step"], F.lit(1), task_rows=3).count() == 7
    )
    assert partitioned_keys == [(None,)]


def test_running_totals_and_medians_across_magnitude_bands(spark):
    rng = Random(3)
    groups = {
        "wide": [rng.choice([-1, 1]) * rng.randrange(10**6) / 4 for _ in range(200)],
        "ties": [0.0, 0.0, 1.0, 1.0],
        None: [-2.0, 0.0, 5.0],
    }
    rows = [
        (key, *pair) for key, values in groups.items() for pair in enumerate(values)
    ]
    df = frame(spark, "key string, id int, value double", rows)
    value_col = F.col("value")

    band = ordering.magnitude_band(value_col)
    totals_df = ordering.with_running_totals(
        df, ["key"], ["value", "id"], band, mw=value_col
    )
    for key, row_id, row_value, total, preceding_total in tuples(totals_df, "*"):
        preceding_values = [
            v for i, v in enumerate(groups[key]) if (v, i) < (row_value, row_id)
        ]
        assert (total, preceding_total) == (sum(groups[key]), sum(preceding_values))

    medians = tuples(ordering.compute_exact_medians(df, ["key"], value_col, "median"))
    assert set(medians) == {
        (key, median(values), len(values)) for key, values in groups.items()
    }


def test_outliers_are_unchanged_when_groups_are_split(spark, odd_dir):
    readings_df = read_input(spark, odd_dir, "mix_readings")
    unsplit_outliers = tuples(find_outliers(readings_df))
    assert unsplit_outliers
    assert tuples(find_outliers(readings_df, task_rows=1)) == unsplit_outliers


@pytest.mark.usefixtures("uncoalesced")
def test_write_sorted_orders_rows_across_files(spark, tmp_path):
    values = [None, *range(500)]
    df = frame(
        spark,
        "value int",
        [(value,) for value in Random(4).sample(values, len(values))],
    )
    numbered_df = ordering.write_sorted(df, ["value"], str(tmp_path / "export"))
    files = sorted(Path(tmp_path, "export").glob("*.parquet"))
    assert len(files) > 1
    assert [
        value for path in files for value in pq.read_table(path)["value"].to_pylist()
    ] == values
    assert tuples(numbered_df) == list(enumerate(values, 1))
