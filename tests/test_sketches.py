"""Tests that approximate aggregates match the exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from gridlake.plans.analytics.sketches import (
    QUANTILES,
    distinct_keys_approx,
    flow_quantiles_approx,
)
from gridlake.schemas import FLOWS
from tests.brute_force import current_flow_rows
from tests.rows import records


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for row in sorted(current_flow_rows(data_dir), key=lambda row: row["power_mw"]):
        for zone in (row["zone"], None):
            groups[zone, row["direction"]].append(row["power_mw"])

    actual = records(flow_quantiles_approx(spark, data_dir))
    assert len(actual) == len(groups)
    for row in actual:
        values = groups[row["zone"], row["direction"]]
        assert (row["readings"], row["max_mw"]) == (len(values), values[-1])
        tolerance = 0.005 * len(values) + 1
        for name, quantile in QUANTILES.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
            )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    rows_by_period = defaultdict(list)
    readings = pq.read_table(
        f"{data_dir}/flow_readings.parquet", columns=list(FLOWS.key)
    )
    for row in readings.drop_null().to_pylist():
        day = row["datetime"].date()
        for period in (("day", day), ("month", day.replace(day=1)), ("all", None)):
            rows_by_period[period].append(row)

    actual = records(distinct_keys_approx(spark, data_dir))
    assert len(actual) == len(rows_by_period)
    for summary in actual:
        rows = rows_by_period[summary["level"], summary["period_start"]]
        keys = {tuple(row.values()) for row in rows}
        borders = {(row["zone"], row["flow_zone"]) for row in rows}
        assert summary["row_count"] == len(rows)
        assert summary["approx_keys"] == pytest.approx(len(keys), rel=0.05, abs=2)
        assert summary["approx_borders"] == pytest.approx(len(borders), rel=0.05, abs=2)
