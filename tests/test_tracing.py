"""Tests comparing flow tracing with a dense linear solver as the reference."""

from collections import defaultdict

import numpy as np
import pytest

from gridlake.operators.tracing import trace_supply
from gridlake.plans.analytics.supply import (
    EMISSION_FACTORS,
    consumption_mix_tracing,
    daily_carbon_intensity,
)
from gridlake.schemas import FLOW_READING, MIX, MIX_READING, SOURCES
from tests.brute_force import current_flow_rows, current_mix_rows, output_by_source
from tests.rows import flow_reading, frame, mix_reading, tuples


def solve_supply_dense(mix: list[dict], flows: list[dict]) -> dict[tuple, np.ndarray]:
    """Return supply in MW by source for each (zone, timestamp) with positive generation."""
    generation = defaultdict(dict)
    imports = defaultdict(list)
    for row in mix:
        if sum(output_by_source(row)) > 0:
            generation[row["datetime"]][row["zone"]] = output_by_source(row)
    for row in flows:
        if row["direction"] == "import" and row["power_mw"] > 0:
            imports[row["zone"], row["datetime"]].append(
                (row["flow_zone"], row["power_mw"])
            )

    supply_mix = {}
    for instant, generation_by_zone in generation.items():
        zones, injections = list(generation_by_zone), np.array(
            list(generation_by_zone.values())
        )
        total_supply, import_matrix = injections.sum(axis=1), np.zeros(
            (len(zones), len(zones))
        )
        for zone_idx, zone in enumerate(zones):
            for neighbour, mw in imports[zone, instant]:
                total_supply[zone_idx] += mw
                if neighbour in zones:
                    import_matrix[zone_idx, zones.index(neighbour)] += mw
                else:
                    injections[zone_idx, SOURCES.index("unknown")] += mw
        shares = np.linalg.solve(np.diag(total_supply) - import_matrix, injections)
        supply_mix |= {
            (zone, instant): mw
            for zone, mw in zip(zones, shares * total_supply[:, None])
        }
    return supply_mix


def assert_tracing_matches_reference(
    spark, generation: list[tuple], imports: list[tuple], task_rows: int
) -> None:
    zero_mix = dict.fromkeys(SOURCES, 0.0)
    mix = [
        mix_reading(zone, hour, 0, **zero_mix | {source: mw})
        for zone, hour, source, mw in generation
    ]
    flows = [
        flow_reading(zone, hour, 0, "import", neighbour, mw)
        for zone, hour, neighbour, mw in imports
    ]
    traced_df = trace_supply(
        frame(spark, MIX_READING, mix).select(*MIX.key, *SOURCES),
        frame(spark, FLOW_READING, flows).select(*MIX.key, "flow_zone", "power_mw"),
        task_rows,
    )
    actual = {row[:2]: row[2:] for row in tuples(traced_df)}
    expected = solve_supply_dense(mix, flows)
    assert actual.keys() == expected.keys()
    for key, expected_mw in expected.items():
        assert actual[key] == pytest.approx(expected_mw, abs=1e-8 * expected_mw.sum())


@pytest.mark.parametrize("task_rows", [1_000, 3])
def test_traces_chains_cycles_and_neighbours_without_generation_data(spark, task_rows):
    generation = [("A", 0, "wind", 90.0), ("B", 0, "gas", 80.0), ("C", 0, "coal", 70.0)]
    imports = [("B", 0, "A", 9.0), ("C", 0, "B", 8.0), ("A", 0, "C", 1.0)]
    unmatched_imports = [
        ("A", 0, "SILENT", 5.0),
        ("SILENT", 0, "B", 5.0),
        ("A", 1, "B", 2.0),
    ]
    assert_tracing_matches_reference(
        spark,
        [*generation, ("A", 1, "solar", 6.0)],
        imports + unmatched_imports,
        task_rows,
    )


@pytest.mark.parametrize("task_rows", [1_000, 7, 3])
def test_traces_cycle_with_flow_far_exceeding_generation(spark, task_rows):
    generation = [("A", 0, "wind", 0.25), ("B", 0, "gas", 0.75), ("C", 0, "oil", 5.0)]
    cycle_imports = [("A", 0, "B", 9_000.0), ("B", 0, "A", 9_000.0), ("A", 0, "A", 5.0)]
    upstream_imports = [
        ("A", 0, "C", 2.0),
        ("B", 0, "SILENT", 1.0),
        ("C", 0, "SILENT", 3.0),
    ]
    assert_tracing_matches_reference(
        spark, generation, cycle_imports + upstream_imports, task_rows
    )


@pytest.mark.parametrize(
    ("ring", "task_rows"),
    [(2, 100_000), (3, 100_000), (1_002, 100_000), (1_002, 1_500)],
)
def test_traces_many_zones_in_high_flow_cycles(spark, ring, task_rows):
    zones = range(1_002)
    generation = [(f"Z{n}", 0, SOURCES[n % 7], 0.25 + n % 3) for n in zones]
    imports = [
        (f"Z{n}", 0, f"Z{n - n % ring + (n + 1) % ring}", 9_000.0) for n in zones
    ]
    assert_tracing_matches_reference(spark, generation, imports, task_rows)


def test_traces_mesh_of_high_flow_cycles(spark):
    zones = range(40 * 40)
    generation = [(f"Z{n}", 0, SOURCES[n // 200], 1.0) for n in zones]
    offsets = (-40, -1, 1, 40)
    imports = [
        (f"Z{n}", 0, f"Z{n + offset}", 900.0 + offset)
        for n in zones
        for offset in offsets
        if n + offset in zones
    ]
    assert_tracing_matches_reference(spark, generation, imports, 100_000)


def compute_daily_supply(mix: list[dict], flows: list[dict]) -> dict[tuple, np.ndarray]:
    daily_supply = defaultdict(float)
    for (zone, instant), mw in solve_supply_dense(mix, flows).items():
        daily_supply[zone, instant.date()] += mw
    return daily_supply


def test_daily_shares_match_reference(spark, data_dir):
    daily_supply = compute_daily_supply(
        current_mix_rows(data_dir), current_flow_rows(data_dir)
    )
    expected = {
        (*zone_day, source): share
        for zone_day, mwh in daily_supply.items()
        for source, share in zip(SOURCES, mwh / mwh.sum())
        if share >= 0.001
    }
    actual = {
        row[:3]: row[3] for row in tuples(consumption_mix_tracing(spark, data_dir))
    }
    assert actual == pytest.approx(expected, abs=1e-9)


def test_daily_carbon_intensity_matches_reference(spark, data_dir):
    mix = current_mix_rows(data_dir)
    factors = [EMISSION_FACTORS[source] for source in SOURCES]
    daily_generation = compute_daily_supply(mix, [])
    daily_supply = compute_daily_supply(mix, current_flow_rows(data_dir))
    actual = {
        row[:2]: row[2:] for row in tuples(daily_carbon_intensity(spark, data_dir))
    }
    assert actual.keys() == daily_generation.keys()
    for zone_day, metrics in actual.items():
        generation = daily_generation[zone_day]
        supply = daily_supply[zone_day]
        expected = (
            generation.sum(),
            generation @ factors / generation.sum(),
            supply.sum(),
            supply @ factors / supply.sum(),
        )
        assert metrics == pytest.approx(expected)
