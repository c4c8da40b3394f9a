"""Tests for computing and writing daily imports, exports and generation shares."""

from pathlib import Path

import pytest

from gridlake.operators.daily import flow_report, relative_mix
from gridlake.operators.latest import get_latest_flows
from gridlake.plans.etl import gold
from gridlake.plans.etl.maintenance import reload_zone
from gridlake.plans.etl.silver import load_readings
from gridlake.schemas import (
    DIRECTIONS,
    FLOW_PAYLOAD,
    FLOW_READING,
    FLOWS,
    GOLD_FLOWS,
    MIX_READING,
    ZONE_NAME,
)
from gridlake.sources.inputs import read_input
from tests.rows import (
    DAY,
    NEXT_DAY,
    at,
    data_files,
    flow_entry,
    flow_reading,
    frame,
    mix_reading,
    payload,
    tuples,
    write_inputs,
)


@pytest.fixture
def lookup(spark):
    return frame(spark, ZONE_NAME, [("FR", "France"), ("DE", "Germany")])


@pytest.mark.parametrize(("direction", "mwh"), [("import", 70.0), ("export", 15.0)])
def test_flow_report_has_gross_totals_and_both_zone_names(
    spark, lookup, direction, mwh
):
    readings = [
        flow_reading("FR", 0, 5, "import", "DE", 40.0),
        flow_reading("FR", 1, 5, "import", "DE", 30.0),
        flow_reading("FR", 0, 5, "export", "DE", 15.0),
        flow_reading("DE", 0, 5, direction, "FR", 99.0),
    ]
    flows_df = frame(spark, FLOW_READING, readings).drop(
        "updatedAt", "temporalGranularity"
    )
    report_df = flow_report(flows_df, lookup, direction, "FR")
    assert report_df.columns == GOLD_FLOWS[direction].names
    assert tuples(report_df) == [("FR", DAY, "DE", mwh, at(5), "Germany", "France")]


def test_flow_report_groups_by_ingestion_timestamp_unless_whole_day_is_set(
    spark, lookup
):
    versions = [(0, 5, 10.0), (1, 5, 20.0), (1, 6, 25.0), (2, 6, 30.0)]
    readings = [
        flow_reading("FR", hour, fetched, "import", "XX", mw)
        for hour, fetched, mw in versions
    ]
    flows_df = get_latest_flows(frame(spark, FLOW_READING, readings))
    columns = ("ingestion_timestamp", "imports_mwh", "source_zone_name")
    per_fetch_df = flow_report(flows_df, lookup, "import")
    whole_day_df = flow_report(flows_df, lookup, "import", whole_day=True)
    assert tuples(per_fetch_df, *columns) == [(at(5), 10.0, None), (at(6), 55.0, None)]
    assert tuples(whole_day_df, *columns) == [(at(6), 65.0, None)]


def test_flow_report_rejects_unknown_direction(spark, lookup):
    with pytest.raises(ValueError, match="direction"):
        flow_report(frame(spark, FLOW_READING, []), lookup, "both")


def test_shares_round_ties_to_even_and_are_null_without_generation(spark, lookup):
    readings = [
        mix_reading("FR", 23, 30, wind=1.0, nuclear=799.0, flows_imports=500.0),
        mix_reading("FR", 24, 30, wind=0.0),
    ]
    shares_df = relative_mix(frame(spark, MIX_READING, readings), lookup)
    assert tuples(
        shares_df, "date", "wind_pct", "nuclear_pct", "coal_pct", "zone_name"
    ) == [
        (DAY, 0.12, 99.88, 0.0, "France"),
        (NEXT_DAY, None, None, None, "France"),
    ]


def test_overwriting_one_zone_preserves_other_zones_without_duplicates(
    spark, lookup, lake
):
    def make_imports(mw):
        readings = [
            flow_reading(zone, 0, 5, "import", "XX", mw) for zone in ("FR", "DE", None)
        ]
        return frame(spark, FLOW_READING, readings)

    gold.store_flow_report(make_imports(1.0), lookup, lake, "import")
    gold.store_flow_report(make_imports(1.0), lookup, lake, "import")
    gold.store_flow_report(make_imports(2.0), lookup, lake, "import", ["FR"])
    stored_df = lake.gold_flows("import").read()
    assert tuples(stored_df, "zone", "imports_mwh") == [
        (None, 1.0),
        ("DE", 1.0),
        ("FR", 2.0),
    ]


def test_empty_input_writes_nothing(spark, lookup, lake):
    reports = gold.store_flow_reports(
        get_latest_flows(frame(spark, FLOW_READING, [])), lookup, lake
    )
    reports.append(gold.store_relative_mix(frame(spark, MIX_READING, []), lookup, lake))
    assert [report.rows for report in reports] == [0, 0, 0]
    assert not Path(lake.root).exists()


def test_refresh_overwrites_only_affected_partitions_and_is_idempotent(
    spark, lookup, lake
):
    initial = [flow_reading("FR", hour, 30, "import", "DE", 1.0) for hour in (0, 24)]
    readings_df = frame(
        spark, FLOW_READING, [*initial, flow_reading("FR", 0, 50, "import", "DE", 2.0)]
    )
    gold.store_flow_reports(frame(spark, FLOW_READING, initial), lookup, lake)
    table = lake.gold_flows("import")
    unaffected_files = data_files(f"{table.path}/date={NEXT_DAY}")

    for _ in range(2):
        assert gold.refresh_flow_reports(readings_df, at(40), lake) == [DAY]
    actual = tuples(table.read(), "date", "ingestion_timestamp", "imports_mwh")
    assert actual == [(DAY, at(50), 2.0), (NEXT_DAY, at(30), 1.0)]
    assert data_files(f"{table.path}/date={NEXT_DAY}") == unaffected_files


@pytest.mark.parametrize("how", ["all dates", "reloaded dates", "one zone"])
def test_deleting_last_export_for_date_propagates_from_silver_to_gold(
    spark, lookup, lake, how
):
    initial = [
        flow_reading("FR", 0, 5, direction, "DE", 77.0) for direction in DIRECTIONS
    ]
    next_day_export = flow_reading("FR", 24, 30, "export", "DE", 5.0)
    load_readings(frame(spark, FLOW_READING, [*initial, next_day_export]), lake, FLOWS)
    gold.rebuild_gold(lake, FLOWS)

    import_only_df = frame(
        spark, FLOW_PAYLOAD, [payload(1, "FR", 6, [flow_entry(0, {"DE": 3.0})])]
    )
    dates = reload_zone(import_only_df, lake, FLOWS, "FR")
    silver = lake.silver(FLOWS)
    if how == "one zone":
        for direction in DIRECTIONS:
            gold.store_flow_report(silver.read(dates), lookup, lake, direction, ["FR"])
    else:
        gold.rebuild_gold(lake, FLOWS, None if how == "all dates" else dates)
    expected = [("export", 5), ("import", 3)]
    assert tuples(silver.read(), "direction", "power_mw") == expected
    assert tuples(gold.read_flow_reports(lake), "direction", "mwh") == expected


def test_refresh_pushes_down_date_range_filter(spark, lake, tmp_path, written_plans):
    readings = [
        flow_reading("FR", hour, 99, "import", "DE", 1.0)
        for hour in (0, 47.9, 72, None)
    ]
    readings += [
        flow_reading("FR", hour, 5, "import", "DE", 1.0) for hour in (-0.1, 48, 96)
    ]
    stored_df = read_input(
        spark, write_inputs(tmp_path, flow_readings=readings), "flow_readings"
    )
    gold.refresh_flow_reports(stored_df, at(40), lake)
    (plan,) = written_plans
    assert "GreaterThanOrEqual(datetime," in plan
    assert "LessThan(datetime," in plan
    assert (
        tuples(lake.gold_flows("import").read(), "ingestion_timestamp")
        == [(at(99),)] * 4
    )
