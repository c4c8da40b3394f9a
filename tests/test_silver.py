"""Tests for building, merging into, reloading and compacting the Silver tables."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gridlake.errors import DataQualityError
from gridlake.plans.etl.maintenance import compact, reload_zone
from gridlake.plans.etl.silver import (
    append_readings,
    build_silver,
    load_readings,
    merge_into_silver,
)
from gridlake.plans.etl.zones import upsert_zone_names, store_zone_names
from gridlake.schemas import (
    FLOW_READING,
    FLOWS,
    MIX,
    MIX_PAYLOAD,
    MIX_READING,
    RESPONSE,
)
from tests.rows import (
    DAY,
    NEXT_DAY,
    at,
    data_files,
    entry,
    flow_reading,
    frame,
    mix_reading,
    payload,
    response,
    tuples,
)

SECOND_DAY_PARTITION = "year=2025/month=1/day=2"


def wind(hour, mw):
    return entry(hour, mix={"wind": mw})


def read_silver_wind(lake):
    return tuples(lake.silver(MIX).read(), "zone", "datetime", "wind")


def test_rebuild_adds_no_duplicates_to_silver_or_quarantine(spark, lake):
    rows = [
        payload(1, "FR", 30, [wind(1, 1.0), wind("soon", 2.0), wind(0, 3.0)]),
        payload(2, "DE", 30, [wind(2, 4.0)]),
    ]
    for _ in range(2):
        report = build_silver(frame(spark, MIX_PAYLOAD, rows), lake, MIX)
        assert (report.rows, report.columns) == (3, 27)

    (name,) = data_files(lake.silver(MIX).path)
    assert name.startswith("year=2025/month=1/day=1/")
    assert pq.read_table(f"{lake.silver(MIX).path}/{name}")["wind"].to_pylist() == [
        4.0,
        3.0,
        1.0,
    ]
    ((reason, entry_json),) = tuples(lake.quarantine(MIX).read(), "reason", "entry")
    assert reason == "malformed_datetime"
    assert '"wind":2.0' in entry_json


@pytest.mark.parametrize("job", [build_silver, merge_into_silver])
def test_empty_input_and_strict_failures_write_nothing(spark, lake, job):
    job(frame(spark, MIX_PAYLOAD, []), lake, MIX)
    invalid_df = frame(
        spark, MIX_PAYLOAD, [payload(1, "FR", 5, [wind(0, 1.0), wind("soon", 2.0)])]
    )
    with pytest.raises(DataQualityError, match="malformed time"):
        job(invalid_df, lake, MIX, strict=True)
    assert not Path(lake.root).exists()


@pytest.mark.parametrize("job", [build_silver, merge_into_silver])
def test_payloads_without_valid_entries_are_still_quarantined(spark, lake, job):
    job(
        frame(spark, MIX_PAYLOAD, [payload(1, "FR", 5, [wind("soon", 2.0)])]), lake, MIX
    )
    assert read_silver_wind(lake) == []
    assert tuples(lake.quarantine(MIX).read(), "reason") == [("malformed_datetime",)]


def test_merge_skips_stale_updates_preserves_other_partitions_and_is_idempotent(
    spark, lake
):
    readings = [mix_reading("FR", hour, 30, wind=1.0) for hour in (0, 1, 24)]
    load_readings(frame(spark, MIX_READING, readings), lake, MIX)
    files_before = data_files(f"{lake.silver(MIX).path}/{SECOND_DAY_PARTITION}")
    late_entries = [wind(0, 2.0), wind(2, 2.0)]
    same_fetch_entries = [wind(1, None)]
    rows = [
        payload(1, "FR", 29, late_entries),
        payload(2, "FR", 30, same_fetch_entries),
    ]

    for _ in range(2):
        assert merge_into_silver(frame(spark, MIX_PAYLOAD, rows), lake, MIX) == [DAY]
        assert tuples(
            lake.silver_with_lineage(MIX).read(), "datetime", "wind", "action"
        ) == [
            (at(0), 1.0, None),
            (at(1), None, "updated"),
            (at(2), 2.0, "inserted"),
            (at(24), 1.0, None),
        ]
    assert data_files(f"{lake.silver(MIX).path}/{SECOND_DAY_PARTITION}") == files_before


def test_reload_overwrites_only_target_zone_on_input_dates(spark, lake):
    zone_hours = [("FR", 0), ("FR", 24), ("DE", 0), (None, 0)]
    readings = [mix_reading(zone, hour, 50, wind=1.0) for zone, hour in zone_hours]
    load_readings(frame(spark, MIX_READING, readings), lake, MIX)
    rows = [payload(1, "FR", 5, [wind(3, 2.0)]), payload(2, "DE", 60, [wind(0, 2.0)])]

    for _ in range(2):
        assert reload_zone(frame(spark, MIX_PAYLOAD, rows), lake, MIX, "FR") == [DAY]
        assert read_silver_wind(lake) == [
            (None, at(0), 1.0),
            ("DE", at(0), 1.0),
            ("FR", at(3), 2.0),
            ("FR", at(24), 1.0),
        ]


def test_compaction_rewrites_only_partitions_with_duplicates_and_is_idempotent(
    spark, lake
):
    versions = [(0, 5, 1.0), (0, 5, 1.0), (0, 6, 2.0), (0, 6, 2.0), (24, 30, 3.0)]
    readings = [
        flow_reading("FR", hour, fetch_hour, "import", "DE", mw)
        for hour, fetch_hour, mw in versions
    ]
    append_readings(frame(spark, FLOW_READING, readings), lake, FLOWS)
    files_before = data_files(f"{lake.silver(FLOWS).path}/{SECOND_DAY_PARTITION}")

    assert tuples(compact(lake, FLOWS)) == [(DAY, 4, 2, 1), (NEXT_DAY, 1, 0, 0)]
    assert tuples(compact(lake, FLOWS)) == [(DAY, 1, 0, 0), (NEXT_DAY, 1, 0, 0)]
    assert tuples(lake.silver(FLOWS).read(), "power_mw") == [(2.0,), (3.0,)]
    assert (
        data_files(f"{lake.silver(FLOWS).path}/{SECOND_DAY_PARTITION}") == files_before
    )


def make_zones_response_df(spark, fetch_hour, **zone_names):
    zones = {code: {"zoneName": name} for code, name in zone_names.items()}
    return frame(
        spark, RESPONSE, [response(fetch_hour, "zones", None, fetch_hour, zones)]
    )


def test_older_zones_response_adds_codes_without_overwriting_names(spark, lake):
    store_zone_names(make_zones_response_df(spark, 2, FR="France"), lake)
    store_zone_names(make_zones_response_df(spark, 1, FR="Gaul", DE="Germany"), lake)
    stored_df = lake.zone_names().read()
    assert tuples(stored_df, "zone", "zoneName") == [
        ("DE", "Germany"),
        ("FR", "France"),
    ]


def test_zone_name_upsert_ignores_null_updates_and_is_idempotent(spark, lake):
    store_zone_names(make_zones_response_df(spark, 1, FR="Gaul", DE="Germany"), lake)
    update_df = make_zones_response_df(spark, 2, FR="France", DE=None, BE="Belgium")
    assert tuples(upsert_zone_names(update_df, lake)) == [
        ("BE", "Belgium", None, "inserted"),
        ("DE", "Germany", "Germany", "kept"),
        ("FR", "France", "Gaul", "renamed"),
    ]
    assert tuples(upsert_zone_names(update_df, lake), "action") == [("kept",)] * 3
