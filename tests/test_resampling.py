"""Tests for resampling payloads to hourly MW."""

from gridlake.plans.etl.resampling import (
    hourly_table,
    store_resampled,
    rejected_entries_table,
)
from gridlake.schemas import FLOWS, MIX
from tests.rows import at, entry, flow_entry, frame, payload, tuples

RESULT_COLUMNS = (
    "datetime",
    "measure",
    "flow_zone",
    "power_mw",
    "samples",
    "payload_id",
    "source_unit",
)


def test_latest_fetch_replaces_entire_hour(spark, lake):
    older = [entry(hour, mix={"wind": 7.0, "gas": 7.0}) for hour in (0.75, 1)]
    quarter_hour_samples = [(0, 9_999.0), (0, 4_000.0), (0.25, -1_000.0), (0.5, None)]
    newer = [entry(hour, mix={"wind": kw}) for hour, kw in quarter_hour_samples]
    rows = [payload(2, "FR", 5, older), payload(1, "FR", 6, newer) | {"unit": "kW"}]
    store_resampled({MIX: frame(spark, MIX.payload, rows)}, lake)
    assert tuples(hourly_table(lake, MIX).read(), *RESULT_COLUMNS) == [
        (at(0), "wind", None, 1.0, 3, 1, "kW"),
        (at(1), "gas", None, 7.0, 1, 2, "MW"),
        (at(1), "wind", None, 7.0, 1, 2, "MW"),
    ]


def test_invalid_input_is_rejected_and_rerun_is_idempotent(spark, lake):
    half_hour_entries = [flow_entry(0, {"DE": 4.0}), flow_entry(0.5, None, {"DE": 6.0})]
    rows = [
        payload(
            1,
            "FR",
            5,
            [*half_hour_entries, flow_entry("soon", {}), flow_entry(None, {})],
        ),
        payload(2, "FR", 6, half_hour_entries[:1]) | {"unit": "mw"},
        payload(3, None, 6, None),
        payload(4, "FR", 6, []),
    ]
    for _ in range(2):
        store_resampled({FLOWS: frame(spark, FLOWS.payload, rows)}, lake)
    assert tuples(hourly_table(lake, FLOWS).read(), *RESULT_COLUMNS) == [
        (at(0), "export", "DE", 3.0, 2, 1, "MW"),
        (at(0), "import", "DE", 2.0, 2, 1, "MW"),
    ]
    assert tuples(
        rejected_entries_table(lake, FLOWS).read(), "arrival.payload_id", "reason"
    ) == [
        (1, "malformed_datetime"),
        (1, "no_datetime"),
        (2, "unknown_unit"),
        (3, "no_zone"),
    ]


def test_later_fetch_without_values_deletes_hourly_rows(spark, lake):
    rows = [
        payload(n, "FR", n, [flow_entry(0, flows)])
        for n, flows in enumerate([{"DE": 4}, {}])
    ]
    for input_rows, expected_count in ((rows[:1], 1), (rows, 0)):
        store_resampled({FLOWS: frame(spark, FLOWS.payload, input_rows)}, lake)
        assert hourly_table(lake, FLOWS).read().count() == expected_count
