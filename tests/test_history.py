"""Tests for flattening payloads into Silver rows."""

import json

from gridlake.operators.conform import conform_to_schema
from gridlake.operators.history import flatten_flows, flatten_mix
from gridlake.schemas import (
    FLOW_PAYLOAD,
    MIX_PAYLOAD,
    SILVER_FLOWS,
    SILVER_MIX,
    SOURCES,
    ZONE_NAME,
)
from tests.rows import (
    at,
    entry,
    flow_entry,
    frame,
    payload,
    records,
    timestamp_text,
    tuples,
)

FLOW_COLUMNS = ("datetime", "direction", "flow_zone", "power_mw")


def test_mix_entry_flattens_to_one_wide_row(spark):
    mix = {
        "nuclear": 40.0,
        "wind": 12.5,
        "hydro storage": {"charge": 3.0, "discharge": 1.0},
        "battery storage": {"charge": 0.75},
        "flows": {"imports": 9.0, "exports": 6.0},
    }
    history_entry = entry(
        23,
        updatedAt=timestamp_text(23.5),
        isEstimated=False,
        breakdownType="total",
        mix=mix,
    )
    silver_df = flatten_mix(
        frame(spark, MIX_PAYLOAD, [payload(1, "FR", 25, [history_entry])])
    )
    assert silver_df.schema.simpleString() == SILVER_MIX.simpleString()
    assert records(silver_df) == [
        dict.fromkeys([*SOURCES, "estimationMethod", "battery_storage_discharge"])
        | {
            "isEstimated": False,
            "breakdownType": "total",
            "nuclear": 40.0,
            "wind": 12.5,
        }
        | {"hydro_storage_charge": 3.0, "hydro_storage_discharge": 1.0}
        | {"battery_storage_charge": 0.75, "flows_imports": 9.0, "flows_exports": 6.0}
        | {
            "zone": "FR",
            "datetime": at(23),
            "updatedAt": at(23.5),
            "ingestion_timestamp": at(25),
        }
        | {"temporalGranularity": "hourly", "year": 2025, "month": 1, "day": 1}
    ]


def test_deduplication_keeps_entire_latest_row_by_fetch_time_payload_id_and_position(
    spark,
):
    def make_entry(hour, wind_mw, **fields):
        return entry(hour, mix={"wind": wind_mw}, **fields)

    payloads = [
        payload(
            9,
            "FR",
            5,
            [make_entry(0, 1.0, updatedAt=timestamp_text(4)), make_entry(3, 1.0)],
        ),
        payload(
            1, "FR", 6, [make_entry(0, 2.0), make_entry(1, 2.0), make_entry(3, None)]
        ),
        payload(
            2, "FR", 6, [make_entry(1, 3.0), make_entry(2, 3.0), make_entry(2, 4.0)]
        ),
    ]
    silver_df = flatten_mix(frame(spark, MIX_PAYLOAD, payloads))
    expected = [(at(0), 2.0), (at(1), 3.0), (at(2), 4.0), (at(3), None)]
    assert tuples(silver_df, "datetime", "wind") == expected


def test_flow_keeps_previous_value_when_missing_or_null_in_newer_fetch(spark):
    payloads = [
        payload(1, "FR", 5, [flow_entry(0, {"BE": 1.0, "CH": 2.0, "DE": 3.0})]),
        payload(2, "FR", 6, [flow_entry(0, {"CH": None, "DE": 0.0})]),
    ]
    silver_df = flatten_flows(frame(spark, FLOW_PAYLOAD, payloads))
    assert tuples(silver_df, "flow_zone", "power_mw") == [
        ("BE", 1.0),
        ("CH", 2.0),
        ("DE", 0.0),
    ]


def test_ordered_flows_preserve_zone_codes_and_sort_exports_first(spark):
    history = [
        flow_entry(1, {"A_B": -1.0}),
        flow_entry(0, {"IT-NO": 8.0}, {"IT-NO": 2.0}),
    ]
    silver_df = flatten_flows(
        frame(spark, FLOW_PAYLOAD, [payload(1, "FR", 5, history)]), ordered=True
    )
    assert silver_df.schema.simpleString() == SILVER_FLOWS.simpleString()
    assert [
        tuple(row[name] for name in FLOW_COLUMNS) for row in records(silver_df)
    ] == [
        (at(0), "export", "IT-NO", 2.0),
        (at(0), "import", "IT-NO", 8.0),
        (at(1), "import", "A_B", -1.0),
    ]


def test_empty_history_produces_null_mix_row_and_no_flow_rows(spark):
    payloads = [payload(1, "FR", 5, []), payload(2, "DE", 5, None)]
    mix_df = flatten_mix(frame(spark, MIX_PAYLOAD, payloads))
    assert tuples(mix_df, "zone", "datetime", "year") == [
        ("DE", None, None),
        ("FR", None, None),
    ]
    assert records(flatten_flows(frame(spark, FLOW_PAYLOAD, payloads))) == []


def test_flattens_inferred_schema_with_nested_ingestion_timestamp_and_flags(
    spark, tmp_path
):
    history_entry = flow_entry(0, {"DE": 10}, {"DE": 3.5}) | {
        "ingestion_timestamp": timestamp_text(1),
        "mix": {"wind": 7, "isEstimated": True, "estimationMethod": "guess"},
    }
    (tmp_path / "payload.json").write_text(
        json.dumps({"zone": "FR", "history": [history_entry]})
    )
    inferred_df = spark.read.json(str(tmp_path))

    columns = (
        "ingestion_timestamp",
        "isEstimated",
        "estimationMethod",
        "wind",
        "flows_imports",
    )
    assert tuples(flatten_mix(inferred_df), *columns) == [
        (at(1), True, "guess", 7.0, None)
    ]
    assert tuples(flatten_flows(inferred_df), *FLOW_COLUMNS) == [
        (at(0), "export", "DE", 3.5),
        (at(0), "import", "DE", 10.0),
    ]


def test_conform_adds_casts_orders_and_drops_columns(spark):
    conformed_df = conform_to_schema(
        frame(spark, "extra string, zone int", [("x", 7)]), ZONE_NAME
    )
    assert records(conformed_df) == [{"zone": "7", "zoneName": None}]
    assert conformed_df.schema.simpleString() == ZONE_NAME.simpleString()
