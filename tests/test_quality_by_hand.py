"""Data quality report tests on small edge-case inputs with hand-computed expected results."""

from datetime import timedelta
from hashlib import sha256

from gridlake.plans.quality import (
    consistency,
    coverage,
    ingestion,
    meters,
    payloads,
    revisions,
)
from tests.rows import DAY, NEXT_DAY, at, entry, flow_entry, payload, response
from tests.rows import flow_reading as flow
from tests.rows import mix_reading as mix


def test_payload_validation(answer):
    wind_fields = {"mix": {"wind": 0.0}}
    invalid_history = [
        entry(0, **wind_fields),
        entry(0, mix={"wind": -1.0, "gas": -2.0}),
        entry(0.25, mix={"flows": {"imports": -1.0}}),
        entry("soon", **wind_fields),
        entry(1, **wind_fields) | {"updatedAt": None},
    ]
    mix_payloads = [
        payload(1, "A", 5, [entry(0, **wind_fields)]),
        payload(2, "A", 5, invalid_history),
    ]
    flow_payloads = [
        payload(1, "", 5, []) | {"unit": None, "temporalGranularity": "Hourly"},
        payload(
            2,
            "A",
            5,
            [flow_entry(0, {}), flow_entry(1, None), flow_entry(2, {"B": -1.0})],
        ),
    ]
    query = payloads.payload_validation
    assert answer(query, mix_payloads=mix_payloads, flow_payloads=flow_payloads) == [
        ("flows", 1, "", "bad_granularity", 1),
        ("flows", 1, "", "bad_unit", 1),
        ("flows", 1, "", "no_history", 1),
        ("flows", 1, "", "no_zone", 1),
        ("flows", 2, "A", "negative_value", 1),
        ("flows", 2, "A", "no_values", 1),
        ("mix", 2, "A", "bad_datetime", 1),
        ("mix", 2, "A", "bad_updated_at", 2),
        ("mix", 2, "A", "negative_value", 1),
        ("mix", 2, "A", "no_values", 1),
        ("mix", 2, "A", "off_hour", 1),
        ("mix", 2, "A", "repeated_hour", 1),
    ]


def test_schema_drift_report(answer):
    responses = [
        response(
            1,
            "mix",
            "A",
            1,
            {"history": [{"mix": {"wind": 1}}, {"mix": {"wind": 2.5}}, 3]},
        ),
        response(
            2, "mix", "A", 2, {"history": [{"mix": {"wind": "1", "Tide": {"deep": 1}}}]}
        ),
        response(3, "flows", "A", 3, {"history": None, "payload_id": True}),
        response(4, "flows", "A", 4, {"error": 1}, 500),
    ]
    assert answer(payloads.schema_drift_report, api_responses=responses) == [
        ("flows", "payload", "history", "null", 1, 1, at(3), at(3), True),
        ("flows", "payload", "payload_id", "boolean", 1, 1, at(3), at(3), False),
        ("mix", "entry", "mix", "object", 3, 2, at(1), at(2), True),
        ("mix", "mix", "Tide", "object", 1, 1, at(2), at(2), False),
        ("mix", "mix", "wind", "number", 2, 1, at(1), at(1), True),
        ("mix", "mix", "wind", "string", 1, 1, at(2), at(2), True),
        ("mix", "payload", "history", "array", 2, 2, at(1), at(2), True),
    ]


def test_ingestion_manifest(answer):
    responses = [
        response(1, "mix", "A", 24, "é"),
        response(3, "mix", "B", 5, "é"),
        response(2, "mix", "C", 5, "é"),
        response(4, "flows", "A", 6, "é"),
        response(5, "mix", "A", 1, "é", 500),
        response(6, "mix", "A", 1, None),
    ]
    actual = answer(ingestion.ingestion_manifest, api_responses=responses)
    assert {row[4:6] for row in actual} == {(2, sha256("é".encode()).hexdigest())}
    assert [(row[0], row[3], *row[6:]) for row in actual] == [
        (1, NEXT_DAY, 2, True),
        (2, DAY, 2, False),
        (3, DAY, 2, True),
        (4, DAY, 4, False),
    ]


def test_ingestion_metrics(answer):
    outcomes = [
        ({"history": [1, 2]}, 200, 40),
        ("{}", 200, 10),
        ("", 429, 30),
        (None, None, 20),
    ]
    responses = [
        response(response_id, "mix", "A", 23.9, content, status)
        | {"duration_ms": duration_ms}
        for response_id, (content, status, duration_ms) in enumerate(outcomes)
    ]
    responses.append(response(9, "zones", None, 24, "{}"))
    assert answer(ingestion.ingestion_metrics, api_responses=responses) == [
        (DAY, "mix", 4, 2, 1, 1, 1, 2, 20, 40),
        (NEXT_DAY, "zones", 1, 0, 0, 1, 0, 0, None, None),
    ]


def test_fetch_recovery(answer):
    requests = [(5, 1, 429), (4, 1.25, None), (2, 1.5, 200), (3, 1.5, 503)]
    responses = [
        response(n, "mix", "A", hour, "<html>", status) for n, hour, status in requests
    ]
    responses.append(response(9, "mix", "B", 1.1, "{}"))
    assert answer(ingestion.fetch_recovery, api_responses=responses) == [
        (3, "mix", "A", at(1.5), 1, 0, None, None),
        (5, "mix", "A", at(1), 2, 1, at(1.5), 1_800),
    ]


def test_missing_hour_gaps(answer):
    mixes = [mix("A", hour, 99) for hour in (0, 1, 1, 2.5, 3, 2_000, None)]
    flows = [
        flow("A", 22, 99, "import", "B", 0.0),
        flow("A", 25, 99, "export", "C", 1.0),
    ]
    assert answer(
        coverage.missing_hour_gaps, mix_readings=mixes, flow_readings=flows
    ) == [
        ("flows", "A", at(23), at(24), 2),
        ("mix", "A", at(2), at(2), 1),
        ("mix", "A", at(4), at(1_999), 1_996),
    ]


def test_daily_coverage(answer):
    mixes = [
        mix("A", hour, 90, isEstimated=hour < 3) for hour in (*range(24), 48, 49, 72.5)
    ]
    mixes.append(mix("A", 0, 91))
    flows = [
        flow("A", hour, 90, "import", "B", 1.0) for hour in (*range(24), 49, 50, 51)
    ]
    assert answer(coverage.daily_coverage, mix_readings=mixes, flow_readings=flows) == [
        ("A", DAY, 24, 24, 24, 2, True),
        ("A", NEXT_DAY, 0, 0, 0, 0, False),
        ("A", DAY + timedelta(days=2), 2, 3, 1, 0, False),
    ]


def test_ingestion_delay_counts_as_late_only_above_24_hours(answer):
    mixes = [
        mix("A", 0, 24),
        mix("A", 1, 25.05, isEstimated=True),
        mix("A", 2, 1, isEstimated=True),
        mix("A", 2, 4, isEstimated=False),
    ]
    assert answer(coverage.ingestion_delay, mix_readings=mixes) == [
        ("A", DAY, 3, 1, 1, (1_440 + 1_443 - 60) / 3, 1_443, (1_440 + 120) / 2)
    ]


def test_unknown_zone_codes(answer):
    tables = {
        "mix_readings": [
            mix(" a", 0, 5),
            mix(" a", 0, 7),
            mix("A", 0, 5),
            mix(None, 0, 5),
        ],
        "flow_readings": [flow("é", 0, 6, "import", "\tA", 1.0)],
        "zone_lookup": [("A", None), ("É", "Éire")],
    }
    assert answer(coverage.unknown_zone_codes, **tables) == [
        ("flows_zone", "é", 1, at(6), at(6), None),
        ("mix_zone", " a", 2, at(5), at(7), "A"),
        ("neighbour", "\tA", 1, at(6), at(6), None),
    ]


def test_mix_as_of_cutoff_is_inclusive(answer):
    versions = {
        -20: [(-13, 1.0), (-12, 2.0), (-11, 3.0), (-10, 2.0)],
        -19: [(-13, None), (-11.99, 0.0)],
        -18: [(-11.99, 1.0)],
    }
    mixes = [
        mix("A", hour, fetch_hour, nuclear=mw)
        for hour in versions
        for fetch_hour, mw in versions[hour]
    ]
    assert [
        (*row[1:5], row[-1]) for row in answer(revisions.mix_as_of, mix_readings=mixes)
    ] == [
        (at(-20), at(-12), None, 2.0, False),
        (at(-19), at(-13), None, None, True),
    ]


def test_mix_revision_history(answer):
    fetches = [
        (1, True, 5.0),
        (2, True, 5.0),
        (2, True, 5.0),
        (3, None, 5.0),
        (4, True, 5.0),
    ]
    mixes = [
        mix("A", 0, fetch_hour, isEstimated=flag, wind=mw)
        for fetch_hour, flag, mw in fetches
    ]
    mixes.append(mix("A", 0, 5, isEstimated=True, wind=5.0, gas=0.0))
    assert [
        row[2:] for row in answer(revisions.mix_revision_history, mix_readings=mixes)
    ] == [
        (1, at(1), at(3), 2, True, 5.0),
        (2, at(3), at(4), 1, None, 5.0),
        (3, at(4), at(5), 1, True, 5.0),
        (4, at(5), None, 1, True, 5.0),
    ]


def test_stale_overwrites(answer):
    updates = {0: [3, 3, 2], 1: [3, 2, 3], 2: [3, 2, None]}
    mixes = [
        mix("A", hour, fetch_hour, updatedAt=at(update_hour), wind=float(fetch_hour))
        for hour in updates
        for fetch_hour, update_hour in enumerate(updates[hour], start=5)
    ]
    assert answer(revisions.stale_overwrites, mix_readings=mixes) == [
        ("A", at(0), at(2), at(7), 7.0, at(3), at(6), 6.0)
    ]


def test_withdrawn_flows(answer):
    flows = [
        flow("A", 0, 4, "import", "B", 99.0),
        flow("A", 0, 5, "import", "B", -2.0),
        flow("A", 0, 6, "export", "C", 1.0),
        flow("A", 1, 5, "import", "B", 10.0),
    ]
    actual = answer(revisions.withdrawn_flows, flow_readings=flows)
    assert actual == [("A", DAY, "import", 1, -2.0, 8.0)]


def test_trade_restatements_start_24_hours_after_end_of_day(answer):
    fetches = [(0, 47.9, 1.0), (0, 48, 3.0), (1, 48, 5.0), (2, 5, 7.0), (2, 60, 7.0)]
    flows = [
        flow("A", hour, fetch_hour, "import", "B", mw)
        for hour, fetch_hour, mw in fetches
    ]
    flows += [
        flow("A", 0, 5, "export", "B", 1.0),
        flow("A", 0, 47.9, "export", "B", 2.0),
    ]
    actual = answer(revisions.trade_restatements, flow_readings=flows)
    assert actual == [("A", DAY, "import", 8.0, 15.0, 1, 1)]


def test_estimate_accuracy(answer):
    estimate_fields = {"isEstimated": True, "estimationMethod": "M"}
    mixes = [
        mix("A", 0, 5, wind=11.0, gas=1.0, **estimate_fields),
        mix("A", 0, 6, wind=99.0, **estimate_fields),
        mix("A", 0, 7, wind=10.0),
        mix("A", 1, 5, wind=3.0, **estimate_fields),
        mix("A", 1, 7, wind=10.0, isEstimated=False),
        mix("A", 2, 5, wind=10.0),
        mix("A", 2, 7, wind=99.0, **estimate_fields),
    ]
    actual = answer(revisions.estimate_accuracy, mix_readings=mixes)
    assert actual == [("A", "M", "wind", 2, -3.0, 4.0, 5.0)]


def test_mix_flow_reconciliation_one_megawatt_tolerance_is_inclusive(answer):
    totals = {0: 11.0, 1: 8.75, 2: None, 4: 2.0}
    mixes = [mix("A", hour, 9, flows_imports=mw) for hour, mw in totals.items()]
    flows = [
        flow("A", hour, 9, "import", neighbour, 5.0)
        for hour in range(4)
        for neighbour in "BC"
    ]
    assert answer(
        consistency.mix_flow_reconciliation, mix_readings=mixes, flow_readings=flows
    ) == [
        ("A", at(1), "import", 8.75, 10.0, -1.25, "mismatch"),
        ("A", at(2), "import", None, 10.0, -10.0, "no_mix_total"),
        ("A", at(3), "import", None, 10.0, -10.0, "no_mix_total"),
        ("A", at(4), "import", 2.0, None, 2.0, "no_border_rows"),
    ]


def test_border_mirror_mismatch(answer):
    flows = [
        flow("A", hour, 30, "export", "B", mw)
        for hour, mw in enumerate([5.0, 0.0, 9.0])
    ]
    flows += [flow("B", hour, 30, "import", "A", 4.0) for hour in (0, 1, 24)]
    assert answer(consistency.border_mirror_mismatch, flow_readings=flows) == [
        ("A", "B", DAY, 2, 1, 0, 5.0, 8.0, 4.0),
        ("A", "B", NEXT_DAY, 0, 0, 1, 0.0, 0.0, None),
    ]


def test_stuck_readings_require_six_consecutive_hours(answer):
    mixes = [
        mix("A", hour, 99, wind=2.0, gas=None if hour == 21 else 3.0, coal=0.0)
        for hour in (19, *range(21, 27))
    ]
    actual = answer(meters.stuck_readings, mix_readings=mixes)
    assert actual == [("A", "wind", at(21), at(26), 6, 2.0)]


def test_generation_outliers_must_exceed_ten_median_absolute_deviations(answer):
    days = zip(
        [9, 10, 10, 11, 20],
        [9, 10, 10, 11, 20.5],
        [9, 10, 11, None, 90],
        [5, 5, 5, 5, 90],
    )
    mixes = [
        mix("A", 24 * day + 7, 999, **dict(zip(("wind", "gas", "coal", "oil"), values)))
        for day, values in enumerate(days)
    ]
    actual = answer(meters.generation_outliers, mix_readings=mixes)
    assert actual == [("A", at(103), "gas", 20.5, 10.0, 1.0)]


def test_hourly_gap_fill_interpolates_gaps_up_to_six_hours(answer):
    mixes = [
        mix("A", hour, 99, wind=mw)
        for hour, mw in [(0, 0), (3, None), (7, 14), (15, 1)]
    ]
    actual = answer(meters.hourly_gap_fill, mix_readings=mixes)
    assert actual == [("A", "wind", at(hour), 2.0 * hour, 6) for hour in range(1, 7)]
