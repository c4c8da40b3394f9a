"""Generate small input tables with many edge cases that are rare in real data.

All data is synthetic, including the malformed timestamps and response bodies. Values are
sampled from short lists so that ties are common, and the dates span a year boundary.
"""

import json
from random import Random

from gridlake.plans.defaults import HOME_ZONE
from gridlake.schemas import DIRECTIONS, SOURCES
from tests.rows import (
    at,
    body,
    flow_reading,
    mix_reading,
    payload,
    response,
    timestamp_text,
)

ZONES = [HOME_ZONE, HOME_ZONE, "AA", "AA-N", "B_B", "aa", " AA", "Ünï", "", None]
NEIGHBOURS = [HOME_ZONE, "AA", "AA-N", "B_B", "aa", "FAR", "a.b`c", ""]
VALUES = [None, 0.0, 0.25, 1.0, 5.0, 5.0, 799.0, -5.0]
BAD_TIMES = [
    "",
    "soon",
    "2025-02-30T00:00:00.000Z",
    "2025-01-01T00:00:00Z",
    "2025-01-01 00:00",
]
BAD_BODIES = [
    None,
    "",
    " \n",
    "<html>busy</html>",
    "[]",
    "null",
    '"text"',
    "{}",
    '{"history": null}',
    '{"history": {}}',
    '{"History": []}',
    '{"history": [',
    '{"history": []} trailing',
    '{"history": []}{"history": []}',
    "{'history': []}",
]


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[dict]]:
    """Return edge-case rows keyed by input table name."""
    random = Random(seed)
    zone_names = {
        HOME_ZONE: "Hub",
        "AA": " Twin ",
        "B_B": " Twin ",
        "AA-N": None,
        "UNUSED": "Île",
    }
    return {
        "mix_readings": _with_duplicates(random, _mix_readings(random)),
        "flow_readings": _with_duplicates(random, _flow_readings(random)),
        "mix_payloads": _payloads(random, _mix_entry),
        "flow_payloads": _payloads(random, _flow_entry),
        "api_responses": _responses(random),
        "zone_lookup": [
            {"zone": zone, "zoneName": name} for zone, name in zone_names.items()
        ],
    }


def _hour(random: Random) -> float | None:
    return random.choice([None, -0.25, -24 * 62, *range(-3, 3), 23, 24])


def _fetched(random: Random) -> float:
    one_second = 1 / 3600
    return random.choice(
        [-30, -12, -one_second / 2, 0, one_second, 2 * one_second, 24, 30]
    )


def _with_duplicates(random: Random, readings: list[dict]) -> list[dict]:
    """Deduplicate readings by key and ingestion time, then add exact duplicates and shuffle."""
    dedup_key = ("zone", "datetime", "direction", "flow_zone", "ingestion_timestamp")
    distinct_rows = list(
        {tuple(map(row.get, dedup_key)): row for row in readings}.values()
    )
    rows = distinct_rows + random.choices(distinct_rows, k=len(distinct_rows) // 4)
    random.shuffle(rows)
    return rows


def _mix_readings(random: Random) -> list[dict]:
    def make_reading(
        zone: str | None, hour: float | None, fetched: float, **overrides
    ) -> dict:
        measures = (
            *SOURCES,
            "hydro_storage_charge",
            "battery_storage_discharge",
            "flows_imports",
        )
        values = {
            name: random.choice(VALUES) for name in measures if random.random() < 0.8
        }
        metadata = {
            "updatedAt": at(random.choice([None, 0, 1, 2])),
            "isEstimated": random.choice([None, None, False, False, True]),
            "estimationMethod": random.choice([None, "guess"]),
        }
        return mix_reading(zone, hour, fetched, **values | metadata | overrides)

    rows = [
        make_reading(random.choice(ZONES), _hour(random), _fetched(random))
        for _ in range(250)
    ]
    rows += [mix_reading("B_B", hour, 40) for hour in range(5, 8)]
    for hour in range(-130, 20):
        if random.random() < 0.95:
            rows.append(
                make_reading(HOME_ZONE, hour, _fetched(random), nuclear=90_000.0)
            )
        if hour % 40 > 7:
            rows.append(make_reading("AA", hour, _fetched(random)))
    return rows


def _flow_readings(random: Random) -> list[dict]:
    return [
        flow_reading(
            random.choice(ZONES),
            random.choice([_hour(random), random.randrange(-75, -45)]),
            _fetched(random),
            random.choice(DIRECTIONS),
            random.choice(NEIGHBOURS),
            random.choice(VALUES[1:]),
        )
        for _ in range(900)
    ]


def _times(random: Random) -> dict:
    return {
        name: (
            random.choice(BAD_TIMES)
            if random.random() < 0.1
            else timestamp_text(_hour(random))
        )
        for name in ("datetime", "updatedAt")
    }


def _mix_entry(random: Random, values: list = VALUES) -> dict:
    def sample_fields(*names: str) -> dict:
        return {name: random.choice(values) for name in names if random.random() < 0.7}

    mix = sample_fields(*SOURCES) | {
        "hydro storage": random.choice([None, sample_fields("charge", "discharge")]),
        "flows": sample_fields("imports", "exports"),
        "isEstimated": random.choice([None, True]),
    }
    is_estimated = random.choice([None, False, True])
    return _times(random) | {
        "isEstimated": is_estimated,
        "mix": random.choice([None, {}, mix, mix, mix]),
    }


def _flow_entry(random: Random, values: list = VALUES) -> dict:
    def sample_flows() -> dict | None:
        neighbours = random.sample(NEIGHBOURS, random.randrange(4))
        return random.choice(
            [None, *[{zone: random.choice(values) for zone in neighbours}] * 4]
        )

    return _times(random) | {direction: sample_flows() for direction in DIRECTIONS}


def _payloads(random: Random, make_entry) -> list[dict]:
    def make_history() -> list | None:
        entries = [make_entry(random) for _ in range(random.randrange(7))]
        return random.choice([None, [None, *entries], *[entries] * 8])

    rows = [
        payload(None, random.choice(ZONES), _fetched(random), make_history())
        for _ in range(60)
    ]
    rows += rows[:5]
    return [
        row | {"payload_id": n}
        for row, n in zip(rows, random.sample(range(-9, 99), 65))
    ]


def _responses(random: Random) -> list[dict]:
    mixed_type_values = [*VALUES, 7, "2.5", "-1e2", "n/a", True]

    def make_body(signal: str, zone: str | None) -> str | None:
        if random.random() < 0.25:
            return random.choice(BAD_BODIES)
        if signal == "zones":
            details = [
                {"zoneName": "Hub"},
                {"zoneName": 'Å "b"'},
                {"zoneName": 7},
                {},
                None,
            ]
            document = {
                code: random.choice(details) for code in random.sample(NEIGHBOURS, 4)
            }
        else:
            make_entry = _flow_entry if signal == "flows" else _mix_entry
            history = [
                make_entry(random, mixed_type_values)
                for _ in range(random.randrange(5))
            ]
            extra_fields = random.choice(
                [{}, {"note": [1, None]}, {"ingestion_timestamp": "old"}]
            )
            document = body(random.choice([zone, zone, "AA"]), history) | extra_fields
        return json.dumps(document, indent=random.choice([None, 2]), ensure_ascii=False)

    rows = []
    for response_id in random.sample(range(1_000), 220):
        signal = random.choice(
            ["mix", "mix", "mix", "flows", "flows", "flows", "zones", "MIX"]
        )
        zone = None if signal == "zones" else random.choice(ZONES)
        fetched = _fetched(random) + random.choice([0, 0, 1e-7, 1 / 6, 1 / 3])
        status = random.choice([None, 429, 500, 204, *[200] * 9])
        row = response(
            response_id, signal, zone, fetched, make_body(signal, zone), status
        )
        rows.append(row | {"duration_ms": random.choice([None, 10, 10, 250, 30_000])})
    return rows + [
        row | {"response_id": row["response_id"] + 1_000} for row in rows[:20]
    ]
