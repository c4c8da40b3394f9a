"""Tests for the data quality gate, which quarantines invalid zone-days before they reach Gold."""

from pathlib import Path

import pytest

from gridlake import cli
from gridlake.errors import DataQualityError
from gridlake.plans.etl.gate import (
    describe_gate,
    quarantined_readings_table,
    publish_checked,
    gate_results_table,
)
from gridlake.schemas import FLOW_READING, FLOWS, MIX, MIX_READING, RESPONSE, ZONE_NAME
from tests.rows import (
    DAY,
    NEXT_DAY,
    body,
    entry,
    flow_reading,
    frame,
    mix_reading,
    response,
    tuples,
    write_rows,
)

HOURLY = {"temporalGranularity": "hourly"}


def make_hourly_readings(
    zone: str | None, hours=range(24), fetched: int = 99, **overrides
) -> list[dict]:
    return [
        mix_reading(zone, hour, fetched, **{"wind": 1.0} | HOURLY | overrides)
        for hour in hours
    ]


@pytest.fixture
def publish(spark, lake):
    def run_gate(mix: list[dict], flows: list[dict] = (), **options) -> list[tuple]:
        lookup_df = frame(spark, ZONE_NAME, [("A", "Aland")])
        readings = {
            MIX: frame(spark, MIX_READING, mix),
            FLOWS: frame(spark, FLOW_READING, flows),
        }
        publish_checked(readings, lookup_df, lake, **options)
        return tuples(describe_gate(lake, lookup_df))

    return run_gate


def test_any_rule_violation_quarantines_entire_zone_day(publish):
    mix = [
        *make_hourly_readings("A") * 2,
        *make_hourly_readings("A", [3], fetched=98, wind=None),
        *make_hourly_readings("A", [4], fetched=100),
        *make_hourly_readings("B", [*range(23), 23.25]),
        *make_hourly_readings("C", wind=None, temporalGranularity=None),
        *make_hourly_readings(None),
        *make_hourly_readings("A", [None]),
    ]
    flows = [
        flow_reading("A", n, 99, ["import", "export"][n % 2], "B", 1.0)
        for n in range(24)
    ]
    assert publish(mix, [row | HOURLY for row in flows]) == [
        ("flows", "A", DAY, "", 0, 2, "Aland"),
        ("mix", None, DAY, "no_key", 24, 0, None),
        ("mix", "A", None, "missing_hours,no_key", 1, 0, "Aland"),
        ("mix", "A", DAY, "", 0, 2, "Aland"),
        ("mix", "B", DAY, "missing_hours,not_hourly", 24, 0, None),
        ("mix", "C", DAY, "no_values,not_hourly", 24, 0, None),
    ]


def test_rerun_publishes_corrected_days_and_quarantines_newly_invalid_days(
    publish, lake
):
    initial = make_hourly_readings("B", range(1, 48))
    assert [row[2:6] for row in publish(initial)] == [
        (DAY, "missing_hours", 23, 0),
        (NEXT_DAY, "", 0, 1),
    ]
    revised = (
        initial
        + make_hourly_readings("B", [0])
        + make_hourly_readings("B", [30], fetched=100, wind=None)
    )
    for _ in range(2):
        actual = [row[2:6] for row in publish(revised)]
        assert actual == [(DAY, "", 0, 1), (NEXT_DAY, "no_values", 24, 0)]
    assert set(tuples(quarantined_readings_table(lake, MIX).read(), "broken")) == {
        ("no_values",)
    }


def test_strict_mode_failure_writes_gate_results_but_not_gold(publish, lake):
    with pytest.raises(DataQualityError, match="missing_hours"):
        publish(
            make_hourly_readings("A"),
            [flow_reading("A", 0, 9, "import", "B", 1.0) | HOURLY],
            strict=True,
        )
    assert tuples(gate_results_table(lake, FLOWS).read()) == [
        ("A", "missing_hours", DAY)
    ]
    assert not Path(lake.root, "gold").exists()


@pytest.mark.parametrize("dates", [None, [DAY]])
def test_date_without_readings_is_deleted_from_gate_results_quarantine_and_gold(
    publish, dates
):
    publish(make_hourly_readings("A", range(48)) + make_hourly_readings("B", [0]))
    assert publish(make_hourly_readings("A", range(24, 48)), dates=dates) == [
        ("mix", "A", NEXT_DAY, "", 0, 1, "Aland")
    ]


@pytest.mark.parametrize("mode", [[], ["--incremental"]], ids=["full", "incremental"])
def test_checked_commands_publish_only_complete_days(lake, tmp_path, mode):
    def run_checked_command(*args: str) -> list[tuple]:
        cli.main([*args, "--checked", "--data-root", lake.root])
        summary_df = describe_gate(lake, lake.zone_names().read())
        return tuples(summary_df, "date", "held_rows", "gold_rows")

    def load_batch(response_id: int, hours: range) -> list[tuple]:
        payload = body("A", [entry(n, mix={"wind": 1}) for n in hours])
        log_path = tmp_path / f"{response_id}"
        write_rows(
            log_path, RESPONSE, [response(response_id, "mix", "A", hours.stop, payload)]
        )
        return run_checked_command("run", "--responses", str(log_path), *mode)

    assert load_batch(1, range(20)) == [(DAY, 20, 0)]
    assert not Path(lake.root, "gold").exists()
    expected = [(DAY, 0, 2), (NEXT_DAY, 6, 0)]
    assert load_batch(2, range(20, 30)) == expected
    assert (
        run_checked_command(*(["replay"] if mode else ["reload", "--zone", "A"]))
        == expected
    )
