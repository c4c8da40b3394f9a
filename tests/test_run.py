"""End-to-end ETL tests through the Python API and the CLI."""

import pytest

from gridlake import cli
from gridlake.plans.etl import run as etl
from gridlake.plans.etl.fetch import fetch
from gridlake.plans.etl.resampling import hourly_table
from gridlake.plans.etl.silver import latest_flows
from gridlake.runtime import work_folder
from gridlake.schemas import FLOWS, MIX, RESPONSE
from gridlake.sources import files
from gridlake.sources.provider import RecordedProvider, zone_frame
from gridlake.sources.tables import Table
from gridlake.streaming.layers import process_new_files
from tests.rows import (
    body,
    data_files,
    entry,
    flow_entry,
    frame,
    response,
    timestamp_text,
    tuples,
    write_rows,
)


def make_zone_responses(
    first_id: int, zone: str, fetch_hour: float, mw: float
) -> list[dict]:
    """Build a zone's mix and flows responses for hour 0, plus an entry with a bad timestamp."""
    mix_body = body(zone, [entry(0, mix={"wind": mw, "gas": 100 - mw}), entry("soon")])
    flows_body = body(zone, [flow_entry(0, {"BE": mw}, {"BE": 1})])
    return [
        response(first_id, "mix", zone, fetch_hour, mix_body),
        response(first_id + 1, "flows", zone, fetch_hour, flows_body),
    ]


API_RESPONSES = [
    *make_zone_responses(1, "FR", 5, 10),
    *make_zone_responses(3, "DE", 5, 20),
    response(5, "zones", None, 5, {"FR": {"zoneName": "France"}}),
    response(6, "mix", "BE", 5, None, 500),
]


def read_report_amounts(lake) -> list[tuple]:
    reports_df = etl.gold_figures(lake).filter("report = 'imports' OR item = 'wind'")
    return tuples(reports_df, "zone", "report", "amount")


def expected(**amounts: float) -> list[tuple]:
    reports = ("imports", "relative_mix")
    return sorted(
        (zone, report, mw) for zone, mw in amounts.items() for report in reports
    )


def stop(*_, **__) -> None:
    raise OSError("stopped")


def test_runs_for_different_zones_share_tables(spark, lake):
    responses_df = frame(spark, RESPONSE, API_RESPONSES)
    reports = etl.run(lake, responses_df, ["FR"])
    shapes = [(report.rows, report.columns) for report in reports]
    assert shapes == [(1, 27), (1, 14), (2, 11), (1, 7), (1, 7)]
    assert tuples(lake.gold_flows("export").read(), "zone_name") == [("France",)]
    etl.run(lake, responses_df, ["DE"])
    assert read_report_amounts(lake) == expected(FR=10, DE=20)


@pytest.mark.parametrize("failing_step", ["build_silver", "publish_silver"])
def test_rerun_after_failed_step_adds_no_duplicates(
    spark, lake, monkeypatch, failing_step
):
    responses_df = frame(spark, RESPONSE, API_RESPONSES)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(etl, failing_step, stop)
        etl.run(lake, responses_df)
    etl.run(lake, responses_df)

    assert read_report_amounts(lake) == expected(FR=10, DE=20)
    tables = lake.bronze(MIX), lake.silver(FLOWS), lake.quarantine(MIX), lake.rejects()
    assert [table.read().count() for table in tables] == [2, 4, 2, 1]


def test_replay_completes_interrupted_zone_name_update(spark, lake, monkeypatch):
    etl.ingest(lake, frame(spark, RESPONSE, API_RESPONSES), ["FR"])
    zones_df = frame(
        spark, RESPONSE, [response(9, "zones", None, 6, {"FR": {"zoneName": "Gaul"}})]
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Table, "_write_files", stop)
        etl.ingest(lake, zones_df)
    etl.replay(lake)
    assert tuples(lake.gold_relative_mix().read(), "zone_name") == [("Gaul",)]


def test_requests_without_recorded_response_are_rejected(spark, lake):
    provider = RecordedProvider(frame(spark, RESPONSE, API_RESPONSES))
    for unknown_zone in ("XX", "YY"):
        etl.ingest(lake, fetch(lake, provider, zone_frame(spark, ["FR", unknown_zone])))
    assert lake.bronze(MIX).read().count() == 1
    rejects_df = lake.rejects().read().filter("signal = 'mix'")
    assert tuples(rejects_df, "zone", "reason") == [
        ("XX", "no_response"),
        ("YY", "no_response"),
    ]


def test_gold_uses_last_value_of_duplicate_json_key(spark, lake):
    entry_json = (
        f'{{"datetime": "{timestamp_text(0)}", "import": {{"BE": 1, "BE": "2"}}}}'
    )
    responses = [
        response(
            1,
            "flows",
            "FR",
            5,
            f'{{"zone": "XX", "zone": "FR", "history": [{entry_json}]}}',
        ),
        response(
            2,
            "zones",
            None,
            5,
            '{"FR": {"zoneName": "Gaul"}, "FR": {"zoneName": "France"}}',
        ),
    ]
    etl.run(lake, frame(spark, RESPONSE, responses))
    assert tuples(etl.gold_figures(lake), "zone_name", "item", "amount") == [
        ("France", "BE", 2.0)
    ]


def test_maintenance_commands_preserve_incremental_run_results(lake, tmp_path):
    def run_cli(*args: str) -> None:
        cli.main([*args, "--data-root", lake.root])

    for name, rows in {
        "first": API_RESPONSES,
        "second": make_zone_responses(7, "FR", 6, 30),
    }.items():
        write_rows(tmp_path / name, RESPONSE, rows)
        run_cli("run", "--responses", str(tmp_path / name), "--incremental")
    assert read_report_amounts(lake) == expected(FR=30, DE=20)

    for args in (["reload", "--zone", "FR"], ["compact"], ["replay"]):
        run_cli(*args)
        assert read_report_amounts(lake) == expected(FR=30, DE=20)
    assert lake.quarantine(MIX).read().count() == 3

    run_cli("resample")
    assert hourly_table(lake, MIX).read().count() == 4
    run_cli("publish")
    assert read_report_amounts(lake) == []


def test_merge_after_replay_uses_same_tie_breaker_as_replay(spark, lake):
    etl.ingest(lake, frame(spark, RESPONSE, make_zone_responses(9, "FR", 5, 90)))
    process_new_files(lake)
    etl.replay(lake)
    etl.ingest(lake, frame(spark, RESPONSE, make_zone_responses(1, "FR", 5, 10)))
    process_new_files(lake)
    assert read_report_amounts(lake) == expected(FR=90)
    etl.replay(lake)
    assert read_report_amounts(lake) == expected(FR=90)


def test_run_does_not_cache_or_leave_temp_files(spark, lake, written_plans):
    files_before = files.list_children(spark, work_folder(spark))
    etl.run(lake, frame(spark, RESPONSE, API_RESPONSES))
    assert not any("InMemoryTableScan" in plan for plan in written_plans)
    assert files.list_children(spark, work_folder(spark)) == files_before


def test_only_files_with_malformed_entries_are_rescanned(spark, lake, written_plans):
    etl.ingest(
        lake,
        frame(spark, RESPONSE, [response(1, "mix", "FR", 30, body("FR", [entry(0)]))]),
    )
    etl.run(lake, frame(spark, RESPONSE, make_zone_responses(2, "FR", 5, 10)))
    malformed_file, valid_file = sorted(data_files(lake.bronze(MIX).path))
    assert [valid_file in plan for plan in written_plans if malformed_file in plan] == [
        False
    ]
    assert lake.quarantine(MIX).read().count() == 1


def test_cli_runs_listed_query_by_name(spark, odd_dir, tmp_path, capsys):
    cli.main(["list"])
    assert "\nlatest_flows " in capsys.readouterr().out
    output_path = str(tmp_path / "result")
    cli.main(["query", "latest_flows", "--data-dir", odd_dir, "--output", output_path])
    assert tuples(spark.read.parquet(output_path)) == tuples(
        latest_flows(spark, odd_dir)
    )


def test_live_run_requires_api_token(monkeypatch, capsys):
    monkeypatch.delenv(cli.TOKEN_ENV_VAR, raising=False)
    with pytest.raises(SystemExit):
        cli.main(
            ["run", "--data-root", "unused", "--base-url", "https://provider.test"]
        )
    assert cli.TOKEN_ENV_VAR in capsys.readouterr().err
