"""Tests that streams match their batch results after restarts, replayed batches and late data."""

from pathlib import Path

import pytest
from gridlake.plans.etl.gold import read_flow_reports
from gridlake.schemas import FLOWS, MIX
from gridlake.sources.inputs import INPUT_SCHEMAS
from gridlake.streaming import boards, feeds, health, layers, pairing
from gridlake.streaming.feeds import read_feed, stream_input
from tests.rows import at, payload, response, tuples, write_rows

# Maps each stream to its input tables, start function and output reader.
STREAMS = {
    "stream_bronze_landing": (
        ["api_responses"],
        layers.start_landing,
        layers.count_landings,
    ),
    "silver_mix": (
        ["mix_payloads"],
        lambda feed, lake: layers.start_merge_stream(feed, lake, MIX, gold=False),
        lambda lake: lake.silver(MIX).read(),
    ),
    "stream_daily_flows": (
        ["flow_payloads"],
        lambda feed, lake: layers.start_merge_stream(feed, lake, FLOWS),
        read_flow_reports,
    ),
    "stream_daily_source_shares": (
        ["mix_readings"],
        boards.start_source_shares,
        lambda lake: boards.source_shares(lake).read(),
    ),
    "stream_zone_status": (
        ["mix_readings"],
        boards.start_zone_status,
        lambda lake: boards.zone_status(lake).read(),
    ),
    "stream_fetch_health": (
        ["api_responses"],
        health.start_fetch_health,
        lambda lake: health.fetch_health(lake).read().drop("date"),
    ),
    "stream_outage_incidents": (
        ["api_responses"],
        health.start_incidents,
        lambda lake: health.incidents(lake).read(),
    ),
    "stream_run_pairing": (
        ["mix_payloads", "flow_payloads"],
        pairing.start_pairing,
        pairing.read_runs,
    ),
}


def deliver(lake, start_query, **rows_by_table: list[dict]) -> None:
    """Add a file to each table's source directory, then run the streaming query to completion."""
    input_streams = []
    for table, rows in rows_by_table.items():
        folder = Path(lake.root).with_name(table)
        write_rows(
            folder / f"{len(list(folder.glob('*')))}.parquet",
            INPUT_SCHEMAS[table],
            rows,
        )
        input_streams.append(read_feed(lake.spark, str(folder), INPUT_SCHEMAS[table]))
    start_query(*input_streams, lake).awaitTermination()


def remove_last_checkpoint_commit(lake) -> None:
    """Simulate a crash after writing a micro-batch but before committing it to the checkpoint."""
    (commits_dir,) = Path(lake.root).glob("progress/*/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize(("max_batch_bytes", "n_batches"), [(2**30, 3), (1, 9)])
def test_micro_batches_respect_byte_limit_and_consume_all_input(
    spark, tmp_path, max_batch_bytes, n_batches
):
    for part in range(9):
        path = tmp_path / "zone_lookup.parquet" / f"{part}.parquet"
        write_rows(path, INPUT_SCHEMAS["zone_lookup"], [(f"Z{part}", None)])
    feed = stream_input(
        spark, str(tmp_path), "zone_lookup", max_batch_bytes=max_batch_bytes
    )
    counts = []
    checkpoint_dir = str(tmp_path / "progress")
    feeds.start(
        feed, lambda batch: counts.append(batch.count()), checkpoint_dir
    ).awaitTermination()
    assert (len(counts), sum(counts)) == (n_batches, 9)


def test_very_late_response_updates_its_windows_without_state_store(lake):
    for response_id, (hour, status) in enumerate([(0, 200), (9_000, 200), (0, 503)]):
        responses = [response(response_id, "mix", "FR", hour, None, status)]
        deliver(lake, health.start_fetch_health, api_responses=responses)
        remove_last_checkpoint_commit(lake)
    metrics = tuples(
        health.fetch_health(lake).read(), "requests", "failed", "failure_rate"
    )
    assert metrics == [(1, 0, 0.0)] * 4 + [(2, 1, 0.5)] * 4
    assert not list(Path(lake.root).glob("progress/*/state"))


def test_late_failure_merges_incidents_across_days(lake):
    def ingest_failures(*minutes: int) -> list[tuple]:
        failures = [
            response(minute, "mix", "FR", minute / 60, None, 503) for minute in minutes
        ]
        deliver(lake, health.start_incidents, api_responses=failures)
        return tuples(
            health.incidents(lake).read(), "started_at", "ended_at", "failures"
        )

    # The first incident ends on a date that is re-read, but starts on one that is not.
    first_incident_minutes = range(-4350, -4289, 10)
    long_incident_minutes = range(-3000, -9, 10)
    first_incident = (at(-72.5), at(-71.5), 7)
    unmerged_incidents = [
        first_incident,
        (at(-50), at(-1 / 6), 300),
        (at(1 / 6), at(1 / 6), 1),
    ]
    assert (
        ingest_failures(*first_incident_minutes, *long_incident_minutes, 10)
        == unmerged_incidents
    )
    assert ingest_failures() == unmerged_incidents
    assert ingest_failures(0) == [first_incident, (at(-50), at(1 / 6), 302)]


def test_unmatched_payload_pairs_with_late_payload_from_previous_day(lake):
    def collect_runs() -> list[tuple]:
        return tuples(
            pairing.read_runs(lake), "mix_payload_id", "flow_payload_id", "state"
        )

    deliver(
        lake,
        pairing.start_pairing,
        mix_payloads=[],
        flow_payloads=[payload(7, "FR", 0, [])],
    )
    assert collect_runs() == [(None, 7, "flows_only")]
    late_payloads = [
        payload(1, "FR", -1 / 3600, []),
        payload(2, "FR", -1.001 / 3600, []),
    ]
    deliver(lake, pairing.start_pairing, mix_payloads=late_payloads, flow_payloads=[])
    assert collect_runs() == [(1, 7, "paired"), (2, None, "mix_only")]
