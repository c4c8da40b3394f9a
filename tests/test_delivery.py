"""Tests for delivering payloads as standalone files. The response bodies are synthetic."""

import json

from gridlake import cli
from gridlake.schemas import RESPONSE
from tests.rows import data_files, frame, response, tuples, write_rows

FETCHED_AT_HOURS = 4 * 24 + 8.5 + 0.123456 / 3600
EXPECTED_PATH_STEM = "electricity_mix/year=2025/month=01/day=05/20250105T083000123456Z"


def log(spark, *response_ids: int):
    return frame(
        spark,
        RESPONSE,
        [
            response(n, "mix", "FR", FETCHED_AT_HOURS, {"n": n, "history": []})
            for n in response_ids
        ],
    )


def test_deliver_command_writes_payloads_from_stored_response_log(lake, tmp_path):
    log_path = tmp_path / "log"
    output_dir = str(tmp_path / "out")
    write_rows(
        log_path,
        RESPONSE,
        [response(1, "mix", "FR", FETCHED_AT_HOURS, {"history": []})],
    )
    cli.main(
        [
            "deliver",
            "--data-root",
            lake.root,
            "--responses",
            str(log_path),
            "--output",
            output_dir,
        ]
    )
    assert list(data_files(output_dir)) == [f"{EXPECTED_PATH_STEM}.json"]
