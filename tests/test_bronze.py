"""Tests for response validation, Bronze ingestion and Bronze reads.

The malformed response bodies and files are synthetic.
"""

import json
from pathlib import Path

import pytest

from gridlake.errors import DataQualityError
from gridlake.operators.triage import validate_responses
from gridlake.plans.etl.casting import TargetColumn, cast_entries
from gridlake.schemas import FLOWS, INT, MIX, RESPONSE
from tests.rows import (
    DAY,
    body,
    entry,
    frame,
    records,
    response,
    timestamp_text,
    tuples,
)

OUTCOMES = {
    '{"history": []}': "accepted",
    ' \n{\t"history" : [ 1 , null ] }\r\n': "accepted",
    '{"history": 1, "history": []}': "accepted",
    '{"history": [], "history": 1}': "no_history",
    '{"history": "[]"}': "no_history",
    '{"History": []}': "no_history",
    "null": "not_object",
    '[{"history": []}]': "not_object",
    "": "not_json",
    "1, 2": "not_json",
    '{"history": []}, 1]': "not_json",
    '{"history": []} {}': "not_json",
    '{"history": [],}': "not_json",
    '{"history": [NaN]}': "not_json",
    '{"history": [01]}': "not_json",
    '{"history": ["line\nbreak"]}': "not_json",
}


def write_bronze_file(bronze, relative_path: str, text: str) -> None:
    path = Path(bronze.path, relative_path)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")


def test_accepts_only_strict_json_objects_with_history_array(spark):
    responses_df = frame(
        spark, RESPONSE, [response(1, "mix", "FR", 0, text) for text in OUTCOMES]
    )
    assert dict(tuples(validate_responses(responses_df), "body", "outcome")) == OUTCOMES


def test_read_is_recursive_and_records_source_file(lake):
    bronze = lake.bronze(MIX)
    write_bronze_file(bronze, "top.metadata.json", '{"zone": "A"}')
    write_bronze_file(
        bronze, "year=2025/month=01/day=01/two.json", '{"zone": "B"}\n\n{"zone": "C"}\n'
    )
    write_bronze_file(bronze, "notes.md", "not a payload")
    actual = tuples(bronze.read(), "zone", "source_file")
    assert [(zone, path.rpartition("/")[2]) for zone, path in actual] == [
        ("A", "top.metadata.json"),
        ("B", "two.json"),
        ("C", "two.json"),
    ]
    assert tuples(bronze.read([DAY]), "zone") == [("B",), ("C",)]


def test_indented_option_reads_multiline_json(lake):
    write_bronze_file(
        lake.bronze(MIX), "a.json", json.dumps(body("FR", [entry(0)]), indent=2) + "\n"
    )
    assert tuples(lake.bronze(MIX).read(indented=True), "zone") == [("FR",)]


def test_missing_or_empty_directory_returns_empty_dataframe_with_schema(lake):
    missing_dir_df = lake.bronze(FLOWS).read()
    Path(lake.bronze(FLOWS).path).mkdir(parents=True)
    empty_dir_df = lake.bronze(FLOWS).read()
    assert missing_dir_df.dtypes == empty_dir_df.dtypes
    assert missing_dir_df.columns == [*FLOWS.payload.names, "source_file"]
    assert missing_dir_df.count() == empty_dir_df.count() == 0


@pytest.mark.parametrize(
    "text", ['{"zone": "A"', '{"zone": "A"} x}', "{}{}", "[{}]", "{'a': 1}"]
)
def test_corrupt_json_raises_error_with_file_name(lake, text):
    write_bronze_file(lake.bronze(MIX), "broken.json", text)
    with pytest.raises(Exception, match=r"Corrupt JSON document in \S+broken\.json"):
        lake.bronze(MIX).read().collect()


def test_malformed_values_are_coerced_without_dropping_other_map_entries(lake):
    write_bronze_file(
        lake.bronze(FLOWS),
        "a.json",
        '{"zone": "A", "history": [{"import": {"X": "2.5", "Y": "n/a", "Z": "NaN", "W": 3}}]}\n'
        '{"zone": "B", "history": [{"import": {"X": 1, "X": 2}}]}\n'
        '{"zone": "C", "history": [{"import": {"X": true, "W": 1e400}}]}\n'
        '{"zone": "D", "history": [{"import": {"X": 1, "W": 1e400}}]}\n',
    )
    rows = records(lake.bronze(FLOWS).read())
    assert {row["zone"]: dict(row["history"][0]["import"]) for row in rows} == {
        "A": {"X": 2.5, "Y": None, "Z": None, "W": 3.0},
        "B": {"X": 2.0},
        "C": {"X": None, "W": None},
        "D": {"X": 1.0, "W": None},
    }


def test_only_true_and_false_parse_as_booleans(lake):
    history = [{"isEstimated": flag} for flag in (True, "false", "yes", 1)]
    write_bronze_file(lake.bronze(MIX), "a.json", json.dumps(body("FR", history)))
    assert tuples(lake.bronze(MIX).read(), "history.isEstimated") == [
        ([True, False, None, None],)
    ]


def test_entries_are_cast_to_target_columns(spark):
    history = [
        entry(0, meter={"count": "7"}),
        entry(1, meter={"count": "many"}),
        timestamp_text(2),
    ]
    responses_df = frame(
        spark, RESPONSE, [response(1, "mix", "FR", 5, body("FR", history))]
    )
    columns = [TargetColumn("meters", INT, (("meter", "count"),))]
    cast_df = cast_entries(responses_df, MIX, columns)
    assert tuples(cast_df) == [
        (1, 0, "FR", 7, 0),
        (1, 1, "FR", None, 1),
        (1, 2, "FR", None, 0),
    ]
    with pytest.raises(DataQualityError, match="cannot be cast"):
        cast_entries(responses_df, MIX, columns, strict=True)
