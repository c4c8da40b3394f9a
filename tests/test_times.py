"""Tests for provider timestamp parsing and formatting, and UTC date functions."""

from datetime import UTC, date, datetime, timedelta, timezone

from pyspark.sql import functions as F

from gridlake.functions import times
from tests.rows import frame, records

VALID_TIMESTAMPS = {
    "2026-09-01T00:15:00.000Z": datetime(2026, 9, 1, 0, 15, tzinfo=UTC),
    "2024-02-29T23:59:59.999Z": datetime(2024, 2, 29, 23, 59, 59, 999_000, tzinfo=UTC),
    "1969-12-31T23:00:00.001Z": datetime(1969, 12, 31, 23, 0, 0, 1_000, tzinfo=UTC),
}
MALFORMED_TIMESTAMPS = [
    "",
    "2025-01-31T23:00:00Z",
    "2025-01-31T23:00:00.0Z",
    "2025-01-31T23:00:00.000",
    "2025-01-31T23:00:00.000+01:00",
    "2025-01-31 23:00:00.000Z",
    "2025-01-31T23:00:00.000Z\n",
    " 2025-01-31T23:00:00.000Z",
    "2025-02-29T00:00:00.000Z",
    "2025-01-31T24:00:00.000Z",
    "2025-01-31T23:59:60.000Z",
]
INSTANTS = [
    datetime(2024, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC),
    datetime(2025, 1, 1, tzinfo=UTC),
    datetime(2025, 1, 5, 12, tzinfo=UTC),
    datetime(1969, 12, 31, 23, 59, 59, 999_500, tzinfo=UTC),
    datetime(2026, 9, 1, 1, tzinfo=timezone(timedelta(hours=2))),
]


def test_parse_instant_accepts_only_valid_timestamps_in_exact_format(spark):
    input_df = frame(
        spark,
        "text string",
        [(text,) for text in (*VALID_TIMESTAMPS, *MALFORMED_TIMESTAMPS, None)],
    )
    parsed = records(input_df.withColumn("instant", times.parse_instant(F.col("text"))))
    expected = VALID_TIMESTAMPS | dict.fromkeys([*MALFORMED_TIMESTAMPS, None])
    assert {row["text"]: row["instant"] for row in parsed} == expected


def test_calendar_fields_use_utc(spark):
    calendar_columns = {
        "text": times.format_timestamp("at"),
        "date": times.utc_date("at"),
        "first_of_month": times.utc_month("at"),
        "hour": times.utc_hour("at"),
        "weekend": times.is_weekend("at"),
        "whole": times.is_whole_hour("at"),
        **times.date_partition_columns("at"),
    }
    result_df = frame(
        spark, "at timestamp", [(instant,) for instant in INSTANTS]
    ).withColumns(calendar_columns)
    assert records(result_df) == [
        {
            "at": utc,
            "text": utc.isoformat(timespec="milliseconds").replace("+00:00", "Z"),
            "date": utc.date(),
            "first_of_month": utc.date().replace(day=1),
            "hour": utc.hour,
            "weekend": utc.weekday() >= 5,
            "whole": utc.minute == utc.second == utc.microsecond == 0,
            "year": utc.year,
            "month": utc.month,
            "day": utc.day,
        }
        for utc in (instant.astimezone(UTC) for instant in INSTANTS)
    ]
    assert result_df.dtypes[-3:] == [
        ("year", "int"),
        ("month", "tinyint"),
        ("day", "tinyint"),
    ]


def test_is_in_dates_handles_min_date_and_null(spark):
    min_date = date.min
    other_date = date(2025, 1, 2)
    day_col = F.col("day")
    date_lists = {"without": [min_date], "with_null": [min_date, None], "empty": []}
    input_df = frame(spark, "day date", [(min_date,), (other_date,), (None,)])
    result_df = input_df.select(
        *(
            times.is_in_dates(day_col, dates).alias(name)
            for name, dates in date_lists.items()
        )
    )
    assert result_df.toArrow().to_pydict() == {
        "without": [True, False, False],
        "with_null": [True, False, True],
        "empty": [False, False, False],
    }
