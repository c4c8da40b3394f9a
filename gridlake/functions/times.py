"""UTC date arithmetic, and parsing and formatting of provider timestamps.

Everything is computed from the epoch, so results do not depend on the session's time zone.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

_EPOCH = date(1970, 1, 1)

# Provider timestamps look like 2025-01-31T23:00:00.000Z. Year zero is invalid.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z\z"


def parse_instant(text: Column) -> Column:
    """Parse `text` as a timestamp in the provider's format, or return null if it is invalid."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ltz"))


def format_timestamp(timestamp: Column | str) -> Column:
    """Format `timestamp` in the provider's format, truncated to milliseconds."""
    second_of_hour = F.pmod(F.unix_seconds(timestamp), F.lit(SECONDS_PER_HOUR))
    return F.format_string(
        "%sT%02d:%02d:%02d.%03dZ",
        utc_date(timestamp).cast("string"),
        utc_hour(timestamp),
        F.floor(second_of_hour / 60),
        second_of_hour % 60,
        F.pmod(F.unix_millis(timestamp), F.lit(1000)),
    )


def time_slot(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the epoch-aligned time bucket that contains `timestamp`."""
    return F.floor(F.unix_seconds(timestamp) / bucket_seconds)


def epoch_hour(timestamp: Column | str) -> Column:
    """Return the number of whole hours since the epoch."""
    return time_slot(timestamp, SECONDS_PER_HOUR)


def hour_start(hour: Column) -> Column:
    """Return the start timestamp of an `epoch_hour`."""
    return F.timestamp_seconds(hour.cast("long") * SECONDS_PER_HOUR)


def add_hours(timestamp: Column | str, hours: int) -> Column:
    """Shift `timestamp` by a number of elapsed hours."""
    offset_micros = hours * SECONDS_PER_HOUR * MICROS_PER_SECOND
    return F.timestamp_micros(F.unix_micros(timestamp) + offset_micros)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def is_whole_hour(timestamp: Column | str) -> Column:
    """Return whether `timestamp` falls exactly on an hour boundary."""
    return F.unix_micros(timestamp) % (SECONDS_PER_HOUR * MICROS_PER_SECOND) == 0


def utc_date(timestamp: Column | str) -> Column:
    """Return the calendar date in UTC."""
    return F.date_from_unix_date(time_slot(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the calendar month in UTC."""
    return F.trunc(utc_date(timestamp), "month")


def utc_hour(timestamp: Column | str) -> Column:
    """Return the hour of the day in UTC, 0 to 23."""
    return F.pmod(epoch_hour(timestamp), F.lit(24)).cast("int")


def count_distinct_hours(hour: Column) -> Column:
    """Count distinct `utc_hour` values per group, using a bitmask to avoid an extra shuffle."""
    return F.coalesce(F.bit_count(F.bit_or(F.pow(2, hour).cast("int"))), F.lit(0))


def is_weekend(timestamp: Column | str) -> Column:
    """Return whether the UTC date is a Saturday or a Sunday."""
    return F.weekday(utc_date(timestamp)) >= 5


def date_partition_columns(timestamp: Column | str) -> dict[str, Column]:
    """Return the `year`, `month` and `day` partition columns for Silver."""
    day = utc_date(timestamp)
    return {
        "year": F.year(day),
        "month": F.month(day).cast("tinyint"),
        "day": F.dayofmonth(day).cast("tinyint"),
    }


def is_in_dates(day: Column, dates: Collection[date | None]) -> Column:
    """Return whether `day` is in `dates`, where `None` matches a null date. Never returns null."""
    is_match = F.unix_date(day).isin(
        [(value - _EPOCH).days for value in dates if value is not None]
    )
    return day.isNull() | is_match if None in dates else day.isNotNull() & is_match


def is_in_date_ranges(timestamp: Column, dates: Collection[date | None]) -> Column:
    """Return whether the UTC date is in `dates`, using range predicates to allow data skipping."""
    epoch_days = {(value - _EPOCH).days for value in dates if value is not None}
    starts = sorted(day for day in epoch_days if day - 1 not in epoch_days)
    ends = sorted(day + 1 for day in epoch_days if day + 1 not in epoch_days)
    predicates = [timestamp.isNull() if None in dates else F.lit(False)]
    for bounds in zip(starts, ends):
        start, end = (
            F.timestamp_seconds(F.lit(day * SECONDS_PER_DAY)) for day in bounds
        )
        predicates.append((timestamp >= start) & (timestamp < end))
    return _balanced_or(predicates)


def _balanced_or(predicates: list[Column]) -> Column:
    """Build a balanced OR tree. Chaining a thousand ORs would overflow the optimizer's stack."""
    mid = len(predicates) // 2
    return (
        _balanced_or(predicates[:mid]) | _balanced_or(predicates[mid:])
        if mid
        else predicates[0]
    )
