"""Timestamp and calendar helpers. All timestamps are ``timestamp_ntz`` values in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR_PATTERN = r"(?:[01]\d|2[0-3])"
_MINUTE_SECOND_PATTERN = r"[0-5]\d"

# Both patterns capture the local time, then the offset's sign, hours and minutes.
FEED_TIMESTAMP_PATTERN = rf"\A({_DATE_PATTERN}T{_HOUR_PATTERN}:{_MINUTE_SECOND_PATTERN}:{_MINUTE_SECOND_PATTERN}(?:\.\d{{1,6}})?)(?:Z|([+-])({_HOUR_PATTERN}):({_MINUTE_SECOND_PATTERN}))\z"
ISO_TIMESTAMP_PATTERN = rf"\A({_DATE_PATTERN}T{_HOUR_PATTERN}:{_MINUTE_SECOND_PATTERN}(?::{_MINUTE_SECOND_PATTERN}(?:\.\d+)?)?)(?:Z|([+-])({_HOUR_PATTERN})(?::?({_MINUTE_SECOND_PATTERN}))?)\z"


def try_parse_timestamp(text: Column, pattern: str = ISO_TIMESTAMP_PATTERN) -> Column:
    """Parse an ISO 8601 string ending in ``Z`` or an offset into UTC; null if it is invalid."""
    local_time, sign, hours, minutes = (
        F.regexp_extract(text, pattern, group) for group in range(1, 5)
    )
    offset_minutes = F.lpad(hours, 2, "0").cast("int") * 60 + F.lpad(
        minutes, 2, "0"
    ).cast("int")
    return F.timestamp_add(
        "MINUTE",
        F.when(sign == "-", offset_minutes).otherwise(-offset_minutes),
        local_time.try_cast("timestamp_ntz"),
    )


def parse_instant(text: Column) -> Column:
    """Like ``try_parse_timestamp``, but fail the job on invalid input. Nulls pass through."""
    parse_error = F.raise_error(F.concat(F.lit("not an ISO 8601 instant: "), text))
    return F.coalesce(try_parse_timestamp(text), F.when(text.isNotNull(), parse_error))


def format_to_second(time: Column) -> Column:
    """Format a timestamp as ``YYYY-MM-DD hh:mm:ss``, truncating fractional seconds."""
    return F.substring_index(time.cast("string"), ".", 1)


def elapsed_days(start: Column, end: Column) -> Column:
    """Count full 24-hour periods from ``start`` to a later ``end``; 23:00 to 01:00 is 0."""
    return F.extract(F.lit("DAY"), end - start).cast("long")


def year_month(time: Column) -> Column:
    """Return the month as a YYYYMM integer, for analyses that distinguish between years."""
    return F.year(time) * 100 + F.month(time)


def next_month(month: Column) -> Column:
    """Return the next month of the year, wrapping from 12 to 1."""
    return month % 12 + 1


def hour_start(time: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return F.timestamp_add(
        "HOUR", F.hour(time), time.cast("date").cast("timestamp_ntz")
    )


def week_start(time: Column) -> Column:
    """Return the Monday of the timestamp's week."""
    return F.trunc(time.cast("date"), "week")


def month_start(time: Column) -> Column:
    """Return the first day of the timestamp's calendar month."""
    return F.trunc(time.cast("date"), "month")
