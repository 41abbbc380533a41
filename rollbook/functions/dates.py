"""Date and time helpers, all independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    expr,
    lit,
    substring,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    when,
)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def microseconds(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def epoch_micros(iso_text: str) -> int:
    """Convert an ISO date or timestamp to epoch microseconds, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(iso_text)
    return microseconds(parsed.replace(tzinfo=parsed.tzinfo or UTC) - _EPOCH)


def timestamp_literal(iso_text: str) -> Column:
    return timestamp_micros(lit(epoch_micros(iso_text)))


def time_bucket(
    timestamp: str, width: timedelta, shift: timedelta = timedelta(0)
) -> Column:
    """Return the index of the epoch-aligned bucket of size `width` that contains `timestamp + shift`."""
    micros = f"(unix_micros({timestamp}) + {microseconds(shift)})"
    return expr(
        f"({micros} - pmod({micros}, {microseconds(width)})) DIV {microseconds(width)}"
    )


def utc_hour(timestamp: str) -> Column:
    return timestamp_seconds(time_bucket(timestamp, timedelta(hours=1)) * 3600)


def utc_day(timestamp: str) -> Column:
    return date_from_unix_date(time_bucket(timestamp, timedelta(days=1)).cast("int"))


def utc_month(timestamp: str) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return trunc(utc_day(timestamp), "month")


def parse_date(column: str) -> Column:
    """Parse a date in strict yyyy-MM-dd format, or return null if it is malformed or invalid."""
    well_formed = col(column).rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    return when(well_formed, col(column).try_cast("date"))


def school_year_start(column: str) -> Column:
    """Return the start year of a school year such as 2024-2025, or null if it is invalid."""
    start_year, end_year = (substring(column, pos, 4).try_cast("int") for pos in (1, 6))
    return when(
        col(column).rlike(r"\A(?!0000)[0-9]{4}-[0-9]{4}\z")
        & (end_year == start_year + 1),
        start_year,
    )
