"""Wall-clock date and time arithmetic that is independent of the session time zone.

The service sends an activity's local time with a trailing Z. The value is not UTC, so it is parsed
as TIMESTAMP_NTZ and never converted between time zones.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_sub,
    expr,
    hour,
    minute,
    month,
    second,
    substring,
    to_date,
    trunc,
    unix_date,
    weekday,
    when,
    year,
)

SECONDS_PER_DAY = 86_400

_START_FORMAT = r"\A(?!0000)\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ\z"


def is_valid_timestamp(col_name: str) -> Column:
    """Check that a string column is a valid timestamp in the exact format YYYY-MM-DDTHH:MM:SSZ."""
    return col(col_name).rlike(_START_FORMAT) & parse_date(col_name).isNotNull()


def parse_date(col_name: str) -> Column:
    """Parse the date from a string column that satisfies `is_valid_timestamp`."""
    return col(col_name).try_cast("date")


def parse_timestamp(col_name: str) -> Column:
    """Parse the timestamp from a string column that satisfies `is_valid_timestamp`."""
    return substring(col_name, 1, 19).try_cast("timestamp_ntz")


def try_parse_timestamp(col_name: str) -> Column:
    """Parse a string column as a timestamp, returning null for values that fail `is_valid_timestamp`."""
    return when(is_valid_timestamp(col_name), parse_timestamp(col_name))


def starts_before(cutoff_date: date) -> Column:
    """Check whether an activity with a valid timestamp starts before `cutoff_date`.

    Well-formed timestamp strings sort chronologically. Comparing the raw string allows predicate
    pushdown to the Parquet scan, which comparing the parsed timestamp would prevent.
    """
    return col("activity_timestamp") < cutoff_date.isoformat()


def to_epoch_seconds(timestamp: Column | str) -> Column:
    """Convert a TIMESTAMP_NTZ to whole wall-clock seconds since 1970-01-01 00:00."""
    epoch_days = unix_date(to_date(timestamp)).cast("bigint")
    return (
        epoch_days * SECONDS_PER_DAY
        + hour(timestamp) * 3600
        + minute(timestamp) * 60
        + second(timestamp)
    )


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert wall-clock seconds since 1970-01-01 00:00 to a TIMESTAMP_NTZ."""
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + seconds * expr(
        "INTERVAL 1 SECOND"
    )


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(date_col, weekday(date_col))


def month_start(date_col: Column | str) -> Column:
    """Return the first day of a date's month."""
    return trunc(date_col, "month")


def month_index(date_col: Column | str) -> Column:
    """Return an index that increases by one with each calendar month."""
    return year(date_col) * 12 + month(date_col)
