"""Date and time arithmetic that is independent of the session time zone.

All timestamps in the library are ``timestamp_ntz`` values interpreted as UTC.
"""

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    expr,
    floor,
    hour,
    lit,
    make_date,
    minute,
    month,
    pmod,
    second,
    unix_date,
    year,
)

# End of the reporting period, used when a job run does not specify a date.
REPORTING_DATE = date(2024, 12, 31)

EPOCH = datetime(1970, 1, 1)
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def day(value: date) -> Column:
    """Return a date literal."""
    return expr(f"DATE '{value.isoformat()}'")


def moment(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def utc_now() -> Column:
    """Return the current UTC time as a literal, so that retried tasks write the same value."""
    return moment(datetime.now(timezone.utc).replace(tzinfo=None))


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to seconds since the Unix epoch, rounded down."""
    days = unix_date(timestamp.cast("date")).cast("bigint")
    second_of_day = (
        hour(timestamp) * SECONDS_PER_HOUR + minute(timestamp) * 60 + second(timestamp)
    )
    return days * SECONDS_PER_DAY + second_of_day


def epoch_hour(timestamp_col: str) -> Column:
    """Convert a timestamp to hours since the Unix epoch, rounded down."""
    return unix_date(col(timestamp_col).cast("date")) * 24 + hour(timestamp_col)


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert seconds since the Unix epoch to a timestamp."""
    return moment(EPOCH) + seconds * expr("INTERVAL 1 SECOND")


def epoch_date(seconds: Column) -> Column:
    """Convert seconds since the Unix epoch to a UTC date."""
    return date_from_unix_date(floor(seconds / SECONDS_PER_DAY).cast("int"))


def month_index(date_col: Column | str) -> Column:
    """Return a sequential month index. Consecutive months differ by 1, including across year boundaries."""
    return year(date_col) * 12 + month(date_col) - 1


def month_start(index: Column) -> Column:
    """Return the first day of the month for a ``month_index`` value."""
    return make_date(floor(index / 12).cast("int"), pmod(index, lit(12)) + 1, lit(1))
