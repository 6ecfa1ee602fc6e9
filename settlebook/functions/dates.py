"""Date and time helpers for TIMESTAMP_NTZ columns, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    datediff,
    lit,
    make_dt_interval,
    month,
    timestamp_add,
    trunc,
    unix_micros,
    year,
)

from settlebook.functions import ColumnOrName, as_column

# Options that make Spark's JSON functions preserve microsecond precision.
EXACT_JSON_TIMES = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def timestamp_literal(value: date) -> Column:
    """Convert a date or naive datetime to a TIMESTAMP_NTZ literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def as_utc(timestamp: ColumnOrName) -> Column:
    """Convert a time-zone-aware timestamp to a TIMESTAMP_NTZ in UTC."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), timestamp_literal(date(1970, 1, 1))
    )


def hours(count: int) -> Column:
    """Return an interval of `count` hours."""
    return make_dt_interval(hours=lit(count))


def date_of(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(timestamp).cast("date")


def period_start(timestamp: ColumnOrName, period: str) -> Column:
    """Truncate a timestamp to the start of its 'month', 'quarter' or 'year'."""
    return trunc(date_of(timestamp), period).cast("timestamp_ntz")


def month_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its month."""
    return period_start(timestamp, "month")


def month_number(timestamp: ColumnOrName) -> Column:
    """Return months since January 1970, so consecutive months map to consecutive integers."""
    day = date_of(timestamp)
    return (year(day) - 1970) * 12 + month(day) - 1


def month_number_of(day: date) -> int:
    """Return the `month_number` of a Python date."""
    return (day.year - 1970) * 12 + day.month - 1


def month_from_number(month_index: ColumnOrName) -> Column:
    """Convert a `month_number` back to the timestamp at the start of that month."""
    return add_months(lit("1970-01-01").cast("date"), as_column(month_index)).cast(
        "timestamp_ntz"
    )


def calendar_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed number of calendar days from `start` to `end`, ignoring time of day."""
    return datediff(date_of(end), date_of(start)).cast("long")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed, fractional seconds from `start` to `end`."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)").cast("double")


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed, fractional hours from `start` to `end`."""
    return seconds_between(start, end) / 3600
