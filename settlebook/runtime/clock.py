"""Current date and time helpers for default job arguments. All times are timezone-naive UTC."""

from datetime import UTC, date, datetime


def now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def today() -> date:
    """Return the current UTC date."""
    return now().date()


def months_ago(months: int) -> date:
    """Return the first day of the month that is `months` months before the current one."""
    current_date = today()
    year, month = divmod(12 * current_date.year + current_date.month - 1 - months, 12)
    return date(year, month + 1, 1)
