"""Column expressions for balance transactions: signed amount, revenue category and UTC time."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, raise_error, when

from settlebook.domain import (
    CAPTURE,
    EVENT_HOURS_BEHIND_UTC,
    OTHER_CATEGORY,
    REVENUE_CATEGORIES,
)
from settlebook.functions import ColumnOrName, as_column
from settlebook.functions.dates import hours
from settlebook.functions.text import first_label


def is_subtype(*subtypes: str) -> Column:
    """Check whether `event_subtype` exactly matches one of `subtypes`; null for a null subtype."""
    return col("event_subtype").isin(*subtypes)


def signed_amount(amount: ColumnOrName) -> Column:
    """Sign the amount from the platform's perspective: unchanged for captures, else negated."""
    return when(is_subtype(CAPTURE), as_column(amount)).otherwise(-as_column(amount))


def amount_of(subtype: str) -> Column:
    """Return the event amount if the subtype matches, otherwise 0."""
    return when(is_subtype(subtype), col("amount")).otherwise(0.0)


def revenue_category() -> Column:
    """Map `event_subtype` to its reporting category; unknown and null subtypes map to 'other'."""
    categories = {
        category: is_subtype(subtype)
        for subtype, category in REVENUE_CATEGORIES.items()
    }
    return first_label(categories, OTHER_CATEGORY)


def event_time_to_utc(event_at: ColumnOrName) -> Column:
    """Convert a stored event time to UTC so it is comparable with charge and load times."""
    return as_column(event_at) + hours(EVENT_HOURS_BEHIND_UTC)


def load_time() -> Column:
    """Return `loaded_at`, raising on null, for jobs whose correctness depends on it."""
    error_message = (
        "this job needs to know when each raw row was loaded, but a loaded_at is null"
    )
    return coalesce("loaded_at", raise_error(error_message))
