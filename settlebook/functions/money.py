"""Exact money arithmetic.

Amounts are stored as doubles but summed as 64-bit integer cents, so totals never depend on row
order or partitioning.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, rint, try_divide, when

from settlebook.functions import ColumnOrName, as_column


def cents(amount: ColumnOrName) -> Column:
    """Convert dollars to integer cents, preserving nulls."""
    return rint(as_column(amount) * 100).cast("long")


def cents_or_zero(amount: ColumnOrName) -> Column:
    """Convert dollars to integer cents, treating null as 0."""
    return zero_if_null(cents(amount))


def dollars(amount_cents: ColumnOrName) -> Column:
    """Convert integer cents to dollars."""
    return as_column(amount_cents) / 100.0


def as_decimal(amount: ColumnOrName) -> Column:
    """Cast a dollar amount to a decimal with two places."""
    return as_column(amount).cast("decimal(18,2)")


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(as_column(value), lit(0))


def sum_money(amount: ColumnOrName) -> Column:
    """Aggregate dollar amounts into an exact sum, or 0 if there are no non-null values."""
    return dollars(zero_if_null(F.sum(cents(amount))))


def safe_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator / denominator` if the denominator is positive, otherwise null."""
    return when(
        as_column(denominator) > 0,
        try_divide(as_column(numerator), as_column(denominator)),
    )


def allocate_evenly(
    amount_cents: Column, position: ColumnOrName, party_count: ColumnOrName
) -> Column:
    """Split an amount evenly and return the cents allocated to the party at 1-based `position`.

    The remainder is distributed one cent each to the first parties. Shares keep the amount's
    sign, so they always sum to the original amount.
    """
    adjusted_cents = F.abs(amount_cents) + as_column(party_count) - as_column(position)
    abs_share = call_function("div", adjusted_cents, as_column(party_count))
    return when(amount_cents < 0, -abs_share).otherwise(abs_share)
