"""Features available at the time a charge is created."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import greatest, lit, log1p, rint, when

from settlebook.domain import SUCCEEDED
from settlebook.functions.money import safe_ratio
from settlebook.models.facts import deduplicate_charges


def get_dated_charges(
    charges: DataFrame, statuses: Sequence[str] = (SUCCEEDED,)
) -> DataFrame:
    """Deduplicate charges after dropping rows without the `created_at` needed for a cutoff split."""
    return deduplicate_charges(charges.dropna(subset="created_at"), statuses)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp `value` to the range [`low`, `high`], preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def log_gross() -> Column:
    """Return log(1 + charge amount), or 0 if the amount is null or not positive."""
    return log1p(greatest("charge_amount", lit(0.0)))


def quoted_share() -> Column:
    """Return the expected transfer to the tenant as a whole-number percentage of gross."""
    return rint(
        clamp(safe_ratio("expected_transfer_amount", "charge_amount"), 0, 1) * 100
    )
