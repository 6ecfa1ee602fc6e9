"""Exact medians without moving all of a group's values to a single task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    least,
    lit,
    percentile_approx,
    when,
)

from settlebook.operators.running import running_sum
from settlebook.operators.slices import Ordering

# The bounds are 20 times the sketch's rank error on either side of 0.5, so they contain the median.
_SKETCH_ACCURACY = 10_000
_MEDIAN_QUANTILE_BOUNDS = (0.498, 0.502)


def compute_exact_medians(
    df: DataFrame, group_col: str, value: Column
) -> dict[str, float]:
    """Return the median of `value` per group, averaging the two middle values for an even count.

    A quantile sketch bounds the median, and all values are clamped to those bounds. This preserves
    the median while leaving only a small fraction of the distinct values to shuffle and sort.
    `group_col` must have low cardinality.
    """
    values = df.select(group_col, value.alias("value")).dropna()
    sketch = percentile_approx("value", _MEDIAN_QUANTILE_BOUNDS, _SKETCH_ACCURACY)
    group_bounds = dict(values.groupBy(group_col).agg(sketch).collect())
    low, high = (
        lookup_group_value(
            group_col, {g: bounds[i] for g, bounds in group_bounds.items()}
        )
        for i in (0, 1)
    )
    counts = values.groupBy(
        group_col, least(greatest("value", low), high).alias("value")
    ).count()

    ordering = Ordering(
        ["value"], [group_col], like=values.filter(col("value").between(low, high))
    )
    ranked_df = running_sum(counts, "through", "count", ordering, total="total")
    middle_df = ranked_df.filter(
        "2 * through >= total AND 2 * (through - count) <= total"
    )
    return dict(middle_df.groupBy(group_col).agg(avg("value")).collect())


def lookup_group_value(group_col: str, group_values: dict[str, float]) -> Column:
    """Look up each row's group in `group_values`, returning null if it is missing."""
    cases = [
        when(col(group_col) == group, value) for group, value in group_values.items()
    ]
    return coalesce(*cases, lit(None).cast("double"))
