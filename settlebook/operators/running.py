"""Running aggregates over groups of any size, up to an entire table.

A regular window sends each group to one task. Here a large group is range-partitioned into slices.
Each slice is windowed independently, then merged with the aggregate of the preceding slices, taken
from a table with a few rows per boundary. Results are exact for any choice of boundaries.

`df` is evaluated more than once, so materialize it first if it is expensive to compute.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    least,
    lit,
    struct,
    when,
)

from settlebook.functions import ColumnOrName, as_column
from settlebook.operators.skew import deterministic_salt
from settlebook.operators.slices import Ordering, assign_slices, choose_slice_boundaries


def running_sum(
    df: DataFrame,
    output_col: str,
    value: ColumnOrName,
    ordering: Ordering,
    total: str | None = None,
) -> DataFrame:
    """Add the cumulative sum of `value`, including the current row and any rows tied with it.

    `total` optionally names an additional column for the sum over the row's entire group.
    """

    def null_safe_add(left: Column, right: Column) -> Column:
        return coalesce(left + right, left, right)

    return _running_aggregate(
        df, output_col, value, ordering, F.sum, null_safe_add, total=total
    )


def running_min(
    df: DataFrame, output_col: str, value: ColumnOrName, ordering: Ordering
) -> DataFrame:
    """Add the running minimum of non-null `value`, including the current row and its ties."""
    return _running_aggregate(df, output_col, value, ordering, F.min, least)


def add_row_number(
    df: DataFrame, output_col: str, ordering: Ordering, total: str | None = None
) -> DataFrame:
    """Number each group's rows from 1, with the count in `total`. The ordering must be unique."""
    return running_sum(df, output_col, lit(1), ordering, total)


def add_previous_value(
    df: DataFrame, output_col: str, value: ColumnOrName, ordering: Ordering
) -> DataFrame:
    """Add the previous row's `value` (lag), null for the first row. The ordering must be unique."""
    keyed_value = struct(
        ordering.position().alias("position"), as_column(value).alias("value")
    )
    lagged_df = _running_aggregate(
        df, output_col, keyed_value, ordering, F.max, greatest, inclusive=False
    )
    return lagged_df.withColumn(output_col, col(output_col)["value"])


def _running_aggregate(
    df: DataFrame,
    output_col: str,
    value: ColumnOrName,
    ordering: Ordering,
    agg_func: Callable[[ColumnOrName], Column],
    merge_func: Callable[[Column, Column], Column],
    inclusive: bool = True,
    total: str | None = None,
) -> DataFrame:
    """Apply `agg_func` cumulatively over `ordering`; `merge_func` combines two partial results."""

    def add_window_aggregates(source_df: DataFrame, *slice_cols: str) -> DataFrame:
        full_window = Window.partitionBy(*slice_cols, *ordering.partition_by)
        running_window = full_window.orderBy(*ordering.order_by)
        if not inclusive:
            running_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
        return source_df.withColumns(
            {
                "_so_far": agg_func(value).over(running_window),
                "_whole": agg_func(value).over(full_window),
            }
        )

    def build_projection(
        running_value: Column, group_total: Column
    ) -> list[ColumnOrName]:
        return [
            *df.columns,
            running_value.alias(output_col),
            *([group_total.alias(total)] if total else []),
        ]

    boundaries = choose_slice_boundaries(df, ordering)
    if not boundaries:
        return add_window_aggregates(df).select(
            *build_projection(col("_so_far"), col("_whole"))
        )

    sliced_df = assign_slices(df, ordering, boundaries)
    # Rows equal to a boundary are all tied, so the prefix aggregate is their final result and they
    # can be salted across tasks, however many duplicates there are.
    on_boundary = col("_slice").bitwiseAND(1) == 1
    group_window = Window.partitionBy("_cut_group")
    slice_window = group_window.orderBy("_slice")
    prefix_agg = agg_func("_part").over(
        slice_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    if inclusive:
        prefix_agg = when(on_boundary, agg_func("_part").over(slice_window)).otherwise(
            prefix_agg
        )
    prefix_df = (
        sliced_df.filter(col("_cut_group").isNotNull())
        .groupBy("_cut_group", "_slice")
        .agg(agg_func(value).alias("_part"))
        .withColumns(
            {"_carried": prefix_agg, "_all_parts": agg_func("_part").over(group_window)}
        )
    )

    salt = when(on_boundary, deterministic_salt(df.sparkSession)).otherwise(0)
    running_value = merge_func(col("_carried"), when(~on_boundary, col("_so_far")))
    return (
        add_window_aggregates(sliced_df.withColumn("_salt", salt), "_slice", "_salt")
        # Safe to broadcast: `prefix_df` has at most three rows per boundary for any input size.
        .join(broadcast(prefix_df), ["_cut_group", "_slice"], "left").select(
            *build_projection(running_value, coalesce("_all_parts", "_whole"))
        )
    )
