"""Deduplication to the latest row per key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from settlebook.runtime.scratch import materialize
from settlebook.runtime.sizing import is_small, will_be_broadcast


def latest_per_key(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    **aggregations: Callable[[str], Column]
) -> DataFrame:
    """Deduplicate by `key`, keeping the row with the greatest `order_by` values.

    Ties are broken by the greatest remaining columns, in schema order with nulls lowest, so the
    result never depends on row order. Columns named in `aggregations` are excluded from the
    tie-break and aggregated over all of the key's rows instead. Using an aggregate rather than a
    window reduces a hot key to one row per task before the shuffle.

    If the set of duplicate keys is small enough to broadcast, rows with a unique key are neither
    sorted nor shuffled.
    """

    def deduplicate(candidates_df: DataFrame) -> DataFrame:
        tiebreak_cols = [
            name for name in df.columns if name not in (key, *order_by, *aggregations)
        ]
        latest_df = candidates_df.groupBy(key).agg(
            F.max(struct(*order_by, *tiebreak_cols)).alias("_row"),
            *[agg_func(name).alias(name) for name, agg_func in aggregations.items()],
        )
        return latest_df.select(key, "_row.*", *aggregations).select(*df.columns)

    if is_small(df):
        return deduplicate(df)
    duplicate_keys = materialize(
        df.groupBy(key).count().filter("count > 1").select(key)
    )
    if not will_be_broadcast(duplicate_keys):
        return deduplicate(df)
    return filter_by_keys(df, duplicate_keys, "left_anti").unionByName(
        deduplicate(filter_by_keys(df, duplicate_keys))
    )


def filter_by_keys(df: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """Filter `df` with a null-safe semi join (or anti join, via `how`) on single-column `keys`."""
    (key_col,) = keys.columns
    return df.join(keys.toDF("_key"), col(key_col).eqNullSafe(col("_key")), how)
