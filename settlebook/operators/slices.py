"""Range partitioning of ordered groups that are too large for one task into similar-sized slices.

Slice boundaries are sampled keys. Their count is capped and scales with the number of shuffle
partitions rather than the data size, so they are embedded in the query plan as literals.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    collect_list,
    from_json,
    get,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from settlebook.functions import ColumnOrName, as_column, compute_once
from settlebook.functions.dates import EXACT_JSON_TIMES
from settlebook.runtime.sizing import is_small, shuffle_partitions

_SLICES_PER_PARTITION = 4
_MAX_SLICES = 2**14
_SAMPLED_ROWS_PER_SLICE = 20


@dataclass(frozen=True)
class Ordering:
    """Partition and sort keys for a window. The sort order is ascending with nulls first.

    `like` is a cheaper DataFrame with the same key distribution, sampled instead of the input.
    """

    order_by: Sequence[ColumnOrName]
    partition_by: Sequence[ColumnOrName] = ()
    like: DataFrame | None = None

    def position(self) -> Column:
        """Return the sort key within a group as a single comparable struct."""
        return _struct(self.order_by)

    def key(self) -> Column:
        """Return the global sort key: the group, then the position within it."""
        group = _struct(self.partition_by or [lit(0)])
        return struct(group.alias("group"), self.position().alias("position"))


def choose_slice_boundaries(df: DataFrame, ordering: Ordering) -> list[str]:
    """Return sorted, evenly spaced keys, as JSON strings, for groups larger than one slice."""
    df = df if ordering.like is None else ordering.like
    if ordering.partition_by and is_small(df):
        return []
    keys = df.select(ordering.key().alias("key"))
    step = _SAMPLED_ROWS_PER_SLICE
    num_slices = min(
        _SLICES_PER_PARTITION * shuffle_partitions(df.sparkSession), _MAX_SLICES
    )
    sample = col("sample")
    sample_size = step * num_slices

    def is_boundary(key: Column, index: Column) -> Column:
        return (pmod(index, step) == 0) & (
            get(sample, index - step)["group"] == key["group"]
        )

    boundaries = F.filter(sample, is_boundary)
    return (
        keys.sample(fraction=sample_size / max(keys.count(), sample_size), seed=0)
        .agg(sort_array(collect_list("key")).alias("sample"))
        .select(transform(boundaries, lambda key: to_json(key, EXACT_JSON_TIMES)))
        .first()[0]
    )


def assign_slices(
    df: DataFrame, ordering: Ordering, boundaries: Sequence[str]
) -> DataFrame:
    """Add each row's `_slice` and, if its group contains a boundary, the group key as `_cut_group`.

    Even slices lie between two boundaries; odd slices hold the rows equal to a boundary.
    """
    keyed_df = df.withColumns({"_key": ordering.key(), "_passed": lit(0)})
    key, range_index = col("_key"), col("_passed")
    keys_type = ArrayType(keyed_df.schema["_key"].dataType)

    def parse_keys(json_keys: Sequence[str]) -> Column:
        return from_json(lit(f"[{','.join(json_keys)}]"), keys_type, EXACT_JSON_TIMES)

    # Binary search for the number of boundaries below the key, embedding each boundary once. One
    # projection per step keeps it in whole-stage codegen, which a loop in a lambda would not.
    for depth in reversed(range(len(boundaries).bit_length())):
        pivot = get(
            parse_keys(boundaries[2**depth - 1 :: 2 ** (depth + 1)]), range_index
        )
        keyed_df = keyed_df.withColumn(
            "_passed", 2 * range_index + when(pivot < key, 1).otherwise(0)
        )

    # One row per range between boundaries, so at most `_MAX_SLICES` rows are broadcast.
    ranges_df = df.sparkSession.range(1, numPartitions=1).select(
        posexplode(
            arrays_zip(
                parse_keys(["null", *boundaries]), parse_keys([*boundaries, "null"])
            )
        )
    )
    ranges_df = ranges_df.select("pos", "col.*").toDF("_passed", "_below", "_above")
    lower_bound = col("_below")
    upper_bound = col("_above")
    is_group_split = (lower_bound["group"] == key["group"]) | (
        upper_bound["group"] == key["group"]
    )
    indexed_df = keyed_df.withColumn("_passed", compute_once(range_index))
    return indexed_df.join(broadcast(ranges_df), "_passed", "left").select(
        *df.columns,
        (2 * range_index + upper_bound.eqNullSafe(key).cast("int")).alias("_slice"),
        when(is_group_split, key["group"]).alias("_cut_group"),
    )


def _struct(columns: Sequence[ColumnOrName]) -> Column:
    return struct(
        *[as_column(column).alias(f"c{i}") for i, column in enumerate(columns)]
    )
