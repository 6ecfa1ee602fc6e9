"""Skew-aware joins that distribute hot keys across many tasks.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, which
rules out the typical join here, where one side is already aggregated per charge. Instead, hot keys
are detected by sampling and then salted. The sample only affects partitioning; every row still
takes part in the join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    explode_outer,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from settlebook.runtime.scratch import materialize
from settlebook.runtime.sizing import (
    fits_in_every_task,
    hot_key_threshold,
    is_small,
    shuffle_partitions,
    will_be_broadcast,
)

# Only the most frequent keys are salted. Any other has under 1/2000 of the rows and joins as usual.
_MAX_HOT_KEYS = 2000
_SAMPLED_ROWS_PER_HOT_KEY = 100
# With fewer salt buckets, too many of them would hash to the same partition.
_MIN_SALT_BUCKETS = 64
# Maximum number of literal keys in a filter. Parquet checks each one against its statistics.
_MAX_FILTER_KEYS = 256

JoinKey = str | Sequence[str]


def find_hot_keys(df: DataFrame, on: JoinKey) -> list[int]:
    """Sample `df` and return the fingerprints (hashes) of its hot keys, including null keys."""
    if is_small(df):
        return []
    threshold = hot_key_threshold(df.sparkSession)
    sample_threshold = min(threshold, _SAMPLED_ROWS_PER_HOT_KEY)
    hot_keys_df = (
        df.select(*_names(on))
        .sample(fraction=sample_threshold / threshold, seed=0)
        .groupBy(_fingerprint(on).alias("fingerprint"))
        .count()
        .filter(col("count") >= sample_threshold)
        .orderBy(desc("count"))
        .limit(_MAX_HOT_KEYS)
    )
    return [row.fingerprint for row in hot_keys_df.collect()]


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: JoinKey,
    how: str = "inner",
    *,
    hot: Sequence[int] | None = None,
    hot_right: Sequence[int] = (),
) -> DataFrame:
    """Compute `left.join(right, on, how)`, salting hot keys to distribute them across tasks.

    `hot` is the `find_hot_keys` result for the left side and is computed if omitted; pass the hot
    keys of an upstream table if `left` is expensive to compute. `hot_right` lists the hot keys of
    the right side, which must actually exist there. Join key types must match on both sides.
    """
    supported_types = (
        ("inner", "left") if hot_right else ("inner", "left", "left_semi", "left_anti")
    )
    if how not in supported_types:
        raise ValueError(
            f"cannot balance a {how!r} join; expected one of {supported_types}"
        )
    join_keys = _names(on)
    if hot is None:
        hot = () if will_be_broadcast(right) else find_hot_keys(left, on)
    hot_right = sorted(set(hot_right) - set(hot))
    if not hot and not hot_right:
        return left.join(right, join_keys, how)

    right = right.dropna(subset=join_keys)
    left = _salt(left, on, scatter=hot, repeat=hot_right)
    right = _salt(right, on, scatter=hot_right, repeat=hot).withColumn(
        "_matched", lit(True)
    )
    joined_df = left.join(right, [*join_keys, "_salt"], how)
    if how == "left" and hot_right:
        # A replicated left row may match in only some salt buckets; drop its unmatched copies.
        joined_df = joined_df.filter(
            col("_matched").isNotNull() | ~_should_replicate(on, hot_right)
        )
    return joined_df.drop("_salt", "_matched")


def skew_lookup_join(
    left: DataFrame, right: DataFrame, on: JoinKey, hot_right: Sequence[int] = ()
) -> DataFrame:
    """Perform a skew-aware left join without shuffling the rows that have hot keys.

    Those rows are broadcast-joined to their matching right rows, and the rest join on the key
    alone. Unlike salting, this preserves the right side's partitioning and allows predicate
    pushdown. Falls back to salting if the matching right rows are too large to broadcast.
    """
    hot_keys = () if will_be_broadcast(right) else find_hot_keys(left, on)
    if hot_keys:
        is_hot = _matches_fingerprints(on, hot_keys)
        hot_lookup_df = materialize(right.filter(is_hot))
        if fits_in_every_task(hot_lookup_df):
            hot_right_only = sorted(set(hot_right) - set(hot_keys))
            non_hot_df = skew_join(
                left.filter(~is_hot),
                right,
                on,
                "left",
                hot=(),
                hot_right=hot_right_only,
            )
            hot_df = left.filter(is_hot).join(
                broadcast(hot_lookup_df), _names(on), "left"
            )
            return non_hot_df.unionByName(hot_df)
    return skew_join(left, right, on, "left", hot=hot_keys, hot_right=hot_right)


def prune_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter `df` to the values in single-column `keys`, returning a result that is cheap to reuse.

    A few keys are pushed down so the scan can skip files and pages. A moderate number use a
    broadcast semi join. Larger key sets require a shuffle, so the result is materialized.
    """
    (key_col,), can_broadcast = keys.columns, will_be_broadcast(keys)
    if can_broadcast and not is_small(df):
        values = [row[0] for row in keys.limit(_MAX_FILTER_KEYS + 1).collect()]
        if len(values) <= _MAX_FILTER_KEYS:
            return materialize(df.filter(_equals_any(key_col, values)))
    matched_df = skew_join(df, keys, key_col, "left_semi").select(*df.columns)
    return matched_df if can_broadcast else materialize(matched_df)


def _equals_any(column: str, values: Sequence) -> Column:
    """Build a balanced OR tree of equalities; Parquet only uses the min/max of a long IN list."""
    if len(values) > 1:
        mid = len(values) // 2
        return _equals_any(column, values[:mid]) | _equals_any(column, values[mid:])
    return col(column) == values[0] if values else lit(False)


def build_salted_left_join_sql(
    spark: SparkSession, left: str, right: str, key: str, row_id: str
) -> str:
    """Build a view's FROM clause that left-joins two tables, salting the currently hot keys."""
    hot_keys = find_hot_keys(spark.table(left), key)
    if not hot_keys:
        return f"{left} LEFT JOIN {right} USING ({key})"
    salt_count_sql = f"if(xxhash64({key}) IN ({', '.join(map(str, hot_keys))}), {_salt_count(spark)}, 1)"
    return f"""
        (SELECT *, pmod(hash({row_id}), {salt_count_sql}) AS _salt FROM {left})
        LEFT JOIN (SELECT *, explode(sequence(0, {salt_count_sql} - 1)) AS _salt FROM {right})
        USING ({key}, _salt)"""


def deterministic_salt(spark: SparkSession, *columns: str) -> Column:
    """Derive a salt from `columns` and the partition id, so even duplicate rows are distributed.

    Unlike a random salt, it stays the same when a failed task is retried.
    """
    return pmod(F.hash(spark_partition_id(), *columns), lit(_salt_count(spark)))


def _salt_count(spark: SparkSession) -> int:
    return max(shuffle_partitions(spark), _MIN_SALT_BUCKETS)


def _salt(
    df: DataFrame, on: JoinKey, scatter: Sequence[int], repeat: Sequence[int]
) -> DataFrame:
    """Salt `scatter` keys, replicate `repeat` keys to every salt bucket, and use 0 for the rest."""
    spark = df.sparkSession
    salt = lit(0)
    if scatter:
        # A table's id is its first column. Hashing all columns would prevent column pruning.
        id_cols = [name for name in df.columns if name not in _names(on)][:1]
        salt = when(
            _matches_fingerprints(on, scatter), deterministic_salt(spark, *id_cols)
        ).otherwise(salt)
    salted_df = df.withColumn("_salt", salt)
    if not repeat:
        return salted_df
    all_salts = sequence(lit(0), lit(_salt_count(spark) - 1))
    salts = when(_should_replicate(on, repeat), all_salts).otherwise(array("_salt"))
    return salted_df.withColumn("_salt", explode_outer(salts))


def _should_replicate(on: JoinKey, fingerprints: Sequence[int]) -> Column:
    """Build the predicate for rows to replicate, excluding keys with a null, which never match."""
    condition = _matches_fingerprints(on, fingerprints)
    for name in _names(on):
        condition &= col(name).isNotNull()
    return condition


def _matches_fingerprints(on: JoinKey, fingerprints: Sequence[int]) -> Column:
    return _fingerprint(on).isin(*fingerprints)


def _fingerprint(on: JoinKey) -> Column:
    return xxhash64(*_names(on))


def _names(on: JoinKey) -> list[str]:
    return [on] if isinstance(on, str) else list(on)
