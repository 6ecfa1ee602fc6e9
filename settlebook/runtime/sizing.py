"""Parallelism, skew and broadcast heuristics based on session settings and plan size estimates."""

from pyspark.sql import DataFrame, SparkSession

# Inputs up to this estimated size fit in a single task and skip skew detection.
SMALL_INPUT_BYTES_CONF = "spark.settlebook.skew.smallInputBytes"
# Keys with about this many rows or more are spread over several tasks.
HOT_KEY_ROWS_CONF = "spark.settlebook.skew.hotKeyRows"

_BROADCAST_BYTES, _BROADCAST_ROWS = 2**23, 20_000
# During a sort, rows take roughly ten times their on-disk size.
_STORED_BYTES_PER_TASK, _MOST_TASKS = 2**25, 2**15


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(*tables: DataFrame) -> int:
    """Estimate the tasks needed to use all cores and join each partition of `tables` in memory."""
    required_tasks = sum(map(_estimated_bytes, tables)) // _STORED_BYTES_PER_TASK + 1
    spark = tables[0].sparkSession
    # Spark reports a very large default size for plans without statistics.
    task_count = (
        required_tasks if required_tasks <= _MOST_TASKS else shuffle_partitions(spark)
    )
    return max(task_count, spark.sparkContext.defaultParallelism)


def hot_key_threshold(spark: SparkSession) -> int:
    """Return the minimum row count at which a key is considered hot."""
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, "100000"))


def is_small(rows: DataFrame) -> bool:
    """Return whether the estimated input size is small enough to ignore skew."""
    return _estimated_bytes(rows) <= int(
        rows.sparkSession.conf.get(SMALL_INPUT_BYTES_CONF, str(2**23))
    )


def will_be_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated input size is within Spark's auto-broadcast join threshold."""
    return (
        _estimated_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def fits_in_every_task(table: DataFrame) -> bool:
    """Return whether a materialized DataFrame is safe to broadcast.

    Checks row count as well as size, because duplicate rows compress well on disk.
    """
    return (
        _estimated_bytes(table) <= _BROADCAST_BYTES and table.count() <= _BROADCAST_ROWS
    )


def _estimated_bytes(rows: DataFrame) -> int:
    """Return the size estimate shown by `explain("cost")`; PySpark has no public API for it."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
