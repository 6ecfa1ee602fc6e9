"""Report the keys, records and values that fail raw table tests, so they can be fixed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from settlebook.functions.text import label_list
from settlebook.operators.skew import skew_join
from settlebook.operators.unions import union_all
from settlebook.quality.declared import (
    ACCEPTED_VALUES,
    NOT_NULL,
    RAW_TESTS,
    UNIQUE,
    get_raw_tests_by_kind,
    get_primary_key,
)
from settlebook.runtime.parallel import run_in_parallel
from settlebook.runtime.scratch import materialize
from settlebook.sources.raw import RawTables, read_raw
from settlebook.sources.warehouse import Warehouse


def repeated_keys(table_name: str, rows: DataFrame) -> DataFrame:
    """Return duplicate keys. One version indicates a harmless redelivery; more is a conflict."""
    key = get_primary_key(table_name)
    duplicates = skew_join(
        rows.drop("loaded_at"), _find_duplicate_keys(rows, key), key, "left_semi"
    )
    return (
        duplicates.groupBy(*duplicates.columns)
        .count()
        .groupBy(col(key).alias("key_value"))
        .agg(F.sum("count").alias("row_count"), count("*").alias("version_count"))
    )


def null_records(table_name: str, rows: DataFrame) -> DataFrame:
    """Count not-null violations by column and record ID."""
    failures = _find_failures(table_name, rows, NOT_NULL)
    return failures.groupBy("column_name", "record_id").agg(
        count("*").alias("row_count")
    )


def unexpected_values(table_name: str, rows: DataFrame) -> DataFrame:
    """Count accepted-values violations by column and value, with an example record ID."""
    return (
        _find_failures(table_name, rows, ACCEPTED_VALUES)
        .groupBy("column_name", "bad_value")
        .agg(count("*").alias("row_count"), F.min("record_id").alias("example_id"))
    )


def validate_rows(table_name: str, rows: DataFrame) -> DataFrame:
    """Add the `failed_tests` and `verdict` columns. All rows sharing a duplicate key fail."""
    key = get_primary_key(table_name)
    duplicate_keys = _find_duplicate_keys(rows, key).withColumn("recurs", lit(True))
    failure_conditions = {
        f"{test.column}:{test.kind}": (
            col("recurs") if test.kind == UNIQUE else test.suspects()
        )
        for test in RAW_TESTS[table_name]
    }
    verdict = when(col("failed_tests") == "", "passed").otherwise("quarantined")
    return (
        skew_join(rows, duplicate_keys, key, "left")
        .select(*rows.columns, label_list(failure_conditions).alias("failed_tests"))
        .withColumn("verdict", verdict)
    )


def quarantine(raw: RawTables, warehouse: Warehouse) -> RawTables:
    """Write each validated table under `screened` in a single pass, partitioned by `verdict`."""

    def validate_and_write(name: str, rows: DataFrame) -> DataFrame:
        return warehouse.replace(
            f"screened/{name}", validate_rows(name, rows), "verdict"
        )

    write_tasks = [
        partial(validate_and_write, name, rows) for name, rows in raw.by_name().items()
    ]
    return RawTables(*run_in_parallel(warehouse.spark, *write_tasks))


def _quarantined_records(table_name: str, screened: DataFrame) -> DataFrame:
    return screened.filter(col("verdict") == "quarantined").select(
        col(get_primary_key(table_name)).alias("record_id"), "failed_tests"
    )


def _find_duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return duplicate keys, materialized so Spark knows if they are small enough to broadcast."""
    key_counts = rows.dropna(subset=key).groupBy(key).count()
    return materialize(key_counts.filter(col("count") > 1).select(key))


def _find_failures(table_name: str, rows: DataFrame, kind: str) -> DataFrame:
    """Return one row per failure, filtering per test to allow Parquet predicate pushdown."""
    return union_all(
        rows.filter(test.suspects()).select(
            lit(test.column).alias("column_name"),
            col(get_primary_key(table_name)).alias("record_id"),
            col(test.column).cast("string").alias("bad_value"),
        )
        for test in get_raw_tests_by_kind(table_name, kind)
    )


def duplicate_key_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys that fail a uniqueness test, distinguishing reloads from conflicting versions.

    `version_count` is the number of distinct rows per key, ignoring the load time; 1 means that
    the same record was redelivered.
    """
    return read_raw(spark, data_dir).examine(repeated_keys)


def null_value_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw records that fail a not-null test.

    The result has one row per table, column and record ID, so each can be fixed at its source.
    Empty strings are not treated as null.
    """
    return read_raw(spark, data_dir).examine(null_records)


def accepted_value_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unexpected values in enumerated raw columns, with their row counts.

    Case mismatches, extra whitespace and empty strings fail; nulls pass. `example_id` is the
    minimum ID among the records with that value.
    """
    return read_raw(spark, data_dir).examine(unexpected_values)


def quarantine_failing_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write raw rows as passed or quarantined, and list quarantined rows with their failed tests.

    Every input row goes to exactly one of the two partitions, and the passed partition satisfies
    every declared test. Failures are formatted as 'charge_id:unique,created_at:not_null'.
    """
    screened = quarantine(read_raw(spark, data_dir), Warehouse.at(spark, out_dir))
    return screened.examine(_quarantined_records)
