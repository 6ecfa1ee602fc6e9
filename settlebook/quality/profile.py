"""Profile the raw tables to find issues that the declared tests do not cover."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import StructField

from settlebook.functions.money import zero_if_null
from settlebook.sources.raw import read_raw
from settlebook.sources.schemas import MONEY, TEXT, TIMESTAMP

# The key in each raw table most likely to cause skew in joins and aggregations.
_JOIN_KEYS = {
    "raw_charges": "platform_customer_id",
    "raw_activity": "charge_id",
    "raw_journal_entries": "dbtenant_id",
}
_VALUE_SLOTS = {"text": TEXT, "number": MONEY, "time": TIMESTAMP}
_SKETCH_ITEMS_PER_HEAVY_KEY = 50


def _to_typed_cell(column_index: int, field: StructField) -> Column:
    """Wrap a value in a struct with one field per type, which is much cheaper than a string cast."""
    typed_fields = [
        (col(field.name) if field.dataType == dtype else lit(None).cast(dtype)).alias(
            name
        )
        for name, dtype in _VALUE_SLOTS.items()
    ]
    return struct(lit(column_index).alias("column_no"), *typed_fields)


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact null, distinct and top-value counts for every column in a single scan."""
    cells = [_to_typed_cell(i, field) for i, field in enumerate(df.schema)]
    has_value = F.expr(" OR ".join(f"`{name}` IS NOT NULL" for name in _VALUE_SLOTS))
    count_exprs = {
        "row_count": F.sum("count"),
        "null_count": F.sum(when(~has_value, col("count"))),
        "distinct_count": count_if(has_value),
        "top_count": F.max(when(has_value, col("count"))),
    }
    profiles = (
        df.select(inline(array(*cells)))
        .groupBy("column_no", *_VALUE_SLOTS)
        .count()
        .groupBy("column_no")
        .agg(
            *[expr.alias(name) for name, expr in count_exprs.items()],
            F.max(length("text")).alias("max_length"),
        )
    )
    columns_df = df.sparkSession.range(1).select(
        posexplode(lit(df.columns)).alias("column_no", "column_name")
    )
    return columns_df.join(profiles, "column_no", "left").select(
        "column_name",
        *[zero_if_null(name).alias(name) for name in count_exprs],
        "max_length",
    )


def find_heavy_hitters(
    df: DataFrame, key: str, inverse_support: int = 200
) -> DataFrame:
    """Return the key values found in at least `1 / inverse_support` of rows with a non-null key.

    Each task keeps a fixed-size frequent-items sketch, so the long tail of keys is never shuffled.
    Counts are never underestimated, and are overestimated by at most 7% of the threshold.
    """
    sketch_size = _SKETCH_ITEMS_PER_HEAVY_KEY * inverse_support
    top_k = call_function(
        "approx_top_k", col(key), lit(2 * inverse_support), lit(sketch_size)
    )
    return (
        df.filter(col(key).isNotNull())
        .agg(top_k.alias("top"), count("*").alias("total_rows"))
        .select(inline("top").alias("key_value", "estimated_rows"), "total_rows")
        .filter(col("estimated_rows") * inverse_support >= col("total_rows"))
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column for nulls, distinct values, skew and length.

    All counts are exact. `top_count` is the number of rows with a column's most frequent value.
    """
    return read_raw(spark, data_dir).examine(lambda _, df: profile_columns(df))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the billing accounts, charges and tenants with 0.5% or more of a raw table's rows.

    These hot keys can skew joins and aggregations. Their row counts are estimates.
    """
    raw = read_raw(spark, data_dir)
    return raw.examine(lambda name, df: find_heavy_hitters(df, _JOIN_KEYS[name]))
