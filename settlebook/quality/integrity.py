"""Referential integrity checks across the three raw tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from settlebook.functions.money import zero_if_null
from settlebook.operators.unions import union_all
from settlebook.sources.raw import RawTables, read_raw


def check_relationships(
    key: str, tables: Mapping[str, DataFrame], relationships: Sequence[tuple[str, str]]
) -> DataFrame:
    """Count null and dangling keys for each (source, target) pair among tables that share `key`.

    Rows are counted by key value and table in a single shuffle that serves all pairs.
    """
    tagged = union_all(
        df.select(key, lit(name).alias("side")) for name, df in tables.items()
    )
    key_counts = tagged.groupBy(key).agg(
        *[count_if(col("side") == name).alias(name) for name in tables]
    )

    def build_metrics(source: str, target: str) -> Column:
        def count_source_rows(condition: Column) -> Column:
            return zero_if_null(F.sum(when(condition, col(source))))

        is_dangling = col(key).isNotNull() & (col(source) > 0) & (col(target) == 0)
        return struct(
            lit(f"{source}_to_{target}").alias("relation"),
            count_source_rows(lit(True)).alias("row_count"),
            count_source_rows(col(key).isNull()).alias("null_rows"),
            count_source_rows(is_dangling).alias("dangling_rows"),
            count_if(is_dangling).alias("dangling_values"),
        )

    metrics = array(
        *[build_metrics(source, target) for source, target in relationships]
    )
    return key_counts.agg(metrics.alias("measures")).select(inline("measures"))


def check_integrity(raw: RawTables) -> DataFrame:
    """Check the four `charge_id` relationships and the charges' soft foreign key to the journal."""
    charge_results = check_relationships(
        "charge_id",
        {"charge": raw.charges, "activity": raw.activity, "journal": raw.journal},
        [
            ("activity", "charge"),
            ("charge", "activity"),
            ("journal", "charge"),
            ("charge", "journal"),
        ],
    )
    entry_results = check_relationships(
        "journalentry_id",
        {"charge": raw.charges, "entry": raw.journal},
        [("charge", "entry")],
    )
    return charge_results.unionByName(entry_results)


def referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null and dangling keys between the raw tables, in both directions.

    A key is dangling if it has no match in the referenced table. Charges are included regardless
    of status.
    """
    return check_integrity(read_raw(spark, data_dir))
