"""Deduplicated charges and events, for jobs that must avoid join fan-out and double counting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from settlebook.domain import SUCCEEDED
from settlebook.functions.events import is_subtype
from settlebook.functions.money import cents
from settlebook.operators.unions import union_all
from settlebook.sources.schemas import ACTIVITY_SCHEMA

_MAX_AGG_COLUMNS = (
    "charge_amount",
    "expected_transfer_amount",
    "platform_customer_id",
    "tenant_customer_id",
)


def deduplicate_charges(
    charges: DataFrame, statuses: Sequence[str] = (SUCCEEDED,)
) -> DataFrame:
    """Filter to `statuses` and deduplicate by id, taking the min time and max of other columns."""
    return (
        charges.filter(col("charge_status").isin(*statuses))
        .groupBy("charge_id")
        .agg(
            F.min("created_at").alias("charged_at"),
            *[F.max(name).alias(name) for name in _MAX_AGG_COLUMNS],
        )
    )


def deduplicate_events(activity: DataFrame) -> DataFrame:
    """Deduplicate events, ignoring their load time."""
    return activity.select(*ACTIVITY_SCHEMA.names).distinct()


def aggregate_postings_per_charge(activity: DataFrame, subtype: str) -> DataFrame:
    """Compute `posting_count` and `posted_cents` per charge from distinct events of `subtype`."""
    return (
        deduplicate_events(activity.filter(is_subtype(subtype)))
        .groupBy("charge_id")
        .agg(
            count("*").alias("posting_count"),
            F.sum(cents("amount")).alias("posted_cents"),
        )
    )


def get_distinct_charge_ids(*tables: DataFrame) -> DataFrame:
    """Return the distinct non-null charge ids across the given tables."""
    return union_all(df.select("charge_id") for df in tables).dropna().distinct()


def flag_matching_charges(
    charges: DataFrame, lookup: DataFrame, flag: str
) -> DataFrame:
    """Add a `flag` column to `deduplicate_charges` output: true if the id occurs in `lookup`."""
    lookup_ids = get_distinct_charge_ids(lookup).withColumn(flag, lit(True))
    return charges.join(lookup_ids, "charge_id", "left").withColumn(
        flag, col(flag).isNotNull()
    )
