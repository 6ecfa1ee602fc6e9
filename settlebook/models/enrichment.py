"""The intermediate layer: enrich charges with tenants and addons, and events with charge details.

An event is an orphan unless its charge *succeeded*, so events of failed, pending, refunded and
disputed charges are orphans too. Charge rows are not deduplicated here: duplicates fan out their
events in the join, and the uniqueness tests report them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from settlebook.domain import SUCCEEDED
from settlebook.models.staging import (
    clean_activity,
    clean_charges,
    clean_journal,
    register_view,
)
from settlebook.operators.skew import skew_join, find_hot_keys, skew_lookup_join
from settlebook.sources.raw import RawTables, read_raw, read_table

ROLLUP_AGGREGATES = [
    "concat_ws(',', sort_array(collect_set(dbtenant_id))) AS dbtenant_ids",
    "concat_ws(',', sort_array(collect_set(addon_type))) AS addon_types",
    "count(*) AS journal_entry_count",
    # Reuse the set to avoid the extra shuffle of a distinct count.
    "bigint(size(collect_set(addon_type))) AS distinct_addon_type_count",
]
HAS_MULTIPLE_ADDONS = (
    "(distinct_addon_type_count > 1) IS TRUE AS has_multiple_addon_types"
)
ENRICHED_COLUMNS = [
    "charge_id",
    "platform_customer_id",
    "tenant_customer_id",
    "charge_amount",
    "charge_status",
    "charged_at",
    "expected_transfer_amount",
    "dbtenant_ids",
    "addon_types",
    "journal_entry_count",
    HAS_MULTIPLE_ADDONS,
    "journal_entry_count IS NULL AS is_unmatched_charge",
]
CLASSIFIED_COLUMNS = [
    "balance_transaction_id",
    "charge_id",
    "event_at",
    "charged_at",
    "event_type",
    "event_subtype",
    "flow_direction",
    "amount",
    "if(flow_direction = 'inflow', amount, -amount) AS net_amount",
    "currency",
    "amount_original_currency",
    "charge_amount",
    "expected_transfer_amount",
    "charge_status",
    "dbtenant_ids",
    "addon_types",
    "has_multiple_addon_types",
    "is_currency_conversion_failed",
    "charge_status IS NULL AS is_orphan_activity",
]


def filter_succeeded_charges(charges: DataFrame) -> DataFrame:
    """Return the staged charge rows that succeeded and so count towards revenue."""
    return clean_charges(charges).filter(col("charge_status") == SUCCEEDED)


def roll_up_journal(journal: DataFrame) -> DataFrame:
    """Aggregate the journal by charge id, listing distinct tenants and addons in byte order."""
    return (
        clean_journal(journal).groupBy("charge_id").agg(*map(expr, ROLLUP_AGGREGATES))
    )


def enrich_charges(
    charges: DataFrame, journal: DataFrame, hot: Sequence[int] | None = None
) -> DataFrame:
    """Left join succeeded charge rows to the journal roll-up. The join never fans out."""
    joined = skew_join(
        filter_succeeded_charges(charges),
        roll_up_journal(journal),
        "charge_id",
        "left",
        hot=hot,
    )
    return joined.selectExpr(*ENRICHED_COLUMNS)


def classify_activity(raw: RawTables) -> DataFrame:
    """Return every event with its signed amount and charge details, which are null for orphans."""
    hot_keys = find_hot_keys(filter_succeeded_charges(raw.charges), "charge_id")
    charges = enrich_charges(raw.charges, raw.journal, hot_keys)
    events = clean_activity(raw.activity)
    # Shuffle data compresses better with the high-cardinality numeric columns together at the end.
    numeric_columns = ("amount_original_currency", "amount", "event_at")
    events = events.select(*events.drop(*numeric_columns).columns, *numeric_columns)
    joined = skew_lookup_join(events, charges, "charge_id", hot_keys)
    return joined.selectExpr(*CLASSIFIED_COLUMNS)


def journal_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the journal to one row per charge, with its tenants and addon types.

    Each list is a comma-separated string of the distinct non-null values in byte order, or an empty
    string if there are none. Entries with a null charge id are grouped into one row.
    """
    return roll_up_journal(read_table(spark, data_dir, "raw_journal_entries"))


def charges_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish succeeded charges with tenants and addons as `intermediate_charges_enriched`."""
    charges = read_table(spark, data_dir, "raw_charges")
    journal = read_table(spark, data_dir, "raw_journal_entries")
    return register_view(
        "intermediate_charges_enriched", enrich_charges(charges, journal)
    )


def activity_classified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all events with their charge context as `intermediate_activity_classified`."""
    events = classify_activity(read_raw(spark, data_dir))
    return register_view("intermediate_activity_classified", events)
