"""Staging models: rename and standardize raw columns for downstream models, keeping every row.

The select lists are SQL so that the DataFrames and the catalog views share one definition.
"""

from pyspark.sql import DataFrame, SparkSession

from settlebook.domain import CAPTURE
from settlebook.functions.events import event_time_to_utc
from settlebook.sources.raw import RawTables, read_table
from settlebook.sources.schemas import ACTIVITY_SCHEMA, CHARGES_SCHEMA, JOURNAL_SCHEMA

# The stored flow direction is unreliable, so it is derived: only captures are inflows.
DERIVED_FLOW = f"if(event_subtype <=> '{CAPTURE}', 'inflow', 'outflow')"
# Evaluates to null when both the currency and the original amount are null.
CONVERSION_FAILED = "if(amount_original_currency IS NULL, currency <> 'USD', false)"

_CHARGE_RENAMES = {
    "created_at": "charged_at",
    "journalentry_id": "journalentry_id_at_creation",
}

CHARGE_COLUMNS = [
    f"{name} AS {_CHARGE_RENAMES.get(name, name)}" for name in CHARGES_SCHEMA.names
]
ACTIVITY_COLUMNS = [
    *(
        f"{DERIVED_FLOW} AS {name}" if name == "flow_direction" else name
        for name in ACTIVITY_SCHEMA.names
    ),
    f"{CONVERSION_FAILED} AS is_currency_conversion_failed",
]
JOURNAL_COLUMNS = JOURNAL_SCHEMA.names


def clean_charges(charges: DataFrame) -> DataFrame:
    """Rename the creation time and the stale journal key, keeping charges of every status."""
    return charges.selectExpr(*CHARGE_COLUMNS)


def clean_activity(activity: DataFrame) -> DataFrame:
    """Derive each event's flow direction and flag failed currency conversions."""
    return activity.selectExpr(*ACTIVITY_COLUMNS)


def clean_journal(journal: DataFrame) -> DataFrame:
    """Select the journal entry columns, which map charges to tenants and addons."""
    return journal.selectExpr(*JOURNAL_COLUMNS)


def convert_events_to_utc(raw: RawTables) -> RawTables:
    """Convert event timestamps from EST to UTC, for marts that need a consistent time zone."""
    return raw._replace(
        activity=raw.activity.withColumn("event_at", event_time_to_utc("event_at"))
    )


def register_view(name: str, df: DataFrame) -> DataFrame:
    """Register `df` as the temporary view `name` and return it."""
    df.createOrReplaceTempView(name)
    return df


def stage_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the charges as the temporary view `staging_charges`."""
    charges = read_table(spark, data_dir, "raw_charges")
    return register_view("staging_charges", clean_charges(charges))


def stage_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the balance transactions as the temporary view `staging_activity`."""
    activity = read_table(spark, data_dir, "raw_activity")
    return register_view("staging_activity", clean_activity(activity))


def stage_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the journal entries as the temporary view `staging_journal`."""
    journal = read_table(spark, data_dir, "raw_journal_entries")
    return register_view("staging_journal", clean_journal(journal))
