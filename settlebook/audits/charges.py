"""Reconcile succeeded charges with the captures, transfers and fees in the processor's ledger.

Charge rows and redelivered events are deduplicated to avoid false positives.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from settlebook.domain import CAPTURE, TRANSFER
from settlebook.functions.dates import calendar_days_between, timestamp_literal
from settlebook.functions.money import cents, dollars, zero_if_null
from settlebook.functions.text import first_label
from settlebook.models.facts import (
    deduplicate_charges,
    flag_matching_charges,
    aggregate_postings_per_charge,
)
from settlebook.operators.medians import lookup_group_value, compute_exact_medians
from settlebook.runtime import clock
from settlebook.runtime.scratch import materialize
from settlebook.sources.raw import read_table

# Exclusive upper bound on each band's gross amount, in dollars; all other charges are 'large'.
_SIZE_BANDS = {"small": 50, "medium": 200}
# Scale factor and outlier threshold for the Iglewicz-Hoaglin modified z-score.
_MAD_SCALE = 0.6745
_OUTLIER_SCORE = 3.5
_MIN_MAD = 1e-6


def find_charges_without_activity(
    charges: DataFrame, activity: DataFrame, as_of: date
) -> DataFrame:
    """Return succeeded charges that have no events, with their age in days."""
    return (
        flag_matching_charges(deduplicate_charges(charges), activity, "has_events")
        .filter("NOT has_events")
        .select(
            "charge_id",
            "charged_at",
            "charge_amount",
            calendar_days_between("charged_at", timestamp_literal(as_of)).alias(
                "age_days"
            ),
        )
    )


def find_gross_mismatches(charges: DataFrame, activity: DataFrame) -> DataFrame:
    """Return charges that have events but whose captures do not sum to the gross amount."""
    captured_cents = zero_if_null("posted_cents")
    difference = captured_cents - cents("charge_amount")
    break_type = first_label(
        {
            "no_charge_event": col("posting_count").isNull(),
            "no_gross": difference.isNull(),
            "over": difference > 0,
            "under": difference < 0,
        }
    )
    return (
        flag_matching_charges(deduplicate_charges(charges), activity, "has_events")
        .filter("has_events")
        .join(aggregate_postings_per_charge(activity, CAPTURE), "charge_id", "left")
        .select(
            "charge_id",
            "charge_amount",
            zero_if_null("posting_count").alias("capture_count"),
            dollars(captured_cents).alias("captured_amount"),
            dollars(difference).alias("difference"),
            break_type.alias("break_type"),
        )
        .dropna(subset="break_type")
    )


def compute_transfer_variance(charges: DataFrame, activity: DataFrame) -> DataFrame:
    """Compare actual and expected transfers per billing account, for charges that have both."""
    expected_cents = cents("expected_transfer_amount")
    error = col("posted_cents") - expected_cents
    return (
        deduplicate_charges(charges)
        .join(aggregate_postings_per_charge(activity, TRANSFER), "charge_id")
        .filter(error.isNotNull())
        .groupBy("platform_customer_id")
        .agg(
            count("*").alias("charge_count"),
            count_if(error == 0).alias("exact_count"),
            dollars(F.sum(expected_cents)).alias("expected_total"),
            dollars(F.sum("posted_cents")).alias("actual_total"),
            dollars(F.sum(error)).alias("total_error"),
            dollars(F.sum(F.abs(error)) / count("*")).alias("mean_absolute_error"),
            dollars(F.max(F.abs(error))).alias("max_absolute_error"),
        )
    )


def find_fee_outliers(charges: DataFrame, activity: DataFrame) -> DataFrame:
    """Find high fee-rate outliers per size band using the median absolute deviation (MAD)."""
    gross = col("charge_amount")
    size_band = first_label(
        {name: gross < limit for name, limit in _SIZE_BANDS.items()}, "large"
    )
    rates = materialize(
        deduplicate_charges(charges)
        .join(aggregate_postings_per_charge(activity, "processing_fee"), "charge_id")
        .filter((gross > 0) & (col("posted_cents") > 0))
        .select(
            "charge_id",
            size_band.alias("size_band"),
            (col("posted_cents") / cents(gross)).alias("fee_rate"),
        )
    )
    median = lookup_group_value(
        "size_band", compute_exact_medians(rates, "size_band", col("fee_rate"))
    )
    deviation = col("fee_rate") - median
    mad_by_band = compute_exact_medians(rates, "size_band", F.abs(deviation))
    mad = lookup_group_value(
        "size_band", {k: v for k, v in mad_by_band.items() if v >= _MIN_MAD}
    )
    scored = rates.withColumns(
        {"median_rate": median, "robust_z": _MAD_SCALE * deviation / mad}
    )
    return scored.filter(col("robust_z") > _OUTLIER_SCORE)


def _read(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "raw_charges"), read_table(
        spark, data_dir, "raw_activity"
    )


def charges_without_activity(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Find succeeded charges that have no events and are therefore missing from the marts.

    Age is measured at `as_of`, which defaults to today.
    """
    return find_charges_without_activity(
        *_read(spark, data_dir), as_of or clock.today()
    )


def gross_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each charge's gross amount with its capture events and list the breaks.

    A break is a charge with no capture, no gross amount, or an over- or under-capture. Split
    captures that sum to the gross amount are not breaks.
    """
    return find_gross_mismatches(*_read(spark, data_dir))


def transfer_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each account's actual transfers with the estimates used for in-flight revenue.

    The error is the actual minus the expected transfer, for charges that have both.
    """
    return compute_transfer_variance(*_read(spark, data_dir))


def fee_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List charges with an unusually high processing fee, as candidates for a claim.

    Each fee rate is compared with the exact median for its size band and flagged if its modified
    z-score exceeds 3.5.
    """
    return find_fee_outliers(*_read(spark, data_dir))
