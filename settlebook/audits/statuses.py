"""Validate charge statuses against transactions, since status alone determines what is revenue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from settlebook.domain import CAPTURE, SUCCEEDED, TRANSFER
from settlebook.functions.events import amount_of, is_subtype
from settlebook.functions.money import cents, dollars, zero_if_null
from settlebook.functions.text import first_label
from settlebook.incremental.merges import get_current_charges, get_latest_loaded_rows
from settlebook.sources.raw import read_table

_SUBTYPE_BY_AMOUNT_COLUMN = {
    "captured_amount": CAPTURE,
    "transferred_amount": TRANSFER,
    "refunded_amount": "refund",
}


def find_status_conflicts(charges: DataFrame, events: DataFrame) -> DataFrame:
    """Return charges with a status `conflict`. Expects deduplicated charges and transactions."""
    event_totals = events.groupBy("charge_id").agg(
        *[
            F.sum(cents(amount_of(subtype))).alias(name)
            for name, subtype in _SUBTYPE_BY_AMOUNT_COLUMN.items()
        ],
        count_if(is_subtype("dispute_fee")).alias("dispute_fees"),
    )
    captured, transferred, refunded = map(zero_if_null, _SUBTYPE_BY_AMOUNT_COLUMN)
    status = col("charge_status")
    # Null unless the amount is positive, so the refund checks skip charges with nothing payable.
    payable = when(col("charge_amount") > 0, cents("charge_amount"))
    has_money_movement = (captured != 0) | (transferred != 0) | (refunded != 0)
    conflict_rules = {
        "unpaid_with_money": status.isin("failed", "pending") & has_money_movement,
        "over_refunded": refunded > payable,
        "refund_not_marked": (refunded == payable) & (status == SUCCEEDED),
        "refund_missing": (refunded < payable) & (status == "refunded"),
        "dispute_fee_missing": (status == "disputed")
        & (zero_if_null("dispute_fees") == 0),
    }
    classified = charges.join(event_totals, "charge_id", "left").select(
        "charge_id",
        "charge_status",
        "charge_amount",
        *[
            dollars(zero_if_null(name)).alias(name)
            for name in _SUBTYPE_BY_AMOUNT_COLUMN
        ],
        first_label(conflict_rules).alias("conflict"),
    )
    return classified.dropna(subset="conflict")


def charge_status_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find charges whose current status is inconsistent with their balance transactions.

    Use the latest change record for each charge and the latest loaded row for each transaction.
    Report the first matching conflict: money movement on a failed or pending charge, refunds above
    the charge amount, a full refund on a succeeded charge, an incomplete refund on a refunded
    charge, or a disputed charge with no dispute fee.
    """
    charges, changes, activity = (
        read_table(spark, data_dir, name)
        for name in ("raw_charges", "charge_changes", "raw_activity")
    )
    # Load ties are broken by columns in schema order, so those after `amount` are safe to drop.
    activity = activity.drop("flow_direction", "currency", "amount_original_currency")
    events = get_latest_loaded_rows(activity, "balance_transaction_id")
    return find_status_conflicts(get_current_charges(charges, changes), events)
